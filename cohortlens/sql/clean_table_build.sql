WITH
/*clean_records*/
SELECT record_id, sex, age, height, weight, waistline, sight_left, sight_right, hear_left, hear_right, sbp, dbp, blds, tot_chole, hdl_chole, ldl_chole, triglyceride, hemoglobin, urine_protein, serum_creatinine, sgot_ast, sgot_alt, gamma_gtp, smk_stat_type_cd, drk_yn,
       bmi, bmi_category, age_group, bp_high_flag, blds_high_flag, liver_risk_flag, lifestyle_group,
       weight_outlier_flag, sbp_outlier_flag, dbp_outlier_flag, blds_outlier_flag,
       ast_outlier_flag, alt_outlier_flag, ggtp_outlier_flag
FROM clean
