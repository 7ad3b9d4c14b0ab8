WITH copies AS (
  SELECT file_id, count(*) AS n
  FROM checkups
  GROUP BY record_id, version, person_id, center_id, file_id, exam_ts, loaded_at, sex, age, height, weight, waistline, sight_left, sight_right, hear_left, hear_right, sbp, dbp, blds, tot_chole, hdl_chole, ldl_chole, triglyceride, hemoglobin, urine_protein, serum_creatinine, sgot_ast, sgot_alt, gamma_gtp, smk_stat_type_cd, drk_yn
)
SELECT file_id, count(*)::BIGINT AS repeated_groups, sum(n - 1)::BIGINT AS extra_rows
FROM copies WHERE n > 1
GROUP BY file_id
