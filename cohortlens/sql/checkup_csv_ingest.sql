WITH ids AS (
  SELECT DISTINCT file_id FROM checkup_lines
  WHERE line_no = 1 AND lower(trim(regexp_replace(split_part(line, ',', 1), '^\x{FEFF}', ''))) = 'id'
),
l AS (
  SELECT c.file_id, c.line_no, c.line,
         CASE WHEN i.file_id IS NULL THEN 0 ELSE 1 END AS off,
         (c.line_no = 1 AND lower(trim(regexp_replace(split_part(c.line, ',', 1), '^\x{FEFF}', ''))) IN ('sex', 'id')) AS is_header,
         string_split(regexp_replace(c.line, '\r$', ''), ',') AS f
  FROM checkup_lines c LEFT JOIN ids i ON i.file_id = c.file_id
),
v AS (
  SELECT file_id, line_no, line, off, is_header, f,
    CASE WHEN lower(regexp_replace(trim(f[1 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[1 + off]), '^"(.*)"$', '\1') END AS v_sex,
    CASE WHEN lower(regexp_replace(trim(f[2 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[2 + off]), '^"(.*)"$', '\1') END AS v_age,
    CASE WHEN lower(regexp_replace(trim(f[3 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[3 + off]), '^"(.*)"$', '\1') END AS v_height,
    CASE WHEN lower(regexp_replace(trim(f[4 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[4 + off]), '^"(.*)"$', '\1') END AS v_weight,
    CASE WHEN lower(regexp_replace(trim(f[5 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[5 + off]), '^"(.*)"$', '\1') END AS v_waistline,
    CASE WHEN lower(regexp_replace(trim(f[6 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[6 + off]), '^"(.*)"$', '\1') END AS v_sight_left,
    CASE WHEN lower(regexp_replace(trim(f[7 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[7 + off]), '^"(.*)"$', '\1') END AS v_sight_right,
    CASE WHEN lower(regexp_replace(trim(f[8 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[8 + off]), '^"(.*)"$', '\1') END AS v_hear_left,
    CASE WHEN lower(regexp_replace(trim(f[9 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[9 + off]), '^"(.*)"$', '\1') END AS v_hear_right,
    CASE WHEN lower(regexp_replace(trim(f[10 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[10 + off]), '^"(.*)"$', '\1') END AS v_sbp,
    CASE WHEN lower(regexp_replace(trim(f[11 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[11 + off]), '^"(.*)"$', '\1') END AS v_dbp,
    CASE WHEN lower(regexp_replace(trim(f[12 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[12 + off]), '^"(.*)"$', '\1') END AS v_blds,
    CASE WHEN lower(regexp_replace(trim(f[13 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[13 + off]), '^"(.*)"$', '\1') END AS v_tot_chole,
    CASE WHEN lower(regexp_replace(trim(f[14 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[14 + off]), '^"(.*)"$', '\1') END AS v_hdl_chole,
    CASE WHEN lower(regexp_replace(trim(f[15 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[15 + off]), '^"(.*)"$', '\1') END AS v_ldl_chole,
    CASE WHEN lower(regexp_replace(trim(f[16 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[16 + off]), '^"(.*)"$', '\1') END AS v_triglyceride,
    CASE WHEN lower(regexp_replace(trim(f[17 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[17 + off]), '^"(.*)"$', '\1') END AS v_hemoglobin,
    CASE WHEN lower(regexp_replace(trim(f[18 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[18 + off]), '^"(.*)"$', '\1') END AS v_urine_protein,
    CASE WHEN lower(regexp_replace(trim(f[19 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[19 + off]), '^"(.*)"$', '\1') END AS v_serum_creatinine,
    CASE WHEN lower(regexp_replace(trim(f[20 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[20 + off]), '^"(.*)"$', '\1') END AS v_sgot_ast,
    CASE WHEN lower(regexp_replace(trim(f[21 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[21 + off]), '^"(.*)"$', '\1') END AS v_sgot_alt,
    CASE WHEN lower(regexp_replace(trim(f[22 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[22 + off]), '^"(.*)"$', '\1') END AS v_gamma_gtp,
    CASE WHEN lower(regexp_replace(trim(f[23 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[23 + off]), '^"(.*)"$', '\1') END AS v_smk_stat_type_cd,
    CASE WHEN lower(regexp_replace(trim(f[24 + off]), '^"(.*)"$', '\1')) IN ('', 'na', 'null', 'nan') THEN NULL
         ELSE regexp_replace(trim(f[24 + off]), '^"(.*)"$', '\1') END AS v_drk_yn
  FROM l
),
p AS (
  SELECT file_id, line_no, line, is_header,
         len(f) = 24 + off AS count_ok,
         (v_sex IS NULL OR (v_sex) IS NOT NULL) AND (v_age IS NULL OR (CASE WHEN regexp_matches(v_age, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_age, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_height IS NULL OR (CASE WHEN regexp_matches(v_height, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_height, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_weight IS NULL OR (CASE WHEN regexp_matches(v_weight, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_weight AS DOUBLE) END) IS NOT NULL) AND (v_waistline IS NULL OR (CASE WHEN regexp_matches(v_waistline, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_waistline AS DOUBLE) END) IS NOT NULL) AND (v_sight_left IS NULL OR (CASE WHEN regexp_matches(v_sight_left, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_sight_left AS DOUBLE) END) IS NOT NULL) AND (v_sight_right IS NULL OR (CASE WHEN regexp_matches(v_sight_right, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_sight_right AS DOUBLE) END) IS NOT NULL) AND (v_hear_left IS NULL OR (CASE WHEN regexp_matches(v_hear_left, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_hear_left, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_hear_right IS NULL OR (CASE WHEN regexp_matches(v_hear_right, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_hear_right, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_sbp IS NULL OR (CASE WHEN regexp_matches(v_sbp, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_sbp, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_dbp IS NULL OR (CASE WHEN regexp_matches(v_dbp, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_dbp, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_blds IS NULL OR (CASE WHEN regexp_matches(v_blds, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_blds, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_tot_chole IS NULL OR (CASE WHEN regexp_matches(v_tot_chole, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_tot_chole, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_hdl_chole IS NULL OR (CASE WHEN regexp_matches(v_hdl_chole, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_hdl_chole, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_ldl_chole IS NULL OR (CASE WHEN regexp_matches(v_ldl_chole, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_ldl_chole, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_triglyceride IS NULL OR (CASE WHEN regexp_matches(v_triglyceride, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_triglyceride, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_hemoglobin IS NULL OR (CASE WHEN regexp_matches(v_hemoglobin, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_hemoglobin AS DOUBLE) END) IS NOT NULL) AND (v_urine_protein IS NULL OR (CASE WHEN regexp_matches(v_urine_protein, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_urine_protein, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_serum_creatinine IS NULL OR (CASE WHEN regexp_matches(v_serum_creatinine, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_serum_creatinine AS DOUBLE) END) IS NOT NULL) AND (v_sgot_ast IS NULL OR (CASE WHEN regexp_matches(v_sgot_ast, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_sgot_ast, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_sgot_alt IS NULL OR (CASE WHEN regexp_matches(v_sgot_alt, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_sgot_alt, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_gamma_gtp IS NULL OR (CASE WHEN regexp_matches(v_gamma_gtp, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_gamma_gtp, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_smk_stat_type_cd IS NULL OR (CASE WHEN regexp_matches(v_smk_stat_type_cd, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_smk_stat_type_cd, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NOT NULL) AND (v_drk_yn IS NULL OR (v_drk_yn) IS NOT NULL) AS all_ok,
    v_sex AS sex,
    CASE WHEN regexp_matches(v_age, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_age, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
    CASE WHEN regexp_matches(v_height, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_height, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS height,
    CASE WHEN regexp_matches(v_weight, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_weight AS DOUBLE) END AS weight,
    CASE WHEN regexp_matches(v_waistline, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_waistline AS DOUBLE) END AS waistline,
    CASE WHEN regexp_matches(v_sight_left, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_sight_left AS DOUBLE) END AS sight_left,
    CASE WHEN regexp_matches(v_sight_right, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_sight_right AS DOUBLE) END AS sight_right,
    CASE WHEN regexp_matches(v_hear_left, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_hear_left, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS hear_left,
    CASE WHEN regexp_matches(v_hear_right, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_hear_right, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS hear_right,
    CASE WHEN regexp_matches(v_sbp, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_sbp, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sbp,
    CASE WHEN regexp_matches(v_dbp, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_dbp, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS dbp,
    CASE WHEN regexp_matches(v_blds, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_blds, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS blds,
    CASE WHEN regexp_matches(v_tot_chole, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_tot_chole, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS tot_chole,
    CASE WHEN regexp_matches(v_hdl_chole, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_hdl_chole, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS hdl_chole,
    CASE WHEN regexp_matches(v_ldl_chole, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_ldl_chole, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS ldl_chole,
    CASE WHEN regexp_matches(v_triglyceride, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_triglyceride, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS triglyceride,
    CASE WHEN regexp_matches(v_hemoglobin, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_hemoglobin AS DOUBLE) END AS hemoglobin,
    CASE WHEN regexp_matches(v_urine_protein, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_urine_protein, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS urine_protein,
    CASE WHEN regexp_matches(v_serum_creatinine, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v_serum_creatinine AS DOUBLE) END AS serum_creatinine,
    CASE WHEN regexp_matches(v_sgot_ast, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_sgot_ast, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sgot_ast,
    CASE WHEN regexp_matches(v_sgot_alt, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_sgot_alt, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sgot_alt,
    CASE WHEN regexp_matches(v_gamma_gtp, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_gamma_gtp, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS gamma_gtp,
    CASE WHEN regexp_matches(v_smk_stat_type_cd, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(regexp_extract(v_smk_stat_type_cd, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS smk_stat_type_cd,
    v_drk_yn AS drk_yn
  FROM v
),
classified AS (
  SELECT *,
         CASE WHEN is_header THEN 'header'
              WHEN count_ok AND all_ok THEN 'accepted'
              WHEN regexp_replace(line, '[\s\r]', '', 'g') = '' THEN 'blank'
              WHEN NOT count_ok THEN 'field_count'
              ELSE 'bad_value' END AS kind
  FROM p
)
SELECT file_id, line_no, sex, age, height, weight, waistline, sight_left, sight_right, hear_left, hear_right, sbp, dbp, blds, tot_chole, hdl_chole, ldl_chole, triglyceride, hemoglobin, urine_protein, serum_creatinine, sgot_ast, sgot_alt, gamma_gtp, smk_stat_type_cd, drk_yn
FROM classified WHERE kind = 'accepted'
