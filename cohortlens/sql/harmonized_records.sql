cur AS (
  SELECT * FROM checkups
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version DESC) = 1
),
valid AS (
  SELECT * REPLACE (
    CASE WHEN lower(trim(sex, ' ')) IN ('m', 'male') THEN 'Male'
         WHEN lower(trim(sex, ' ')) IN ('f', 'female') THEN 'Female' END AS sex,
    CASE WHEN lower(trim(drk_yn, ' ')) IN ('y', 'yes') THEN 'Y'
         WHEN lower(trim(drk_yn, ' ')) IN ('n', 'no') THEN 'N' END AS drk_yn,
    CASE WHEN smk_stat_type_cd IN (1, 2, 3) THEN smk_stat_type_cd END AS smk_stat_type_cd,
    CASE WHEN age BETWEEN 20 AND 100 THEN age END AS age,
    CASE WHEN height BETWEEN 120 AND 220 THEN height END AS height,
    CASE WHEN weight BETWEEN 30 AND 200 THEN weight END AS weight,
    CASE WHEN sbp BETWEEN 60 AND 260 THEN sbp END AS sbp,
    CASE WHEN dbp BETWEEN 30 AND 150 THEN dbp END AS dbp,
    CASE WHEN blds BETWEEN 40 AND 400 THEN blds END AS blds)
  FROM cur
),
measured AS (
  SELECT sex, age, height, weight, waistline, sight_left, sight_right, hear_left, hear_right, sbp, dbp, blds, tot_chole, hdl_chole, ldl_chole, triglyceride, hemoglobin, urine_protein, serum_creatinine, sgot_ast, sgot_alt, gamma_gtp
  FROM valid
),
by_sex AS (SELECT sex, quantile_disc(COLUMNS(* EXCLUDE (sex)), 0.5) FROM measured GROUP BY sex),
overall AS (SELECT quantile_disc(COLUMNS(* EXCLUDE (sex)), 0.5) FROM measured),
filled AS (
  SELECT v.record_id, v.person_id, v.exam_ts, v.sex,
    coalesce(v.age, s.age, o.age) AS age,
    coalesce(v.height, s.height, o.height) AS height,
    coalesce(v.weight, s.weight, o.weight) AS weight,
    coalesce(v.waistline, s.waistline, o.waistline) AS waistline,
    coalesce(v.sight_left, s.sight_left, o.sight_left) AS sight_left,
    coalesce(v.sight_right, s.sight_right, o.sight_right) AS sight_right,
    coalesce(v.hear_left, s.hear_left, o.hear_left) AS hear_left,
    coalesce(v.hear_right, s.hear_right, o.hear_right) AS hear_right,
    coalesce(v.sbp, s.sbp, o.sbp) AS sbp,
    coalesce(v.dbp, s.dbp, o.dbp) AS dbp,
    coalesce(v.blds, s.blds, o.blds) AS blds,
    coalesce(v.tot_chole, s.tot_chole, o.tot_chole) AS tot_chole,
    coalesce(v.hdl_chole, s.hdl_chole, o.hdl_chole) AS hdl_chole,
    coalesce(v.ldl_chole, s.ldl_chole, o.ldl_chole) AS ldl_chole,
    coalesce(v.triglyceride, s.triglyceride, o.triglyceride) AS triglyceride,
    coalesce(v.hemoglobin, s.hemoglobin, o.hemoglobin) AS hemoglobin,
    coalesce(v.urine_protein, s.urine_protein, o.urine_protein) AS urine_protein,
    coalesce(v.serum_creatinine, s.serum_creatinine, o.serum_creatinine) AS serum_creatinine,
    coalesce(v.sgot_ast, s.sgot_ast, o.sgot_ast) AS sgot_ast,
    coalesce(v.sgot_alt, s.sgot_alt, o.sgot_alt) AS sgot_alt,
    coalesce(v.gamma_gtp, s.gamma_gtp, o.gamma_gtp) AS gamma_gtp,
    v.smk_stat_type_cd, v.drk_yn
  FROM valid v LEFT JOIN by_sex s ON v.sex IS NOT DISTINCT FROM s.sex CROSS JOIN overall o
)
