WITH
/*harmonized_records*/
SELECT f.* EXCLUDE (person_id, exam_ts),
  list_filter([
    CASE WHEN f.sex IS DISTINCT FROM r.sex THEN 'sex' END,
    CASE WHEN f.age IS DISTINCT FROM r.age THEN 'age' END,
    CASE WHEN f.height IS DISTINCT FROM r.height THEN 'height' END,
    CASE WHEN f.weight IS DISTINCT FROM r.weight THEN 'weight' END,
    CASE WHEN f.waistline IS DISTINCT FROM r.waistline THEN 'waistline' END,
    CASE WHEN f.sight_left IS DISTINCT FROM r.sight_left THEN 'sight_left' END,
    CASE WHEN f.sight_right IS DISTINCT FROM r.sight_right THEN 'sight_right' END,
    CASE WHEN f.hear_left IS DISTINCT FROM r.hear_left THEN 'hear_left' END,
    CASE WHEN f.hear_right IS DISTINCT FROM r.hear_right THEN 'hear_right' END,
    CASE WHEN f.sbp IS DISTINCT FROM r.sbp THEN 'sbp' END,
    CASE WHEN f.dbp IS DISTINCT FROM r.dbp THEN 'dbp' END,
    CASE WHEN f.blds IS DISTINCT FROM r.blds THEN 'blds' END,
    CASE WHEN f.tot_chole IS DISTINCT FROM r.tot_chole THEN 'tot_chole' END,
    CASE WHEN f.hdl_chole IS DISTINCT FROM r.hdl_chole THEN 'hdl_chole' END,
    CASE WHEN f.ldl_chole IS DISTINCT FROM r.ldl_chole THEN 'ldl_chole' END,
    CASE WHEN f.triglyceride IS DISTINCT FROM r.triglyceride THEN 'triglyceride' END,
    CASE WHEN f.hemoglobin IS DISTINCT FROM r.hemoglobin THEN 'hemoglobin' END,
    CASE WHEN f.urine_protein IS DISTINCT FROM r.urine_protein THEN 'urine_protein' END,
    CASE WHEN f.serum_creatinine IS DISTINCT FROM r.serum_creatinine THEN 'serum_creatinine' END,
    CASE WHEN f.sgot_ast IS DISTINCT FROM r.sgot_ast THEN 'sgot_ast' END,
    CASE WHEN f.sgot_alt IS DISTINCT FROM r.sgot_alt THEN 'sgot_alt' END,
    CASE WHEN f.gamma_gtp IS DISTINCT FROM r.gamma_gtp THEN 'gamma_gtp' END,
    CASE WHEN f.smk_stat_type_cd IS DISTINCT FROM r.smk_stat_type_cd THEN 'smk_stat_type_cd' END,
    CASE WHEN f.drk_yn IS DISTINCT FROM r.drk_yn THEN 'drk_yn' END], lambda name: name IS NOT NULL) AS changed_columns
FROM filled f JOIN cur r USING (record_id)
