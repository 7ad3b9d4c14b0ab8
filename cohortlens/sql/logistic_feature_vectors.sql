WITH
/*clean_records*/,
kept AS (
  SELECT *, coalesce(CAST(smk_stat_type_cd AS VARCHAR), 'Unknown') AS smk_text FROM clean
  WHERE age IS NOT NULL AND bmi IS NOT NULL AND waistline IS NOT NULL AND sbp IS NOT NULL
    AND dbp IS NOT NULL AND blds IS NOT NULL AND hdl_chole IS NOT NULL AND triglyceride IS NOT NULL
    AND hemoglobin IS NOT NULL AND urine_protein IS NOT NULL AND gamma_gtp IS NOT NULL
),
idx AS (
  SELECT smk_text AS v, (row_number() OVER (ORDER BY count(*) DESC, smk_text ASC) - 1) AS i,
         count(*) OVER () AS levels
  FROM kept GROUP BY smk_text
)
SELECT k.record_id,
       list_concat(
         [k.age::DOUBLE, k.bmi, k.waistline, k.sbp::DOUBLE, k.dbp::DOUBLE, k.blds::DOUBLE,
          k.hdl_chole::DOUBLE, k.triglyceride::DOUBLE, k.hemoglobin, k.urine_protein::DOUBLE,
          k.gamma_gtp::DOUBLE],
         list_transform(range(0, idx.levels - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END::DOUBLE),
         [CASE WHEN k.drk_yn = 'Y' THEN 1.0 ELSE 0.0 END::DOUBLE,
          CASE WHEN k.sex = 'Female' THEN 0.0 ELSE 1.0 END::DOUBLE]) AS features
FROM kept k JOIN idx ON idx.v = k.smk_text
