WITH
/*clean_records*/,
t AS (
  SELECT count(*)::BIGINT AS total,
         count(*) FILTER (WHERE gamma_gtp IS NOT NULL AND sgot_alt IS NOT NULL AND sbp IS NOT NULL
                          AND dbp IS NOT NULL AND blds IS NOT NULL AND sgot_ast IS NOT NULL
                          AND waistline IS NOT NULL AND triglyceride IS NOT NULL AND age IS NOT NULL
                          AND sex IS NOT NULL AND drk_yn IS NOT NULL AND smk_stat_type_cd IS NOT NULL
                          AND bmi IS NOT NULL)::BIGINT AS forest,
         count(*) FILTER (WHERE age IS NOT NULL AND bmi IS NOT NULL AND waistline IS NOT NULL
                          AND sbp IS NOT NULL AND dbp IS NOT NULL AND blds IS NOT NULL
                          AND hdl_chole IS NOT NULL AND triglyceride IS NOT NULL AND hemoglobin IS NOT NULL
                          AND urine_protein IS NOT NULL AND gamma_gtp IS NOT NULL)::BIGINT AS logistic,
         count(*) FILTER (WHERE age IS NOT NULL AND bmi IS NOT NULL AND waistline IS NOT NULL
                          AND sbp IS NOT NULL AND dbp IS NOT NULL AND blds IS NOT NULL
                          AND tot_chole IS NOT NULL AND hdl_chole IS NOT NULL AND ldl_chole IS NOT NULL
                          AND triglyceride IS NOT NULL AND sgot_ast IS NOT NULL AND sgot_alt IS NOT NULL
                          AND gamma_gtp IS NOT NULL)::BIGINT AS mixture
  FROM clean
),
m AS (
  SELECT 'forest' AS model, total, forest AS complete FROM t
  UNION ALL SELECT 'logistic', total, logistic FROM t
  UNION ALL SELECT 'mixture', total, mixture FROM t
)
SELECT model, total AS total_rows, complete AS complete_rows, total - complete AS dropped_rows,
       100.0::DOUBLE * (total - complete) / nullif(total, 0) AS dropped_pct
FROM m
