WITH
/*clean_records*/,
kept AS (
  SELECT * FROM clean
  WHERE gamma_gtp IS NOT NULL AND sgot_alt IS NOT NULL AND sbp IS NOT NULL AND dbp IS NOT NULL
    AND blds IS NOT NULL AND sgot_ast IS NOT NULL AND waistline IS NOT NULL AND triglyceride IS NOT NULL
    AND age IS NOT NULL AND sex IS NOT NULL AND drk_yn IS NOT NULL AND smk_stat_type_cd IS NOT NULL
    AND bmi IS NOT NULL
),
sx AS (SELECT sex AS v, row_number() OVER (ORDER BY count(*) DESC, sex ASC) - 1 AS i FROM kept GROUP BY sex),
sm AS (
  SELECT CAST(smk_stat_type_cd AS VARCHAR) AS v,
         row_number() OVER (ORDER BY count(*) DESC, CAST(smk_stat_type_cd AS VARCHAR) ASC) - 1 AS i
  FROM kept GROUP BY smk_stat_type_cd
)
SELECT k.record_id,
       [k.gamma_gtp::DOUBLE, k.sgot_alt::DOUBLE, k.sbp::DOUBLE, k.dbp::DOUBLE, k.blds::DOUBLE,
        k.sgot_ast::DOUBLE, k.waistline, k.triglyceride::DOUBLE, k.age::DOUBLE, sx.i::DOUBLE,
        CASE WHEN k.drk_yn = 'Y' THEN 1.0 ELSE 0.0 END::DOUBLE, sm.i::DOUBLE, k.bmi] AS features
FROM kept k
JOIN sx ON sx.v = k.sex
JOIN sm ON sm.v = CAST(k.smk_stat_type_cd AS VARCHAR)
