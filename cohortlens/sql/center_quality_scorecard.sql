WITH
/*clean_records*/,
marked AS (
  SELECT center_id,
         (sex IS NULL OR sex = '' OR age IS NULL OR height IS NULL OR weight IS NULL OR sbp IS NULL
          OR dbp IS NULL OR blds IS NULL OR sgot_ast IS NULL OR sgot_alt IS NULL OR gamma_gtp IS NULL
          OR smk_stat_type_cd IS NULL OR drk_yn IS NULL OR drk_yn = '') AS missing,
         coalesce(age NOT BETWEEN 20 AND 100, false) OR coalesce(height NOT BETWEEN 120 AND 220, false)
          OR coalesce(weight NOT BETWEEN 30 AND 200, false) OR coalesce(sbp NOT BETWEEN 60 AND 260, false)
          OR coalesce(dbp NOT BETWEEN 30 AND 150, false) OR coalesce(blds NOT BETWEEN 40 AND 400, false) AS bad,
         coalesce(sex NOT IN ('Male', 'Female'), false) OR coalesce(drk_yn NOT IN ('Y', 'N'), false) AS variant
  FROM cur
)
SELECT center_id, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) FILTER (WHERE missing) / count(*) AS missing_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE bad) / count(*) AS invalid_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE variant) / count(*) AS code_variant_pct
FROM marked GROUP BY center_id
