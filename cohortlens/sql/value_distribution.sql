WITH
/*clean_records*/,
long AS (
  SELECT 'age' AS column_name, CAST(age AS VARCHAR) AS value FROM cur
  UNION ALL SELECT 'smk_stat_type_cd', CAST(smk_stat_type_cd AS VARCHAR) FROM cur
  UNION ALL SELECT 'drk_yn', drk_yn FROM cur
)
SELECT column_name, value, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
FROM long GROUP BY column_name, value
