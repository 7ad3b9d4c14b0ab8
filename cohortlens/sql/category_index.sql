WITH
/*clean_records*/,
long AS (
  SELECT 'sex' AS column_name, coalesce(sex, 'Unknown') AS value FROM clean
  UNION ALL SELECT 'drk_yn', coalesce(drk_yn, 'Unknown') FROM clean
  UNION ALL SELECT 'smk_stat_type_cd', coalesce(CAST(smk_stat_type_cd AS VARCHAR), 'Unknown') FROM clean
),
g AS (SELECT column_name, value, count(*)::BIGINT AS records FROM long GROUP BY column_name, value)
SELECT column_name, value, records,
       (row_number() OVER (PARTITION BY column_name ORDER BY records DESC, value ASC) - 1)::DOUBLE AS label_index
FROM g
