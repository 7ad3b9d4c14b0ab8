WITH
/*clean_records*/,
long AS (
  SELECT center_id, 'sex' AS column_name, sex AS value FROM cur
  WHERE sex IS NOT NULL AND sex NOT IN ('Male', 'Female')
  UNION ALL
  SELECT center_id, 'drk_yn', drk_yn FROM cur
  WHERE drk_yn IS NOT NULL AND drk_yn NOT IN ('Y', 'N')
)
SELECT center_id, column_name, value, count(*)::BIGINT AS records
FROM long GROUP BY ALL
