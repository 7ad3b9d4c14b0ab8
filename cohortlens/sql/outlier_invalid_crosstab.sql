WITH
/*clean_records*/,
long AS (
  SELECT 'weight' AS column_name,
         coalesce(weight < 30 OR weight > 200, false) AS is_outlier,
         coalesce(weight NOT BETWEEN 30 AND 200, false) AS is_invalid FROM cur
  UNION ALL SELECT 'sbp', coalesce(sbp > 250, false), coalesce(sbp NOT BETWEEN 60 AND 260, false) FROM cur
  UNION ALL SELECT 'dbp', coalesce(dbp > 150, false), coalesce(dbp NOT BETWEEN 30 AND 150, false) FROM cur
  UNION ALL SELECT 'blds', coalesce(blds < 40 OR blds > 400, false), coalesce(blds NOT BETWEEN 40 AND 400, false) FROM cur
)
SELECT column_name, is_outlier, is_invalid, count(*)::BIGINT AS records
FROM long GROUP BY ALL
