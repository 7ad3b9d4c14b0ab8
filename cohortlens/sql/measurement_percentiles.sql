WITH
/*clean_records*/,
long AS (
  SELECT lifestyle_group, 'sbp' AS measurement, sbp::DOUBLE AS v FROM clean
  UNION ALL SELECT lifestyle_group, 'dbp', dbp::DOUBLE FROM clean
  UNION ALL SELECT lifestyle_group, 'blds', blds::DOUBLE FROM clean
  UNION ALL SELECT lifestyle_group, 'bmi', bmi FROM clean
  UNION ALL SELECT lifestyle_group, 'triglyceride', triglyceride::DOUBLE FROM clean
  UNION ALL SELECT lifestyle_group, 'gamma_gtp', gamma_gtp::DOUBLE FROM clean
),
ranked AS (
  SELECT lifestyle_group, measurement, v,
         row_number() OVER (PARTITION BY lifestyle_group, measurement ORDER BY v) AS rk,
         count(*) OVER (PARTITION BY lifestyle_group, measurement) AS n
  FROM long WHERE v IS NOT NULL
)
SELECT lifestyle_group, measurement, any_value(n)::BIGINT AS n,
       max(v) FILTER (WHERE rk = greatest(1, ceil(0.25 * n))) AS p25,
       max(v) FILTER (WHERE rk = greatest(1, ceil(0.50 * n))) AS p50,
       max(v) FILTER (WHERE rk = greatest(1, ceil(0.75 * n))) AS p75,
       max(v) FILTER (WHERE rk = greatest(1, ceil(0.95 * n))) AS p95
FROM ranked GROUP BY lifestyle_group, measurement
