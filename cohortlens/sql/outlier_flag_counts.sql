WITH
/*clean_records*/,
t AS (SELECT count(*)::BIGINT AS n FROM clean),
f AS (
  SELECT 'weight_outlier_flag' AS flag, count(*) FILTER (WHERE weight_outlier_flag = 1)::BIGINT AS flagged FROM clean
  UNION ALL SELECT 'sbp_outlier_flag', count(*) FILTER (WHERE sbp_outlier_flag = 1)::BIGINT FROM clean
  UNION ALL SELECT 'dbp_outlier_flag', count(*) FILTER (WHERE dbp_outlier_flag = 1)::BIGINT FROM clean
  UNION ALL SELECT 'blds_outlier_flag', count(*) FILTER (WHERE blds_outlier_flag = 1)::BIGINT FROM clean
  UNION ALL SELECT 'ast_outlier_flag', count(*) FILTER (WHERE ast_outlier_flag = 1)::BIGINT FROM clean
  UNION ALL SELECT 'alt_outlier_flag', count(*) FILTER (WHERE alt_outlier_flag = 1)::BIGINT FROM clean
  UNION ALL SELECT 'ggtp_outlier_flag', count(*) FILTER (WHERE ggtp_outlier_flag = 1)::BIGINT FROM clean
)
SELECT flag, flagged, t.n AS total_rows, 100.0::DOUBLE * flagged / nullif(t.n, 0) AS pct
FROM f, t
