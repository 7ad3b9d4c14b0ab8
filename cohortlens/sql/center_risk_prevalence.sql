WITH
/*clean_records*/,
g AS (
  SELECT center_id, count(*)::BIGINT AS records,
         100.0::DOUBLE * count(*) FILTER (WHERE bp_high_flag = 1) / count(*) AS bp_high_pct,
         100.0::DOUBLE * count(*) FILTER (WHERE blds_high_flag = 1) / count(*) AS blds_high_pct,
         100.0::DOUBLE * count(*) FILTER (WHERE liver_risk_flag = 1) / count(*) AS liver_risk_pct
  FROM clean GROUP BY center_id
)
SELECT g.center_id, c.region, c.center_name, g.records, g.bp_high_pct, g.blds_high_pct, g.liver_risk_pct
FROM g LEFT JOIN centers c ON c.center_id = g.center_id
