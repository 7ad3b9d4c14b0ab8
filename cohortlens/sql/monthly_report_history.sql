-- The lifestyle report over what was loaded by each month's end.
WITH bounds AS (
  SELECT date_trunc('month', min(loaded_at)) AS lo, date_trunc('month', max(loaded_at)) AS hi FROM checkups
),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM bounds),
firsts AS (SELECT DISTINCT ON (record_id, version) * FROM checkups ORDER BY record_id, version, loaded_at),
state AS (
  SELECT m.month, c.* FROM months m JOIN firsts c ON c.loaded_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, c.record_id ORDER BY c.version DESC) = 1
),
flagged AS (
  SELECT month,
    CASE WHEN smk_stat_type_cd IN (1, 2) AND drk_yn = 'N' THEN 'NS_ND' WHEN smk_stat_type_cd IN (1, 2) AND drk_yn = 'Y' THEN 'NS_D'
         WHEN smk_stat_type_cd = 3 AND drk_yn = 'N' THEN 'S_ND' WHEN smk_stat_type_cd = 3 AND drk_yn = 'Y' THEN 'S_D'
         ELSE 'UNKNOWN' END AS lifestyle_group,
    (sbp >= 140 OR dbp >= 90) AS bp, (blds >= 126) AS blds, (sgot_ast > 40 OR sgot_alt > 40 OR gamma_gtp > 60) AS liver
  FROM state
)
SELECT CAST(month AS DATE) AS month, lifestyle_group, count(*) AS people,
  100.0::DOUBLE * nullif(count(*) FILTER (bp), 0) / count(*) AS bp_high_pct,
  100.0::DOUBLE * nullif(count(*) FILTER (blds), 0) / count(*) AS blds_high_pct,
  100.0::DOUBLE * nullif(count(*) FILTER (liver), 0) / count(*) AS liver_risk_pct
FROM flagged GROUP BY ALL
