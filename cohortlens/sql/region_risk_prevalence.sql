WITH
/*clean_records*/
SELECT c.region, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) FILTER (WHERE bp_high_flag = 1) / count(*) AS bp_high_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE blds_high_flag = 1) / count(*) AS blds_high_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE liver_risk_flag = 1) / count(*) AS liver_risk_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE smk_stat_type_cd = 3) / count(*) AS smoker_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE drk_yn = 'Y') / count(*) AS drinker_pct
FROM clean r LEFT JOIN centers c ON c.center_id = r.center_id
GROUP BY c.region
