WITH
/*clean_records*/
SELECT age_group, lifestyle_group, count(*)::BIGINT AS people,
       100.0::DOUBLE * sum(CASE WHEN bp_high_flag = 1 THEN 1 END) / count(*) AS bp_high_pct,
       100.0::DOUBLE * sum(CASE WHEN blds_high_flag = 1 THEN 1 END) / count(*) AS blds_high_pct,
       100.0::DOUBLE * sum(CASE WHEN liver_risk_flag = 1 THEN 1 END) / count(*) AS liver_risk_pct
FROM clean GROUP BY age_group, lifestyle_group
