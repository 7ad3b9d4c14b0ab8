WITH
/*clean_records*/
SELECT bmi_category, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) FILTER (WHERE bp_high_flag = 1) / count(*) AS bp_high_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE blds_high_flag = 1) / count(*) AS blds_high_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE liver_risk_flag = 1) / count(*) AS liver_risk_pct
FROM clean GROUP BY bmi_category
