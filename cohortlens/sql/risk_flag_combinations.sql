WITH
/*clean_records*/
SELECT bp_high_flag, blds_high_flag, liver_risk_flag, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM clean GROUP BY bp_high_flag, blds_high_flag, liver_risk_flag
