WITH
/*clean_records*/,
long AS (
  SELECT 'age_group' AS dimension, age_group AS group_value, bp_high_flag, blds_high_flag, liver_risk_flag, bmi FROM clean
  UNION ALL
  SELECT 'sex', sex, bp_high_flag, blds_high_flag, liver_risk_flag, bmi FROM clean
)
SELECT dimension, group_value, count(*)::BIGINT AS people,
       100.0::DOUBLE * sum(CASE WHEN bp_high_flag = 1 THEN 1 END) / count(*) AS bp_high_pct,
       100.0::DOUBLE * sum(CASE WHEN blds_high_flag = 1 THEN 1 END) / count(*) AS blds_high_pct,
       100.0::DOUBLE * sum(CASE WHEN liver_risk_flag = 1 THEN 1 END) / count(*) AS liver_risk_pct,
       avg(bmi)::DOUBLE AS avg_bmi
FROM long GROUP BY dimension, group_value
