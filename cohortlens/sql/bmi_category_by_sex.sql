WITH
/*clean_records*/
SELECT sex, bmi_category, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY sex) AS pct_within_sex
FROM clean GROUP BY sex, bmi_category
