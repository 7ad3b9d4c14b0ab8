WITH
/*clean_records*/,
cohort AS (
  SELECT * FROM clean WHERE bp_high_flag = 1 OR blds_high_flag = 1 OR liver_risk_flag = 1
)
SELECT age_group, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct_of_cohort,
       100.0::DOUBLE * count(*) FILTER (WHERE smk_stat_type_cd = 3) / count(*) AS smoker_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE drk_yn = 'Y') / count(*) AS drinker_pct
FROM cohort GROUP BY age_group
