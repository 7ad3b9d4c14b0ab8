WITH
/*clean_records*/
SELECT smk_stat_type_cd, drk_yn, count(*)::BIGINT AS records,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM cur GROUP BY smk_stat_type_cd, drk_yn
