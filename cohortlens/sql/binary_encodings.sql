WITH
/*clean_records*/
SELECT record_id,
       CASE WHEN sex = 'Female' THEN 0.0 ELSE 1.0 END::DOUBLE AS sex_num,
       CASE WHEN drk_yn = 'Y' THEN 1.0 ELSE 0.0 END::DOUBLE AS drk_yn_num
FROM clean
