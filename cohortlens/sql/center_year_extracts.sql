WITH
/*clean_records*/
SELECT center_id, year(exam_ts)::INT AS exam_year, count(*) AS records, count(DISTINCT person_id) AS persons,
       count(*) FILTER (version > 1) AS corrected_records
FROM cur GROUP BY ALL
