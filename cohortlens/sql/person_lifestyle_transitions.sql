WITH
/*clean_records*/,
seq AS (
  SELECT lifestyle_group AS from_group,
         lead(lifestyle_group) OVER (PARTITION BY person_id ORDER BY exam_ts, record_id) AS to_group
  FROM clean WHERE person_id IS NOT NULL AND exam_ts IS NOT NULL
)
SELECT from_group, to_group, count(*)::BIGINT AS transitions
FROM seq WHERE to_group IS NOT NULL GROUP BY from_group, to_group
