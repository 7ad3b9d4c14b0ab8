WITH timed AS (
  SELECT * FROM checkups WHERE exam_ts IS NOT NULL
),
latest AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version DESC) = 1
)
SELECT center_id, CAST(timezone('UTC', exam_ts) AS DATE) AS exam_day, count(*)::BIGINT AS records
FROM latest GROUP BY ALL
