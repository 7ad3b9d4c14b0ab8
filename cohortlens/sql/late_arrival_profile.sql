WITH first AS (
  SELECT DISTINCT ON (record_id) center_id, exam_ts, loaded_at,
         (epoch_us(loaded_at) - epoch_us(exam_ts)) / 1000000.0 AS delay_s
  FROM checkups WHERE version = 1
)
SELECT center_id, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE exam_ts IS NULL)::BIGINT AS no_exam_time,
       count(*) FILTER (WHERE delay_s > 60 * 86400)::BIGINT AS late_records,
       100.0::DOUBLE * count(*) FILTER (WHERE delay_s > 60 * 86400) / count(*) AS late_pct,
       max(delay_s / 86400.0)::DOUBLE AS max_delay_days
FROM first GROUP BY center_id
