WITH ranked AS (
  SELECT file_id, sha256,
         first_value(file_id) OVER (PARTITION BY sha256 ORDER BY received_at, file_id) AS first_file_id,
         count(*) OVER (PARTITION BY sha256) AS copies
  FROM upload_files
)
SELECT file_id, sha256, first_file_id, file_id <> first_file_id AS is_repeat
FROM ranked WHERE copies >= 2
