WITH v AS (
  SELECT DISTINCT ON (record_id, version) * FROM checkups
),
seq AS (
  SELECT record_id, version, lead(version) OVER (PARTITION BY record_id ORDER BY version) AS next_version
  FROM v
),
cells AS (
  
SELECT record_id, version, 'sex' AS column_name, CAST(sex AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'age' AS column_name, CAST(age AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'height' AS column_name, CAST(height AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'weight' AS column_name, CAST(weight AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'waistline' AS column_name, CAST(waistline AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'sight_left' AS column_name, CAST(sight_left AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'sight_right' AS column_name, CAST(sight_right AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'hear_left' AS column_name, CAST(hear_left AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'hear_right' AS column_name, CAST(hear_right AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'sbp' AS column_name, CAST(sbp AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'dbp' AS column_name, CAST(dbp AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'blds' AS column_name, CAST(blds AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'tot_chole' AS column_name, CAST(tot_chole AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'hdl_chole' AS column_name, CAST(hdl_chole AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'ldl_chole' AS column_name, CAST(ldl_chole AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'triglyceride' AS column_name, CAST(triglyceride AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'hemoglobin' AS column_name, CAST(hemoglobin AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'urine_protein' AS column_name, CAST(urine_protein AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'serum_creatinine' AS column_name, CAST(serum_creatinine AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'sgot_ast' AS column_name, CAST(sgot_ast AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'sgot_alt' AS column_name, CAST(sgot_alt AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'gamma_gtp' AS column_name, CAST(gamma_gtp AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'smk_stat_type_cd' AS column_name, CAST(smk_stat_type_cd AS VARCHAR) AS val FROM v  UNION ALL SELECT record_id, version, 'drk_yn' AS column_name, CAST(drk_yn AS VARCHAR) AS val FROM v
)
SELECT s.record_id, s.version AS from_version, s.next_version AS to_version, o.column_name,
       o.val AS old_value, n.val AS new_value
FROM seq s
JOIN cells o ON o.record_id = s.record_id AND o.version = s.version
JOIN cells n ON n.record_id = s.record_id AND n.version = s.next_version AND n.column_name = o.column_name
WHERE s.next_version IS NOT NULL AND o.val IS DISTINCT FROM n.val
