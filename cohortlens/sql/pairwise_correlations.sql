WITH
/*clean_records*/,
measured AS (
  SELECT record_id, CASE WHEN 1 IN (bp_high_flag, blds_high_flag, liver_risk_flag) THEN 'high' ELSE 'low' END AS risk,
         unnest(['age', 'bmi', 'waistline', 'sbp', 'dbp', 'blds', 'tot_chole', 'hdl_chole', 'ldl_chole', 'triglyceride',
                 'sgot_ast', 'sgot_alt', 'gamma_gtp']) AS name,
         unnest([age::DOUBLE, bmi, waistline, sbp, dbp, blds, tot_chole, hdl_chole, ldl_chole, triglyceride,
                 sgot_ast, sgot_alt, gamma_gtp]) AS v,
         unnest(range(13)) AS place
  FROM clean
),
paired AS (
  SELECT unnest(['all', a.risk]) AS group_name, a.name AS x, b.name AS y,
         CASE WHEN b.v IS NOT NULL THEN a.v END AS vx, CASE WHEN a.v IS NOT NULL THEN b.v END AS vy
  FROM measured a JOIN measured b ON a.record_id = b.record_id AND a.place < b.place
)
SELECT group_name, x, y, count(vx) AS n,
       CASE WHEN count(vx) > 1 AND min(vx) < max(vx) AND min(vy) < max(vy) THEN corr(vx, vy) END AS r
FROM paired GROUP BY group_name, x, y
