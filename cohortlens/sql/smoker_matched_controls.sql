WITH
/*harmonized_records*/,
alike AS (
  SELECT record_id, person_id, epoch_us(exam_ts) AS t, smk_stat_type_cd = 3 AS smoker, sex, drk_yn,
    CASE WHEN age BETWEEN 20 AND 34 THEN 1 WHEN age BETWEEN 35 AND 49 THEN 2
         WHEN age BETWEEN 50 AND 64 THEN 3 ELSE 4 END AS age_band,
    CASE WHEN weight / (height / 100.0 * (height / 100.0)) < 18.5 THEN 1
         WHEN weight / (height / 100.0 * (height / 100.0)) < 25 THEN 2
         WHEN weight / (height / 100.0 * (height / 100.0)) < 30 THEN 3 ELSE 4 END AS bmi_band,
    CASE WHEN sbp >= 140 OR dbp >= 90 OR blds >= 126 OR sgot_ast > 40 OR sgot_alt > 40 OR gamma_gtp > 60
         THEN 1 ELSE 0 END AS risk
  FROM filled
  WHERE person_id IS NOT NULL AND exam_ts IS NOT NULL AND sex IS NOT NULL AND drk_yn IS NOT NULL
    AND smk_stat_type_cd IS NOT NULL
),
nearest AS (
  SELECT s.record_id, min(struct_pack(d := abs(s.t - c.t), id := c.record_id, risk := c.risk)) AS c
  FROM alike s JOIN alike c USING (sex, drk_yn, age_band, bmi_band)
  WHERE s.smoker AND NOT c.smoker AND s.person_id <> c.person_id
  GROUP BY s.record_id
)
SELECT s.record_id, n.c.id AS control_record_id, s.risk, n.c.risk AS control_risk
FROM alike s LEFT JOIN nearest n USING (record_id)
WHERE s.smoker
