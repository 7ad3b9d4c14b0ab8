WITH
/*clean_records*/,
seq AS (
  SELECT lifestyle_group, exam_ts, [bp_high_flag, blds_high_flag, liver_risk_flag] AS flags,
         lead(exam_ts) OVER w AS next_ts,
         lead([bp_high_flag, blds_high_flag, liver_risk_flag]) OVER w AS next_flags
  FROM clean WHERE person_id IS NOT NULL AND exam_ts IS NOT NULL
  WINDOW w AS (PARTITION BY person_id ORDER BY exam_ts, record_id)
),
long AS (
  SELECT lifestyle_group, ['bp_high', 'blds_high', 'liver_risk'][i] AS risk, next_flags[i] AS later,
         (epoch_us(next_ts) - epoch_us(exam_ts)) / 31557600e6 AS years
  FROM seq, range(1, 4) AS r(i) WHERE next_ts IS NOT NULL AND flags[i] = 0
)
SELECT lifestyle_group, risk, count(*)::BIGINT AS pairs, count_if(later = 1)::BIGINT AS onsets, sum(years) AS years,
       CASE WHEN sum(years) > 0 THEN 100.0 * count_if(later = 1) / sum(years) END AS onsets_per_100_years
FROM long GROUP BY lifestyle_group, risk
