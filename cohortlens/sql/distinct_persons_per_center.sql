SELECT center_id, false AS all_years, year(timezone('UTC', exam_ts))::INTEGER AS exam_year,
       count(DISTINCT person_id)::BIGINT AS persons_estimate
FROM checkups GROUP BY center_id, year(timezone('UTC', exam_ts))
UNION ALL
SELECT center_id, true, NULL::INTEGER, count(DISTINCT person_id)::BIGINT
FROM checkups GROUP BY center_id
