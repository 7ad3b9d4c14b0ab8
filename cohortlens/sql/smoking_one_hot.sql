WITH
/*clean_records*/,
coded AS (SELECT record_id, coalesce(CAST(smk_stat_type_cd AS VARCHAR), 'Unknown') AS v FROM clean),
idx AS (
  SELECT v, (row_number() OVER (ORDER BY count(*) DESC, v ASC) - 1) AS i, count(*) OVER () AS levels
  FROM coded GROUP BY v
)
SELECT c.record_id, idx.i::DOUBLE AS smk_index,
       list_transform(range(0, idx.levels - 1), lambda k: CASE WHEN k = idx.i THEN 1.0 ELSE 0.0 END::DOUBLE) AS smk_one_hot
FROM coded c JOIN idx ON idx.v = c.v
