-- Ids held by two or more raw rows across the six layers.
WITH a AS (
  SELECT * FROM continents UNION ALL SELECT * FROM countries UNION ALL SELECT * FROM regions
  UNION ALL SELECT * FROM localities UNION ALL SELECT * FROM neighbourhoods UNION ALL SELECT * FROM boroughs),
d AS (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM a WHERE id IS NOT NULL) x GROUP BY id)
SELECT a.id, count(*) AS row_count, count(DISTINCT a.placetype) AS layer_count,
       count(DISTINCT a.lastmodified) AS revision_count, count(*) - any_value(d.distinct_rows) AS exact_copies
FROM a JOIN d ON a.id = d.id
GROUP BY a.id HAVING count(*) >= 2
