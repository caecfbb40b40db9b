-- Latest revision per (placetype, id): greatest lastmodified (null oldest),
-- ties to the greatest file_hash.
WITH a AS (
  SELECT * FROM continents UNION ALL SELECT * FROM countries UNION ALL SELECT * FROM regions
  UNION ALL SELECT * FROM localities UNION ALL SELECT * FROM neighbourhoods UNION ALL SELECT * FROM boroughs),
r AS (
  SELECT *, row_number() OVER (PARTITION BY placetype, id ORDER BY lastmodified DESC NULLS LAST, file_hash DESC) AS rn
  FROM a WHERE id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
