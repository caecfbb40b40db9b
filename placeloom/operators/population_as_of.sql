-- Population of countries, regions and localities as of three years, beside the sum of their parts.
WITH localities_now AS (
  SELECT id, country_id, region_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodified DESC NULLS LAST, file_hash DESC NULLS LAST) AS n
        FROM localities WHERE id IS NOT NULL)
  WHERE n = 1),
neighbourhoods_now AS (
  SELECT id, locality_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodified DESC NULLS LAST, file_hash DESC NULLS LAST) AS n
        FROM neighbourhoods WHERE id IS NOT NULL)
  WHERE n = 1),
years AS (SELECT unnest([2010, 2015, 2020]) AS year),
figures AS (
  SELECT s.id, y.year, arg_max(s.population, s.counted_year) AS population
  FROM place_statistics s JOIN years y ON s.counted_year <= y.year
  WHERE s.population IS NOT NULL GROUP BY ALL),
parts AS (
  SELECT 'country' AS layer, country_id AS parent, id FROM localities_now
  UNION ALL SELECT 'region', region_id, id FROM localities_now
  UNION ALL SELECT 'locality', locality_id, id FROM neighbourhoods_now),
places AS (
  SELECT DISTINCT 'country' AS layer, id FROM countries
  UNION SELECT 'region', id FROM regions
  UNION SELECT 'locality', id FROM localities)
SELECT p.layer, p.id, y.year, any_value(own.population) AS population, count(*) AS parts,
       count(f.population) AS parts_counted, CAST(sum(f.population) AS BIGINT) AS parts_population,
       any_value(own.population) - CAST(sum(f.population) AS BIGINT) AS gap
FROM places p
JOIN parts c ON c.layer = p.layer AND c.parent = p.id
CROSS JOIN years y
LEFT JOIN figures f ON f.id = c.id AND f.year = y.year
LEFT JOIN figures own ON own.id = p.id AND own.year = y.year
GROUP BY p.layer, p.id, y.year
