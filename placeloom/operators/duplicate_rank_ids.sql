-- Ids with two or more rank rows.
WITH ids AS (
  SELECT id FROM continents UNION SELECT id FROM countries UNION SELECT id FROM regions
  UNION SELECT id FROM localities UNION SELECT id FROM neighbourhoods UNION SELECT id FROM boroughs)
SELECT r.id, count(*) AS row_count, min(r.population_rank) AS min_rank, max(r.population_rank) AS max_rank,
       EXISTS (SELECT 1 FROM ids WHERE ids.id = r.id) AS in_places
FROM population_ranks r WHERE r.id IS NOT NULL
GROUP BY r.id HAVING count(*) >= 2
