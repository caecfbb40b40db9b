-- Document-layer places with no rank row holding a non-null rank.
WITH p AS (
  SELECT DISTINCT layer, id FROM (
    SELECT 'country' AS layer, id FROM countries UNION ALL SELECT 'region', id FROM regions
    UNION ALL SELECT 'locality', id FROM localities UNION ALL SELECT 'neighbourhood', id FROM neighbourhoods
    UNION ALL SELECT 'borough', id FROM boroughs) a
  WHERE id IS NOT NULL)
SELECT p.layer, p.id, EXISTS (SELECT 1 FROM population_ranks r WHERE r.id = p.id) AS has_null_rank
FROM p
WHERE NOT EXISTS (SELECT 1 FROM population_ranks r WHERE r.id = p.id AND r.population_rank IS NOT NULL)
