-- Dropped raw rows per layer, by the first reason that applies.
SELECT layer, reason, count(*) AS rows FROM (
  SELECT 'region' AS layer,
         CASE WHEN r.country_id IS NULL THEN 'null_country'
              WHEN r.country_id IN (0, -1) THEN 'placeholder_country'
              ELSE 'unknown_country' END AS reason
  FROM regions r WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.id = r.country_id)
  UNION ALL
  SELECT 'locality',
         CASE WHEN r.country_id IS NULL THEN 'null_country'
              WHEN r.country_id IN (0, -1) THEN 'placeholder_country'
              ELSE 'unknown_country' END
  FROM localities r WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.id = r.country_id)
  UNION ALL
  SELECT 'neighbourhood',
         CASE WHEN n.locality_id IS NULL THEN 'null_locality'
              WHEN n.locality_id IN (0, -1) THEN 'placeholder_locality'
              WHEN NOT EXISTS (SELECT 1 FROM localities l WHERE l.id = n.locality_id) THEN 'unknown_locality'
              ELSE 'locality_without_country' END
  FROM neighbourhoods n
  WHERE NOT EXISTS (SELECT 1 FROM localities l JOIN countries c ON l.country_id = c.id WHERE l.id = n.locality_id)
  UNION ALL
  SELECT 'borough',
         CASE WHEN n.locality_id IS NULL THEN 'null_locality'
              WHEN n.locality_id IN (0, -1) THEN 'placeholder_locality'
              WHEN NOT EXISTS (SELECT 1 FROM localities l WHERE l.id = n.locality_id) THEN 'unknown_locality'
              ELSE 'locality_without_country' END
  FROM boroughs n
  WHERE NOT EXISTS (SELECT 1 FROM localities l JOIN countries c ON l.country_id = c.id WHERE l.id = n.locality_id)
) reasons
GROUP BY layer, reason
