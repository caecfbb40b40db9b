-- Neighbourhood and borough keys that disagree with their locality's.
SELECT DISTINCT * FROM (
  SELECT 'neighbourhood' AS layer, n.id, n.locality_id, n.country_id AS own_country_id,
         l.country_id AS locality_country_id, n.region_id AS own_region_id, l.region_id AS locality_region_id
  FROM neighbourhoods n JOIN localities l ON n.locality_id = l.id
  UNION ALL
  SELECT 'borough', n.id, n.locality_id, n.country_id, l.country_id, n.region_id, l.region_id
  FROM boroughs n JOIN localities l ON n.locality_id = l.id) p
WHERE own_country_id IS DISTINCT FROM locality_country_id OR own_region_id IS DISTINCT FROM locality_region_id
