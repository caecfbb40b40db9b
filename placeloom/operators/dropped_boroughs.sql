-- Raw boroughs rows whose id has no row pointing at a locality with a known country.
SELECT r.* FROM boroughs r
WHERE NOT EXISTS (
  SELECT 1 FROM boroughs k JOIN localities l ON k.locality_id = l.id JOIN countries c ON l.country_id = c.id
  WHERE k.id = r.id)
