-- Raw locality rows whose id has no row with a known country.
SELECT r.* FROM localities r
WHERE NOT EXISTS (SELECT 1 FROM localities k JOIN countries c ON k.country_id = c.id WHERE k.id = r.id)
