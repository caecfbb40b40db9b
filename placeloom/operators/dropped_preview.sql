-- The first 1,000 dropped locality rows by id, then name (nulls first).
SELECT r.id, r.name, r.country_id, r.region_id FROM localities r
WHERE NOT EXISTS (SELECT 1 FROM localities k JOIN countries c ON k.country_id = c.id WHERE k.id = r.id)
ORDER BY r.id ASC NULLS FIRST, r.name ASC NULLS FIRST
LIMIT 1000
