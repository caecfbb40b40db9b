-- Raw region rows whose id has no row with a known country.
SELECT r.* FROM regions r
WHERE NOT EXISTS (SELECT 1 FROM regions k JOIN countries c ON k.country_id = c.id WHERE k.id = r.id)
