-- Localities whose region belongs to another country.
SELECT DISTINCT l.id, l.country_id, l.region_id, r.country_id AS region_country_id
FROM localities l JOIN regions r ON l.region_id = r.id
WHERE l.country_id IS NOT NULL AND r.country_id IS NOT NULL AND l.country_id <> r.country_id
