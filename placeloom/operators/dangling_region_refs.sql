-- Localities whose region key names no region.
SELECT DISTINCT l.id, l.region_id, l.region_id IN (0, -1) AS placeholder
FROM localities l
WHERE l.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions r WHERE r.id = l.region_id)
