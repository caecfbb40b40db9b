-- What changed between the oldest and the latest revision of a place.
WITH r AS (
  SELECT * FROM (
    SELECT placetype, id, lastmodified, file_hash, name, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude,
           country_id, region_id, locality_id FROM localities
    UNION ALL SELECT placetype, id, lastmodified, file_hash, name, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude,
           country_id, region_id, locality_id FROM neighbourhoods
    UNION ALL SELECT placetype, id, lastmodified, file_hash, name, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude,
           country_id, region_id, locality_id FROM regions) u
  WHERE id IS NOT NULL AND lastmodified IS NOT NULL),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY placetype, id ORDER BY lastmodified ASC, file_hash DESC) AS rn_first,
    row_number() OVER (PARTITION BY placetype, id ORDER BY lastmodified DESC, file_hash DESC) AS rn_last,
    count(DISTINCT lastmodified) OVER (PARTITION BY placetype, id) AS revisions
  FROM r)
SELECT f.placetype, f.id, f.lastmodified AS first_modified, l.lastmodified AS last_modified,
  f.name IS DISTINCT FROM l.name AS name_changed,
  (f.lbl_latitude IS DISTINCT FROM l.lbl_latitude OR f.lbl_longitude IS DISTINCT FROM l.lbl_longitude
   OR f.geom_latitude IS DISTINCT FROM l.geom_latitude OR f.geom_longitude IS DISTINCT FROM l.geom_longitude) AS point_changed,
  (f.country_id IS DISTINCT FROM l.country_id OR f.region_id IS DISTINCT FROM l.region_id
   OR f.locality_id IS DISTINCT FROM l.locality_id) AS key_changed
FROM o f JOIN o l ON f.placetype = l.placetype AND f.id = l.id
WHERE f.rn_first = 1 AND l.rn_last = 1 AND f.revisions >= 2
