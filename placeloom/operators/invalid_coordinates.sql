-- Rows whose chosen coordinate pair is present but does not parse.
WITH raw AS (
  SELECT 'country' AS layer, id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM countries
  UNION ALL SELECT 'region', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM regions
  UNION ALL SELECT 'locality', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM localities
  UNION ALL SELECT 'neighbourhood', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM neighbourhoods
  UNION ALL SELECT 'borough', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM boroughs),
f AS (
  SELECT *,
    CASE WHEN coalesce(trim(lbl_latitude) <> '' AND trim(lbl_longitude) <> '', false) THEN 'label'
         WHEN coalesce(trim(geom_latitude) <> '' AND trim(geom_longitude) <> '', false) THEN 'geometry' END AS chosen
  FROM raw)
SELECT DISTINCT layer, id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude, chosen FROM f
WHERE (chosen = 'label' AND NOT (regexp_full_match(lbl_latitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*') AND regexp_full_match(lbl_longitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*')))
   OR (chosen = 'geometry' AND NOT (regexp_full_match(geom_latitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*') AND regexp_full_match(geom_longitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*')))
