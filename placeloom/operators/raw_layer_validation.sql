-- Reasons to quarantine raw layer rows, one row per (layer, id, reason).
WITH a AS (
  SELECT 'continent' AS layer, * FROM continents UNION ALL SELECT 'country', * FROM countries
  UNION ALL SELECT 'region', * FROM regions UNION ALL SELECT 'locality', * FROM localities
  UNION ALL SELECT 'neighbourhood', * FROM neighbourhoods UNION ALL SELECT 'borough', * FROM boroughs),
f AS (
  SELECT *,
    coalesce(trim(lbl_latitude) <> '' AND trim(lbl_longitude) <> '', false) AS lp,
    coalesce(trim(geom_latitude) <> '' AND trim(geom_longitude) <> '', false) AS gp,
    coalesce(regexp_full_match(lbl_latitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*') AND regexp_full_match(lbl_longitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*'), false) AS lok,
    coalesce(regexp_full_match(geom_latitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*') AND regexp_full_match(geom_longitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*'), false) AS gok
  FROM a)
SELECT DISTINCT * FROM (
  SELECT layer, id, 'null_id' AS reason FROM f WHERE id IS NULL
  UNION ALL SELECT layer, id, 'blank_name' FROM f WHERE name IS NULL OR trim(name) = ''
  UNION ALL SELECT layer, id, 'bad_coordinates' FROM f WHERE (lp AND NOT lok) OR (NOT lp AND gp AND NOT gok)
  UNION ALL SELECT layer, id, 'no_coordinates' FROM f WHERE NOT lp AND NOT gp
  UNION ALL SELECT layer, id, 'missing_parent_key' FROM f
    WHERE (layer IN ('region', 'locality') AND country_id IS NULL)
       OR (layer IN ('neighbourhood', 'borough') AND locality_id IS NULL)
  UNION ALL SELECT layer, id, 'wrong_placetype' FROM f WHERE placetype IS DISTINCT FROM layer) r
