-- Why a place sits at 0, 0: no pair, an unparseable pair, or a recorded zero.
WITH raw AS (
  SELECT 'country' AS layer, id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM countries
  UNION ALL SELECT 'region', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM regions
  UNION ALL SELECT 'locality', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM localities
  UNION ALL SELECT 'neighbourhood', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM neighbourhoods
  UNION ALL SELECT 'borough', id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM boroughs),
f AS (
  SELECT *,
    coalesce(trim(lbl_latitude) <> '' AND trim(lbl_longitude) <> '', false) AS lp,
    coalesce(trim(geom_latitude) <> '' AND trim(geom_longitude) <> '', false) AS gp,
    coalesce(regexp_full_match(lbl_latitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*') AND regexp_full_match(lbl_longitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*'), false) AS lok,
    coalesce(regexp_full_match(geom_latitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*') AND regexp_full_match(geom_longitude, '\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*'), false) AS gok
  FROM raw),
r AS (
  SELECT layer, id,
    CASE WHEN lp THEN CASE WHEN NOT lok THEN 'unparseable'
                           WHEN CAST(trim(lbl_latitude) AS DOUBLE) = 0 AND CAST(trim(lbl_longitude) AS DOUBLE) = 0 THEN 'zero_label' END
         WHEN gp THEN CASE WHEN NOT gok THEN 'unparseable'
                           WHEN CAST(trim(geom_latitude) AS DOUBLE) = 0 AND CAST(trim(geom_longitude) AS DOUBLE) = 0 THEN 'zero_geometry' END
         ELSE 'missing' END AS reason
  FROM f)
SELECT DISTINCT layer, id, reason FROM r WHERE reason IS NOT NULL
