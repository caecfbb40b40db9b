-- Deprecated or superseded places, one row per successor id (or one null
-- successor), with whether the successor is an id of the same layer table.
WITH a AS (
  SELECT 'continent' AS t, id, placetype, deprecated, superseded_by FROM continents
  UNION ALL SELECT 'country', id, placetype, deprecated, superseded_by FROM countries
  UNION ALL SELECT 'region', id, placetype, deprecated, superseded_by FROM regions
  UNION ALL SELECT 'locality', id, placetype, deprecated, superseded_by FROM localities
  UNION ALL SELECT 'neighbourhood', id, placetype, deprecated, superseded_by FROM neighbourhoods
  UNION ALL SELECT 'borough', id, placetype, deprecated, superseded_by FROM boroughs),
f AS (
  SELECT *, row_number() OVER () AS rn FROM a
  WHERE coalesce(trim(deprecated) <> '', false) OR coalesce(trim(superseded_by) <> '', false)),
items AS (
  SELECT f.rn, trim(x.item) AS item
  FROM f, unnest(string_split(coalesce(f.superseded_by, ''), ',')) AS x(item)),
good AS (SELECT DISTINCT rn, CAST(item AS BIGINT) AS sid FROM items WHERE regexp_full_match(item, '[+-]?[0-9]+')),
r AS (SELECT f.t, f.placetype, f.id, f.deprecated, g.sid AS successor_id FROM f LEFT JOIN good g ON f.rn = g.rn)
SELECT DISTINCT r.placetype, r.id, r.deprecated, r.successor_id,
  CASE WHEN r.successor_id IS NULL THEN NULL
       ELSE EXISTS (SELECT 1 FROM a WHERE a.t = r.t AND a.id = r.successor_id) END AS successor_exists
FROM r
