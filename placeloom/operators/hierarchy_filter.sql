-- Locality hierarchy rows of countries named like a country coded NA.
SELECT con.id AS con_id, con.name AS con_name, cou.id AS cou_id, cou.name AS cou_name,
       coalesce(l.region_id, 0) AS reg_id, r.name AS reg_name, l.id AS loc_id, l.name AS loc_name
FROM localities l
JOIN countries cou ON l.country_id = cou.id
JOIN continents con ON cou.parent_id = con.id
LEFT JOIN regions r ON coalesce(l.region_id, 0) = r.id
WHERE cou.name IN (SELECT name FROM countries WHERE iso_country = 'NA')
