-- attach_geography: see lanstat.queries.attach_geography
WITH counties AS (
    SELECT region_code AS county_code,
           regexp_replace(substring(region_label, 4, length(region_label)), ' county', '') AS county_name,
           ordinal
    FROM region_members
    WHERE length(region_code) = 2 AND region_code <> '00'
),
munis AS (
    SELECT region_code AS municipality_code,
           substring(region_label, 6, length(region_label)) AS municipality_name,
           substring(region_code, 1, 2) AS county_code
    FROM region_members
    WHERE length(region_code) = 4
),
v AS (SELECT DISTINCT region_code, vehicle_code, content_code, year, vehicles FROM vehicle_cube WHERE length(region_code) = 4)
SELECT v.region_code, v.vehicle_code, v.content_code, v.year, v.vehicles, substring(v.region_code, 1, 2) AS county_code,
       c.county_name, m.municipality_name
FROM v
LEFT JOIN counties c ON c.county_code = substring(v.region_code, 1, 2)
LEFT JOIN munis m ON m.municipality_code = v.region_code
