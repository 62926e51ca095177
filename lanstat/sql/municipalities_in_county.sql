-- municipalities_in_county: see lanstat.queries.municipalities_in_county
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
chosen AS (
    SELECT county_code, county_name FROM counties WHERE ordinal = (SELECT min(ordinal) FROM counties)
)
SELECT DISTINCT p.* FROM population_cube p
WHERE p.region_code IN (SELECT municipality_code FROM munis WHERE county_code IN (SELECT county_code FROM chosen))
