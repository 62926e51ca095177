-- car_ownership_report_job: see lanstat.queries.car_ownership_report_job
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
),
cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND year IN ('2015', '2016', '2017', '2018', '2019')
),
sel AS (
    SELECT c.*, m.municipality_name, ch.county_code, ch.county_name
    FROM cells c
    JOIN munis m ON c.region_code = m.municipality_code
    JOIN chosen ch ON m.county_code = ch.county_code
),
yearly AS (
    SELECT region_code, year,
           CASE WHEN bool_or(population IS NULL) THEN 0 ELSE sum(population) END AS population
    FROM sel GROUP BY region_code, year
),
observed AS (SELECT DISTINCT region_code, county_code, county_name, municipality_name FROM sel),
years AS (SELECT unnest(['2015', '2016', '2017', '2018', '2019']) AS year),
pby AS (
    SELECT o.region_code AS municipality_code, y.year, CAST(coalesce(v.population, 0) AS BIGINT) AS population,
           o.county_code, o.county_name, o.municipality_name
    FROM observed o CROSS JOIN years y
    LEFT JOIN yearly v ON v.region_code = o.region_code AND v.year = y.year
),
veh AS (
    SELECT DISTINCT v.region_code, v.year, v.vehicles, m.municipality_name, ch.county_code, ch.county_name
    FROM vehicle_cube v
    JOIN munis m ON v.region_code = m.municipality_code
    JOIN chosen ch ON m.county_code = ch.county_code
    WHERE v.vehicle_code = '10' AND v.content_code = 'TK1001AC' AND v.year = '2019'
)
SELECT v.region_code AS municipality_code, v.municipality_name, '10' AS vehicle_code, v.year AS year, v.vehicles,
       p.population, v.county_code, v.county_name,
       CAST(v.vehicles AS DOUBLE) / NULLIF(CAST(p.population AS DOUBLE), 0) AS vehicles_per_capita
FROM veh v LEFT JOIN pby p ON p.municipality_code = v.region_code AND p.year = v.year
