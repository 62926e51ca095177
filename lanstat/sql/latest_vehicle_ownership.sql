-- latest_vehicle_ownership: see lanstat.queries.latest_vehicle_ownership
WITH munis AS (
    SELECT region_code, substr(region_label, 6) AS municipality_name, substr(region_code, 1, 2) AS county_code
    FROM region_members WHERE length(region_code) = 4
),
counties AS (
    SELECT region_code AS county_code, regexp_replace(substr(region_label, 4), ' county', '') AS county_name
    FROM region_members WHERE length(region_code) = 2 AND region_code <> '00'
),
v AS (
    SELECT DISTINCT region_code, vehicle_code, year, vehicles FROM vehicle_cube
    WHERE content_code = 'TK1001AC' AND region_code IN (SELECT region_code FROM munis)
),
p AS (
    SELECT DISTINCT region_code, age_code, sex_code, year, population FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND region_code IN (SELECT region_code FROM munis) AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
),
adults AS (
    SELECT region_code, year, CASE WHEN count(population) = count(*) THEN sum(population) ELSE 0 END AS population FROM p GROUP BY region_code, year
)
SELECT v.region_code AS municipality_code, municipality_name, m.county_code, county_name, v.vehicle_code, vehicle_name, v.year, vehicles,
       CAST(coalesce(a.population, 0) AS BIGINT) AS population, CAST(vehicles AS DOUBLE) / nullif(a.population, 0) AS vehicles_per_capita
FROM v JOIN munis m USING (region_code)
LEFT JOIN counties c ON c.county_code = m.county_code
LEFT JOIN vehicle_types t ON t.vehicle_code = v.vehicle_code
LEFT JOIN adults a ON a.region_code = v.region_code AND a.year = v.year
WHERE v.year = (SELECT max(year) FROM v WHERE year IN (SELECT year FROM p))
