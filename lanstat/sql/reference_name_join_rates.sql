-- reference_name_join_rates: see lanstat.queries.reference_name_join_rates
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
chosen_munis AS (SELECT municipality_code FROM munis WHERE county_code IN (SELECT county_code FROM chosen)),
cells AS (
    SELECT DISTINCT ON (region_code, age_code, sex_code, year) region_code, region_label, age_code, sex_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-') AND year IN ('2015', '2016', '2017', '2018', '2019')
      AND region_code IN (SELECT municipality_code FROM chosen_munis)
),
per_label AS (
    SELECT regexp_replace(region_label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS label, year,
           CASE WHEN bool_or(population IS NULL) THEN NULL ELSE sum(population) END AS population
    FROM cells GROUP BY 1, 2
),
labels AS (SELECT DISTINCT label FROM per_label),
years AS (SELECT unnest(['2015', '2016', '2017', '2018', '2019']) AS year),
dense AS (
    SELECT l.label, y.year, CAST(coalesce(p.population, 0) AS BIGINT) AS population
    FROM labels l CROSS JOIN years y LEFT JOIN per_label p ON p.label = l.label AND p.year = y.year
),
tok AS (
    SELECT *, CASE WHEN strpos(label, ' ') > 0 THEN substring(label, 1, strpos(label, ' ') - 1) ELSE label END AS t
    FROM dense
),
coded AS (
    SELECT label, year, population,
           CASE WHEN length(regexp_replace(t, '^0+([0-9])', '\1')) = 3 THEN '0' || regexp_replace(t, '^0+([0-9])', '\1')
                ELSE regexp_replace(t, '^0+([0-9])', '\1') END AS municipality_code
    FROM tok WHERE regexp_full_match(t, '[0-9]+')
),
named AS (
    SELECT c.year, c.population, c.municipality_code, m.municipality_name AS population_name
    FROM coded c LEFT JOIN munis m ON m.municipality_code = c.municipality_code
    WHERE length(c.municipality_code) > 2
),
cars AS (
    SELECT DISTINCT ON (region_code, year) region_code, region_label AS vehicle_label, year, vehicles
    FROM vehicle_cube
    WHERE vehicle_code = '10' AND content_code = 'TK1001AC' AND year IN ('2015', '2016', '2017', '2018', '2019')
      AND region_code IN (SELECT municipality_code FROM chosen_munis)
),
joined AS (
    SELECT c.region_code, c.vehicle_label, c.year, c.vehicles, n.municipality_code AS matched_code, n.population
    FROM cars c LEFT JOIN named n ON c.vehicle_label = n.population_name AND c.year = n.year
)
SELECT region_code, vehicle_label, '10' AS vehicle_code, year, vehicles, matched_code, population,
       CASE WHEN population IS NULL OR vehicles IS NULL THEN NULL
            WHEN population <> 0 THEN CAST(vehicles AS DOUBLE) / CAST(population AS DOUBLE)
            WHEN vehicles = 0 THEN CAST('NaN' AS DOUBLE)
            WHEN vehicles > 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST('-Infinity' AS DOUBLE) END AS vehicles_per_capita
FROM joined WHERE year = '2019'
