-- join_facts: see lanstat.queries.join_facts
WITH cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND TRUE AND length(region_code) = 4
),
g AS (
    SELECT region_code, year, CASE WHEN bool_or(population IS NULL) THEN NULL ELSE sum(population) END AS population
    FROM cells GROUP BY region_code, year
),
v AS (
    SELECT DISTINCT region_code, year, vehicles FROM vehicle_cube
    WHERE vehicle_code = '10' AND content_code = 'TK1001AC' AND length(region_code) = 4
)
SELECT v.region_code, v.year, v.vehicles, CAST(g.population AS BIGINT) AS population
FROM v LEFT JOIN g ON g.region_code = v.region_code AND g.year = v.year
