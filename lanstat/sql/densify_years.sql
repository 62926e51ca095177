-- densify_years: see lanstat.queries.densify_years
WITH cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND year IN ('2015', '2016', '2017', '2018', '2019') AND length(region_code) = 4
),
g AS (
    SELECT region_code, year, CASE WHEN bool_or(population IS NULL) THEN 0 ELSE sum(population) END AS population
    FROM cells GROUP BY region_code, year
),
codes AS (SELECT DISTINCT region_code FROM g),
years AS (SELECT unnest(['2015', '2016', '2017', '2018', '2019']) AS year)
SELECT c.region_code, y.year, CAST(coalesce(g.population, 0) AS BIGINT) AS population
FROM codes c CROSS JOIN years y LEFT JOIN g ON g.region_code = c.region_code AND g.year = y.year
