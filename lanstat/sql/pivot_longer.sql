-- pivot_longer: see lanstat.queries.pivot_longer
WITH cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND year IN ('2015', '2016', '2017', '2018', '2019') AND length(region_code) = 4
),
g AS (
    SELECT region_code, year, CASE WHEN bool_or(population IS NULL) THEN NULL ELSE sum(population) END AS population
    FROM cells GROUP BY region_code, year
),
wide AS (
    SELECT region_code,
           CAST(max(population) FILTER (WHERE year = '2015') AS BIGINT) AS y2015, CAST(max(population) FILTER (WHERE year = '2016') AS BIGINT) AS y2016, CAST(max(population) FILTER (WHERE year = '2017') AS BIGINT) AS y2017, CAST(max(population) FILTER (WHERE year = '2018') AS BIGINT) AS y2018, CAST(max(population) FILTER (WHERE year = '2019') AS BIGINT) AS y2019
    FROM g GROUP BY region_code
)
SELECT region_code, '2015' AS year, y2015 AS population FROM wide
UNION ALL
SELECT region_code, '2016' AS year, y2016 AS population FROM wide
UNION ALL
SELECT region_code, '2017' AS year, y2017 AS population FROM wide
UNION ALL
SELECT region_code, '2018' AS year, y2018 AS population FROM wide
UNION ALL
SELECT region_code, '2019' AS year, y2019 AS population FROM wide
