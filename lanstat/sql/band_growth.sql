-- band_growth: see lanstat.queries.band_growth
WITH d AS (
    SELECT DISTINCT region_code, age_code, sex_code, year, population FROM population_cube
    WHERE length(region_code) = 4 AND content_code = '000005FF' AND sex_code IN ('1', '2')
      AND age_code IN ('0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49',
                       '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
),
y AS (
    SELECT region_code AS municipality_code, age_code, year, CAST(sum(population) AS BIGINT) AS population,
           CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS null_cells
    FROM d GROUP BY region_code, age_code, year
)
SELECT municipality_code, age_code, year, population, null_cells,
       CASE WHEN CAST(lag(year) OVER w AS INTEGER) = CAST(year AS INTEGER) - 1
            THEN population - lag(population) OVER w END AS change
FROM y
WINDOW w AS (PARTITION BY municipality_code, age_code ORDER BY year)
