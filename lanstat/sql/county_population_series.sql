-- county_population_series: see lanstat.queries.county_population_series
WITH cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND TRUE AND length(region_code) = 4
)
SELECT substring(region_code, 1, 2) AS county_code, year, CAST(sum(population) AS BIGINT) AS population,
       count(*) FILTER (WHERE population IS NULL) AS null_cells, count(DISTINCT region_code) AS municipalities
FROM cells GROUP BY ALL
