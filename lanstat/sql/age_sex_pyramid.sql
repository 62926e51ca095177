-- age_sex_pyramid: see lanstat.queries.age_sex_pyramid
WITH d AS (
    SELECT DISTINCT region_code, age_code, sex_code, population FROM population_cube
    WHERE length(region_code) = 4 AND content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND year = '2019'
)
SELECT substring(region_code, 1, 2) AS county_code, age_code, sex_code, CAST(sum(population) AS BIGINT) AS population,
       count(*) FILTER (WHERE population IS NULL) AS null_cells
FROM d GROUP BY ALL
