-- group_sum: see lanstat.queries.group_sum
WITH cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND TRUE
)
SELECT region_code, year,
       CAST(CASE WHEN bool_or(population IS NULL) THEN NULL ELSE sum(population) END AS BIGINT) AS population,
       CAST(sum(population) AS BIGINT) AS population_skip_nulls
FROM cells GROUP BY region_code, year
