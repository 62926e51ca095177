-- county_rollup_check: see lanstat.queries.county_rollup_check
WITH d AS (SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population FROM population_cube),
m AS (
    SELECT substring(region_code, 1, 2) AS county_code, age_code, sex_code, content_code, year,
           count(*) AS municipalities, count(*) FILTER (WHERE population IS NULL) AS null_municipalities,
           CAST(sum(population) AS BIGINT) AS municipalities_sum
    FROM d WHERE length(region_code) = 4
    GROUP BY ALL
)
SELECT c.region_code AS county_code, c.age_code, c.sex_code, c.year, c.population AS county_value,
       coalesce(m.municipalities, 0) AS municipalities, coalesce(m.null_municipalities, 0) AS null_municipalities,
       m.municipalities_sum, c.population - m.municipalities_sum AS difference
FROM d c LEFT JOIN m ON m.county_code = c.region_code AND m.age_code = c.age_code AND m.sex_code = c.sex_code
     AND m.content_code = c.content_code AND m.year = c.year
WHERE length(c.region_code) = 2 AND c.region_code <> '00'
