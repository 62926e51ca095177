-- subarea_rollup_check: see lanstat.queries.subarea_rollup_check
WITH d AS (SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population FROM population_cube),
a AS (
    SELECT substring(region_code, 1, 4) AS municipality_code, age_code, sex_code, content_code, year,
           count(*) AS areas, count(*) FILTER (WHERE population IS NULL) AS null_areas, CAST(sum(population) AS BIGINT) AS areas_sum
    FROM d WHERE regexp_full_match(region_code, '[0-9]{4}\p{L}[0-9]{6}')
    GROUP BY ALL
)
SELECT a.municipality_code, a.age_code, a.sex_code, a.year, a.areas, a.null_areas, a.areas_sum,
       m.population AS municipality_value, m.population - a.areas_sum AS difference
FROM a LEFT JOIN d m ON m.region_code = a.municipality_code AND m.age_code = a.age_code AND m.sex_code = a.sex_code
     AND m.content_code = a.content_code AND m.year = a.year
