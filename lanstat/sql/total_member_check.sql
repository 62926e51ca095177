-- total_member_check: see lanstat.queries.total_member_check
WITH d AS (SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population FROM population_cube),
rs AS (SELECT DISTINCT region_code, year, content_code FROM d),
bands AS (SELECT unnest(['0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-']) AS age_code),
age_parts AS (
    SELECT t.region_code, t.year, t.content_code, t.sex_code AS member, t.population AS total,
           (SELECT CAST(sum(p.population) AS BIGINT) FROM d p WHERE p.region_code = t.region_code AND p.year = t.year
              AND p.content_code = t.content_code AND p.sex_code = t.sex_code AND p.age_code IN ('0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')) AS parts_sum,
           17 - (SELECT count(*) FROM d p WHERE p.region_code = t.region_code AND p.year = t.year
              AND p.content_code = t.content_code AND p.sex_code = t.sex_code AND p.age_code IN ('0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
              AND p.population IS NOT NULL) AS missing_parts
    FROM d t WHERE t.age_code = 'totalt'
),
sex_parts AS (
    SELECT t.region_code, t.year, t.content_code, t.age_code AS member, t.population AS total,
           (SELECT CAST(sum(p.population) AS BIGINT) FROM d p WHERE p.region_code = t.region_code AND p.year = t.year
              AND p.content_code = t.content_code AND p.age_code = t.age_code AND p.sex_code IN ('1', '2')) AS parts_sum,
           2 - (SELECT count(*) FROM d p WHERE p.region_code = t.region_code AND p.year = t.year
              AND p.content_code = t.content_code AND p.age_code = t.age_code AND p.sex_code IN ('1', '2')
              AND p.population IS NOT NULL) AS missing_parts
    FROM d t WHERE t.sex_code = '1+2' AND (t.age_code = 'totalt' OR t.age_code IN ('0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-'))
),
checks AS (
    SELECT region_code, year, 'age' AS "check", member, total, parts_sum, missing_parts FROM age_parts
    WHERE member IN ('1', '2', '1+2')
    UNION ALL
    SELECT region_code, year, 'sex' AS "check", member, total, parts_sum, missing_parts FROM sex_parts
)
SELECT region_code, year, "check", member, total, parts_sum, CAST(missing_parts AS BIGINT) AS missing_parts
FROM checks
WHERE total IS NULL OR missing_parts > 0 OR total <> parts_sum
