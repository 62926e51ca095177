-- largest_areas: see lanstat.queries.largest_areas
WITH cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND year = '2019' AND (regexp_full_match(region_code, '[0-9]{4}\p{L}[0-9]{6}') OR starts_with(region_code, 'RegSO'))
),
sub AS (
    SELECT region_code,
           CASE WHEN starts_with(region_code, 'RegSO') THEN 'group' ELSE 'area' END AS kind,
           CASE WHEN starts_with(region_code, 'RegSO') THEN substring(region_code, 6, 4) ELSE substring(region_code, 1, 4) END AS municipality_code,
           CAST(coalesce(sum(population) FILTER (WHERE sex_code = '1'), 0) AS BIGINT) AS men,
           CAST(coalesce(sum(population) FILTER (WHERE sex_code = '2'), 0) AS BIGINT) AS women,
           CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS null_cells
    FROM cells GROUP BY region_code
)
SELECT CAST(row_number() OVER (ORDER BY men + women DESC, region_code) AS INTEGER) AS rank, region_code, municipality_code,
       CAST(men + women AS BIGINT) AS population
FROM sub WHERE kind = 'area'
ORDER BY rank LIMIT 20
