-- cube_completeness: see lanstat.queries.cube_completeness
WITH lv AS (
    SELECT *, CASE WHEN region_code = '00' THEN 'nation' WHEN length(region_code) = 2 THEN 'county'
                   WHEN length(region_code) = 4 THEN 'municipality' WHEN starts_with(region_code, 'RegSO') THEN 'group'
                   ELSE 'area' END AS level
    FROM population_cube
),
cellk AS (
    SELECT level, region_code, age_code, sex_code, content_code, year, count(*) AS copies, bool_or(population IS NULL) AS is_null
    FROM lv GROUP BY ALL
)
SELECT level, year, count(DISTINCT region_code) AS regions, count(DISTINCT region_code) * 54 AS expected_cells,
       count(*) AS present_cells, count(*) FILTER (WHERE is_null) AS null_cells, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM cellk GROUP BY level, year
