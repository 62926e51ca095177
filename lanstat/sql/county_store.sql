-- county_store: see lanstat.queries.county_store
SELECT 'population' AS cube, CASE WHEN region_code LIKE 'RegSO%' THEN substr(region_code, 6, 2) ELSE substr(region_code, 1, 2) END AS county_code,
       count(DISTINCT region_code) AS regions, count(*) AS cells, count(*) - count(population) AS missing_cells
FROM (SELECT DISTINCT * FROM population_cube) x GROUP BY ALL
UNION ALL
SELECT 'vehicles' AS cube, CASE WHEN region_code LIKE 'RegSO%' THEN substr(region_code, 6, 2) ELSE substr(region_code, 1, 2) END AS county_code,
       count(DISTINCT region_code) AS regions, count(*) AS cells, count(*) - count(vehicles) AS missing_cells
FROM (SELECT DISTINCT * FROM vehicle_cube) x GROUP BY ALL
