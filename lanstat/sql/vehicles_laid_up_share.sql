-- vehicles_laid_up_share: see lanstat.queries.vehicles_laid_up_share
WITH d AS (
    SELECT DISTINCT region_code, vehicle_code, content_code, year, vehicles FROM vehicle_cube
    WHERE length(region_code) = 4 AND content_code IN ('TK1001AC', 'TK1001AD')
),
w AS (
    SELECT region_code, vehicle_code, year,
           max(vehicles) FILTER (WHERE content_code = 'TK1001AC') AS in_use,
           max(vehicles) FILTER (WHERE content_code = 'TK1001AD') AS laid_up
    FROM d GROUP BY region_code, vehicle_code, year
)
SELECT region_code, vehicle_code, year, in_use, laid_up,
       CAST(laid_up AS DOUBLE) / NULLIF(CAST(in_use + laid_up AS DOUBLE), 0) AS laid_up_share
FROM w
