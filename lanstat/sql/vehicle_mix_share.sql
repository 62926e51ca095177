-- vehicle_mix_share: see lanstat.queries.vehicle_mix_share
WITH d AS (
    SELECT DISTINCT region_code, vehicle_code, year, vehicles FROM vehicle_cube
    WHERE content_code = 'TK1001AC' AND length(region_code) = 4 AND vehicles IS NOT NULL
),
t AS (SELECT d.*, CAST(sum(vehicles) OVER (PARTITION BY region_code, year) AS BIGINT) AS total FROM d)
SELECT t.region_code, t.year, t.vehicle_code, vt.vehicle_name, t.vehicles, t.total,
       CAST(t.vehicles AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS share
FROM t LEFT JOIN vehicle_types vt ON vt.vehicle_code = t.vehicle_code
