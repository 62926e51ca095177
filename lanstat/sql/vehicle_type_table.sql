-- vehicle_type_table: see lanstat.queries.vehicle_type_table
WITH d AS (
    SELECT DISTINCT region_code, vehicle_code, year, vehicles FROM vehicle_cube
    WHERE content_code = 'TK1001AC' AND length(region_code) = 4
),
w AS (
    SELECT region_code, year,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '10'), 0) AS BIGINT) AS v10,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '20'), 0) AS BIGINT) AS v20,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '21'), 0) AS BIGINT) AS v21,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '22'), 0) AS BIGINT) AS v22,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '30'), 0) AS BIGINT) AS v30,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '40'), 0) AS BIGINT) AS v40,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '50'), 0) AS BIGINT) AS v50,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '60'), 0) AS BIGINT) AS v60,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '70'), 0) AS BIGINT) AS v70,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '71'), 0) AS BIGINT) AS v71,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '72'), 0) AS BIGINT) AS v72,
           CAST(coalesce(max(vehicles) FILTER (WHERE vehicle_code = '80'), 0) AS BIGINT) AS v80
    FROM d GROUP BY region_code, year
)
SELECT *, CAST(v10 + v20 + v21 + v22 + v30 + v40 + v50 + v60 + v70 + v71 + v72 + v80 AS BIGINT) AS total FROM w
