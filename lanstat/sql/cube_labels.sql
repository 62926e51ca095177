-- cube_labels: see lanstat.queries.cube_labels
SELECT d.region_code, d.region_label, d.vehicle_code, t.vehicle_name, d.content_code, d.year, d.vehicles
FROM (SELECT DISTINCT * FROM vehicle_cube) d LEFT JOIN vehicle_types t ON t.vehicle_code = d.vehicle_code
