-- vehicle_label_mismatch: see lanstat.queries.vehicle_label_mismatch
WITH counties AS (
    SELECT region_code AS county_code,
           regexp_replace(substring(region_label, 4, length(region_label)), ' county', '') AS county_name,
           ordinal
    FROM region_members
    WHERE length(region_code) = 2 AND region_code <> '00'
),
munis AS (
    SELECT region_code AS municipality_code,
           substring(region_label, 6, length(region_label)) AS municipality_name,
           substring(region_code, 1, 2) AS county_code
    FROM region_members
    WHERE length(region_code) = 4
),
pairs AS (SELECT DISTINCT region_code, region_label AS vehicle_label FROM vehicle_cube WHERE length(region_code) = 4),
shared AS (SELECT municipality_name, count(*) - 1 AS shared_name FROM munis GROUP BY municipality_name),
j AS (
    SELECT p.region_code, p.vehicle_label, m.municipality_name, s.shared_name
    FROM pairs p LEFT JOIN munis m ON m.municipality_code = p.region_code
    LEFT JOIN shared s ON s.municipality_name = m.municipality_name
)
SELECT region_code, vehicle_label, municipality_name,
       CASE WHEN municipality_name IS NOT NULL THEN
         regexp_replace(regexp_replace(nfc_normalize(vehicle_label), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '')
         = regexp_replace(regexp_replace(nfc_normalize(municipality_name), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') END
         AS same_after_normalizing,
       CAST(shared_name AS BIGINT) AS shared_name
FROM j WHERE municipality_name IS NULL OR vehicle_label <> municipality_name
