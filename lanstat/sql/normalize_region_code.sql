-- normalize_region_code: see lanstat.queries.normalize_region_code
WITH l AS (
    SELECT DISTINCT region_label, regexp_replace(region_label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS clean_label FROM population_cube
),
t AS (
    SELECT region_label,
           CASE WHEN strpos(clean_label, ' ') > 0 THEN substring(clean_label, 1, strpos(clean_label, ' ') - 1) ELSE clean_label END AS tok
    FROM l
),
n AS (
    SELECT region_label, regexp_replace(tok, '^0+([0-9])', '\1') AS num FROM t WHERE regexp_full_match(tok, '[0-9]+')
),
c AS (
    SELECT region_label, CASE WHEN length(num) = 3 THEN '0' || num ELSE num END AS municipality_code FROM n
)
SELECT region_label, municipality_code, substring(municipality_code, 1, 2) AS county_code FROM c WHERE length(municipality_code) > 2
