-- clean_region_labels: see lanstat.queries.clean_region_labels
WITH l AS (
    SELECT DISTINCT region_label, regexp_replace(region_label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS clean_label FROM population_cube
)
SELECT region_label, clean_label,
       CASE WHEN strpos(clean_label, ' ') > 0 THEN substring(clean_label, 1, strpos(clean_label, ' ') - 1) ELSE clean_label END AS label_code,
       CASE WHEN strpos(clean_label, ' ') > 0 THEN substring(clean_label, strpos(clean_label, ' ') + 1, length(clean_label)) END AS label_name
FROM l
