-- subarea_dimension: see lanstat.queries.subarea_dimension
SELECT region_code, region_label FROM region_members WHERE starts_with(region_code, 'RegSO')
