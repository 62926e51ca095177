-- csv_export: see lanstat.queries.csv_export
SELECT DISTINCT region_code, region_label, age_code, sex_code, content_code, year, CAST(population AS VARCHAR) AS population
FROM population_cube WHERE year = '2019'
