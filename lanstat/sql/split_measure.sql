-- split_measure: see lanstat.queries.split_measure
SELECT region_code, age_code, sex_code, content_code, year,
       CASE WHEN sex_code = '1' THEN population ELSE 0 END AS men,
       CASE WHEN sex_code = '2' THEN population ELSE 0 END AS women
FROM (SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population FROM population_cube
      WHERE sex_code IN ('1', '2')) d
