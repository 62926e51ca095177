-- cube_slice: see lanstat.queries.cube_slice
SELECT p.* FROM population_cube p
WHERE p.content_code = '000005FF' AND p.sex_code IN ('1', '2') AND p.age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
  AND p.year IN ('2015', '2016', '2017', '2018', '2019')
  AND p.region_code IN (SELECT region_code FROM region_members WHERE length(region_code) = 4 AND starts_with(region_code, '01'))
