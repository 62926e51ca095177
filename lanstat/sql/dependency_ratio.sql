-- dependency_ratio: see lanstat.queries.dependency_ratio
WITH d AS (
    SELECT DISTINCT region_code, age_code, sex_code, population FROM population_cube
    WHERE length(region_code) = 4 AND content_code = '000005FF' AND sex_code IN ('1', '2') AND year = '2019'
      AND age_code IN ('0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49',
                       '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
),
c AS (
    SELECT region_code AS municipality_code,
           CAST(coalesce(sum(population) FILTER (WHERE age_code IN ('0-4', '5-9', '10-14')), 0) AS BIGINT) AS young,
           CAST(coalesce(sum(population) FILTER (WHERE age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39',
                '40-44', '45-49', '50-54', '55-59', '60-64')), 0) AS BIGINT) AS working,
           CAST(coalesce(sum(population) FILTER (WHERE age_code IN ('65-69', '70-74', '75-79', '80-')), 0) AS BIGINT) AS old
    FROM d GROUP BY region_code
),
m AS (
    SELECT region_code AS municipality_code, substring(region_label, 6, length(region_label)) AS municipality_name
    FROM region_members WHERE length(region_code) = 4
)
SELECT c.municipality_code, m.municipality_name, young, working, old,
       CAST(young + old AS DOUBLE) / NULLIF(CAST(working AS DOUBLE), 0) AS dependency_ratio
FROM c LEFT JOIN m USING (municipality_code)
