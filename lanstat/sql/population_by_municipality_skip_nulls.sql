-- population_by_municipality_skip_nulls: see lanstat.queries.population_by_municipality_skip_nulls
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
chosen AS (
    SELECT county_code, county_name FROM counties WHERE ordinal = (SELECT min(ordinal) FROM counties)
),
cells AS (
    SELECT DISTINCT region_code, age_code, sex_code, content_code, year, population
    FROM population_cube
    WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
      AND year = '2019'
),
sel AS (
    SELECT c.*, m.municipality_name, ch.county_code, ch.county_name
    FROM cells c
    JOIN munis m ON c.region_code = m.municipality_code
    JOIN chosen ch ON m.county_code = ch.county_code
)
SELECT region_code AS municipality_code,
       CAST(coalesce(sum(population) FILTER (WHERE sex_code = '1'), 0) AS BIGINT) AS men,
       CAST(coalesce(sum(population) FILTER (WHERE sex_code = '2'), 0) AS BIGINT) AS women,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '15-19'), 0) AS BIGINT) AS age_15_19,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '20-24'), 0) AS BIGINT) AS age_20_24,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '25-29'), 0) AS BIGINT) AS age_25_29,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '30-34'), 0) AS BIGINT) AS age_30_34,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '35-39'), 0) AS BIGINT) AS age_35_39,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '40-44'), 0) AS BIGINT) AS age_40_44,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '45-49'), 0) AS BIGINT) AS age_45_49,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '50-54'), 0) AS BIGINT) AS age_50_54,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '55-59'), 0) AS BIGINT) AS age_55_59,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '60-64'), 0) AS BIGINT) AS age_60_64,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '65-69'), 0) AS BIGINT) AS age_65_69,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '70-74'), 0) AS BIGINT) AS age_70_74,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '75-79'), 0) AS BIGINT) AS age_75_79,
       CAST(coalesce(sum(population) FILTER (WHERE age_code = '80-'), 0) AS BIGINT) AS age_80_plus,
       CAST(coalesce(sum(population) FILTER (WHERE sex_code = '1'), 0)
            + coalesce(sum(population) FILTER (WHERE sex_code = '2'), 0) AS BIGINT) AS population,
       county_code, county_name, municipality_name
FROM sel
GROUP BY region_code, county_code, county_name, municipality_name
