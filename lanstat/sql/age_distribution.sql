-- age_distribution: see lanstat.queries.age_distribution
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
),
t AS (SELECT region_code AS municipality_code,
       CAST(coalesce(sum(population) FILTER (WHERE sex_code = '1'), 0) AS BIGINT) AS men,
       CAST(coalesce(sum(population) FILTER (WHERE sex_code = '2'), 0) AS BIGINT) AS women,
       CAST(CASE WHEN bool_or(age_code = '15-19' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '15-19'), 0) END AS BIGINT) AS age_15_19,
       CAST(CASE WHEN bool_or(age_code = '20-24' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '20-24'), 0) END AS BIGINT) AS age_20_24,
       CAST(CASE WHEN bool_or(age_code = '25-29' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '25-29'), 0) END AS BIGINT) AS age_25_29,
       CAST(CASE WHEN bool_or(age_code = '30-34' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '30-34'), 0) END AS BIGINT) AS age_30_34,
       CAST(CASE WHEN bool_or(age_code = '35-39' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '35-39'), 0) END AS BIGINT) AS age_35_39,
       CAST(CASE WHEN bool_or(age_code = '40-44' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '40-44'), 0) END AS BIGINT) AS age_40_44,
       CAST(CASE WHEN bool_or(age_code = '45-49' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '45-49'), 0) END AS BIGINT) AS age_45_49,
       CAST(CASE WHEN bool_or(age_code = '50-54' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '50-54'), 0) END AS BIGINT) AS age_50_54,
       CAST(CASE WHEN bool_or(age_code = '55-59' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '55-59'), 0) END AS BIGINT) AS age_55_59,
       CAST(CASE WHEN bool_or(age_code = '60-64' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '60-64'), 0) END AS BIGINT) AS age_60_64,
       CAST(CASE WHEN bool_or(age_code = '65-69' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '65-69'), 0) END AS BIGINT) AS age_65_69,
       CAST(CASE WHEN bool_or(age_code = '70-74' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '70-74'), 0) END AS BIGINT) AS age_70_74,
       CAST(CASE WHEN bool_or(age_code = '75-79' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '75-79'), 0) END AS BIGINT) AS age_75_79,
       CAST(CASE WHEN bool_or(age_code = '80-' AND population IS NULL) THEN 0 ELSE coalesce(sum(population) FILTER (WHERE age_code = '80-'), 0) END AS BIGINT) AS age_80_plus,
       CAST(coalesce(sum(population) FILTER (WHERE sex_code = '1'), 0)
            + coalesce(sum(population) FILTER (WHERE sex_code = '2'), 0) AS BIGINT) AS population,
       county_code, county_name, municipality_name
FROM sel
GROUP BY region_code, county_code, county_name, municipality_name
)
SELECT (SELECT min(county_code) FROM chosen) AS county_code, age_band, population FROM (
    SELECT '15-19 år' AS age_band, CAST(coalesce(sum(age_15_19), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '20-24 år' AS age_band, CAST(coalesce(sum(age_20_24), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '25-29 år' AS age_band, CAST(coalesce(sum(age_25_29), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '30-34 år' AS age_band, CAST(coalesce(sum(age_30_34), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '35-39 år' AS age_band, CAST(coalesce(sum(age_35_39), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '40-44 år' AS age_band, CAST(coalesce(sum(age_40_44), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '45-49 år' AS age_band, CAST(coalesce(sum(age_45_49), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '50-54 år' AS age_band, CAST(coalesce(sum(age_50_54), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '55-59 år' AS age_band, CAST(coalesce(sum(age_55_59), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '60-64 år' AS age_band, CAST(coalesce(sum(age_60_64), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '65-69 år' AS age_band, CAST(coalesce(sum(age_65_69), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '70-74 år' AS age_band, CAST(coalesce(sum(age_70_74), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '75-79 år' AS age_band, CAST(coalesce(sum(age_75_79), 0) AS BIGINT) AS population FROM t
    UNION ALL
    SELECT '80- år' AS age_band, CAST(coalesce(sum(age_80_plus), 0) AS BIGINT) AS population FROM t
) b
