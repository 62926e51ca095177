-- running_county_totals: see lanstat.queries.running_county_totals
WITH d AS (SELECT DISTINCT * FROM landed_responses),
p AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                 AND json_type(body, '$.data') = 'ARRAY' END, false) AS accepted
    FROM d
),
c AS (
    SELECT response_id, cube, fetched_at, landed_at, dimensions, contents,
           unnest(range(len(arr))) AS cell_index, unnest(arr) AS cell
    FROM (SELECT *, CASE WHEN accepted THEN from_json(json_extract(body, '$.data'),
                                       '[{"key": ["VARCHAR"], "values": ["VARCHAR"]}]') END AS arr
          FROM p WHERE accepted) x
),
ok AS (
    SELECT *, coalesce(len(cell.key) = len(dimensions) AND len(cell.values) = len(contents), false) AS cell_ok FROM c
),
v AS (
    SELECT response_id, cube, fetched_at, landed_at, cell_index,
           CASE WHEN list_position(dimensions, 'Region') > 0 THEN cell.key[list_position(dimensions, 'Region')] END AS region_code,
           CASE WHEN list_position(dimensions, 'Alder') > 0 THEN cell.key[list_position(dimensions, 'Alder')] END AS age_code,
           CASE WHEN list_position(dimensions, 'Kon') > 0 THEN cell.key[list_position(dimensions, 'Kon')] END AS sex_code,
           CASE WHEN list_position(dimensions, 'Fordonsslag') > 0 THEN cell.key[list_position(dimensions, 'Fordonsslag')] END AS vehicle_code,
           CASE WHEN list_position(dimensions, 'Tid') > 0 THEN cell.key[list_position(dimensions, 'Tid')] END AS year,
           contents, unnest(range(len(cell.values))) AS content_index, unnest(cell.values) AS raw_value
    FROM ok WHERE cell_ok
),
cells AS (
    SELECT response_id, cube, fetched_at, landed_at, cell_index, content_index, region_code, age_code, sex_code,
           vehicle_code, year, contents[content_index + 1] AS content_code, raw_value,
           CASE WHEN regexp_full_match(raw_value, '[0-9]+') THEN TRY_CAST(raw_value AS BIGINT) END AS value
    FROM v
),
cand AS (
    SELECT region_code, age_code, sex_code, content_code, year, population, CAST(NULL AS TIMESTAMPTZ) AS updated_at,
           CAST(NULL AS BIGINT) AS response_id
    FROM population_cube
    UNION ALL
    SELECT region_code, age_code, sex_code, content_code, year, value, fetched_at, response_id
    FROM cells WHERE cube = 'population'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_code, age_code, sex_code, content_code, year
                                 ORDER BY updated_at DESC NULLS LAST, response_id DESC NULLS LAST) AS rn
    FROM cand
),
now AS (SELECT region_code, year, age_code, sex_code, population FROM ranked WHERE rn = 1 AND content_code = '000005FF' AND length(region_code) = 4 AND sex_code IN ('1', '2') AND age_code <> 'totalt' AND regexp_full_match(age_code, '[0-9]+-[0-9]*')),
start AS (SELECT DISTINCT region_code, year, age_code, sex_code, population FROM population_cube WHERE content_code = '000005FF' AND length(region_code) = 4 AND sex_code IN ('1', '2') AND age_code <> 'totalt' AND regexp_full_match(age_code, '[0-9]+-[0-9]*'))
SELECT substr(n.region_code, 1, 2) AS county_code, n.year, n.age_code, n.sex_code,
       CAST(coalesce(sum(s.population), 0) AS BIGINT) AS starting_population, CAST(coalesce(sum(n.population), 0) AS BIGINT) AS population,
       count(*) - count(n.population) AS missing_cells, count(*) FILTER (WHERE n.population IS DISTINCT FROM s.population) AS changed_cells
FROM now n LEFT JOIN start s USING (region_code, year, age_code, sex_code)
GROUP BY ALL
