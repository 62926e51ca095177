-- response_quality: see lanstat.queries.response_quality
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
per_cube AS (
    SELECT cube, count(*) AS rows, count(DISTINCT response_id) AS deliveries FROM landed_responses GROUP BY cube
),
rej AS (SELECT cube, count(*) FILTER (WHERE NOT accepted) AS rejected_deliveries FROM p GROUP BY cube),
cc AS (
    SELECT cube, count(*) FILTER (WHERE cell_ok) AS accepted_cells, count(*) FILTER (WHERE NOT cell_ok) AS rejected_cells
    FROM ok GROUP BY cube
),
nv AS (SELECT cube, count(*) FILTER (WHERE value IS NULL) AS null_values FROM cells GROUP BY cube)
SELECT per_cube.cube, deliveries, rows - deliveries AS repeated_rows,
       CAST(coalesce(rejected_deliveries, 0) AS BIGINT) AS rejected_deliveries,
       CAST(coalesce(accepted_cells, 0) AS BIGINT) AS accepted_cells,
       CAST(coalesce(rejected_cells, 0) AS BIGINT) AS rejected_cells,
       CAST(coalesce(null_values, 0) AS BIGINT) AS null_values
FROM per_cube LEFT JOIN rej USING (cube) LEFT JOIN cc USING (cube) LEFT JOIN nv USING (cube)
