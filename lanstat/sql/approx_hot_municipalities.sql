-- approx_hot_municipalities: see lanstat.queries.approx_hot_municipalities (its counts are exact)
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
m AS (
    SELECT CASE WHEN length(r) = 4 THEN r
                WHEN regexp_full_match(r, '[0-9]{4}\p{L}[0-9]{6}') THEN substring(r, 1, 4)
                WHEN starts_with(r, 'RegSO') THEN substring(r, 6, 4) END AS municipality_code
    FROM (SELECT CASE WHEN list_position(dimensions, 'Region') > 0 THEN cell.key[list_position(dimensions, 'Region')] END AS r
          FROM ok WHERE cell_ok) x
),
n AS (SELECT count(*) AS total FROM m WHERE municipality_code IS NOT NULL)
SELECT municipality_code, count(*) AS cells, count(*) / any_value(n.total) AS share
FROM m, n WHERE municipality_code IS NOT NULL GROUP BY municipality_code
HAVING count(*) / any_value(n.total) > 0.05
