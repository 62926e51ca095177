-- live_ownership_rates: see lanstat.queries.live_ownership_rates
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
people AS (
    SELECT region_code, age_code, sex_code, content_code, year, population, CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS BIGINT) AS response_id FROM population_cube
    UNION ALL
    SELECT region_code, age_code, sex_code, content_code, year, value, fetched_at, response_id FROM cells WHERE cube = 'population'
),
vehicles AS (
    SELECT region_code, vehicle_code, content_code, year, vehicles, CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS BIGINT) AS response_id
    FROM vehicle_cube
    UNION ALL
    SELECT region_code, vehicle_code, content_code, year, value, fetched_at, response_id FROM cells WHERE cube = 'vehicles'
),
adults AS (
    SELECT region_code, year, CASE WHEN count(population) = count(*) THEN sum(population) ELSE 0 END AS population, max(updated_at) AS counted_at
    FROM (
        SELECT * FROM people WHERE content_code = '000005FF' AND sex_code IN ('1', '2') AND age_code IN ('15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-74', '75-79', '80-')
        QUALIFY row_number() OVER (PARTITION BY region_code, age_code, sex_code, content_code, year ORDER BY updated_at DESC NULLS LAST, response_id DESC NULLS LAST) = 1
    ) x
    GROUP BY region_code, year
),
cars AS (
    SELECT * FROM vehicles
    WHERE vehicle_code = '10' AND content_code = 'TK1001AC'
      AND region_code IN (SELECT region_code FROM region_members WHERE length(region_code) = 4)
    QUALIFY row_number() OVER (PARTITION BY region_code, year ORDER BY updated_at DESC NULLS LAST, response_id DESC NULLS LAST) = 1
)
SELECT c.region_code AS municipality_code, c.year, c.vehicles, CAST(coalesce(a.population, 0) AS BIGINT) AS population,
       CAST(c.vehicles AS DOUBLE) / nullif(a.population, 0) AS vehicles_per_capita, greatest(c.updated_at, a.counted_at) AS updated_at
FROM cars c LEFT JOIN adults a ON a.region_code = c.region_code AND a.year = c.year
