-- latest_members: see lanstat.queries.latest_members
WITH ok AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                 AND json_type(body, '$.variables') = 'ARRAY' END, false) AS accepted
    FROM cube_metadata
),
v AS (
    SELECT doc_id, cube, fetched_at, page, unnest(vars) AS var
    FROM (SELECT *, CASE WHEN accepted THEN from_json(json_extract(body, '$.variables'),
                         '[{"code": "VARCHAR", "text": "VARCHAR", "values": ["VARCHAR"], "valueTexts": ["VARCHAR"]}]') END AS vars,
                 CASE WHEN accepted THEN json_extract(body, '$.page') END AS page
          FROM ok WHERE accepted) x
),
good AS (
    SELECT * FROM v
    WHERE var.values IS NOT NULL AND var.valueTexts IS NOT NULL AND len(var.values) = len(var.valueTexts)
),
m AS (
    SELECT doc_id, cube, fetched_at, page, var.code AS variable_code, var.text AS variable_text,
           unnest(range(len(var.values))) AS position, unnest(var.values) AS code, unnest(var.valueTexts) AS label
    FROM good
)
SELECT cube, variable_code, code, arg_max(struct_pack(l := label, d := doc_id), (epoch_us(fetched_at), doc_id)).l AS label,
       arg_max(doc_id, (epoch_us(fetched_at), doc_id)) AS doc_id
FROM m GROUP BY cube, variable_code, code
