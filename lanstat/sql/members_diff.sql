-- members_diff: see lanstat.queries.members_diff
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
),
full_fetch AS (SELECT * FROM m WHERE page IS NULL),
docs AS (
    SELECT cube, variable_code, doc_id,
           lag(doc_id) OVER (PARTITION BY cube, variable_code ORDER BY fetched_at, doc_id) AS previous_doc
    FROM (SELECT DISTINCT cube, variable_code, doc_id, fetched_at FROM full_fetch) f
),
pairs AS (SELECT * FROM docs WHERE previous_doc IS NOT NULL),
new AS (
    SELECT p.cube, p.variable_code, p.doc_id, f.code, f.label AS new_label
    FROM pairs p JOIN full_fetch f ON f.cube = p.cube AND f.variable_code = p.variable_code AND f.doc_id = p.doc_id
),
old AS (
    SELECT p.cube, p.variable_code, p.doc_id, f.code, f.label AS old_label
    FROM pairs p JOIN full_fetch f ON f.cube = p.cube AND f.variable_code = p.variable_code AND f.doc_id = p.previous_doc
),
both_sides AS (
    SELECT coalesce(n.cube, o.cube) AS cube, coalesce(n.variable_code, o.variable_code) AS variable_code,
           coalesce(n.doc_id, o.doc_id) AS doc_id, coalesce(n.code, o.code) AS code, o.old_label, n.new_label
    FROM new n FULL OUTER JOIN old o
      ON n.cube = o.cube AND n.variable_code = o.variable_code AND n.doc_id = o.doc_id AND n.code = o.code
)
SELECT cube, variable_code, doc_id, code,
       CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'relabelled' END AS change,
       old_label, new_label
FROM both_sides
WHERE old_label IS NULL OR new_label IS NULL OR old_label <> new_label
