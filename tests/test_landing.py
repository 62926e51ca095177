"""Parsing landed documents: accepted rows and quarantined ones."""

from __future__ import annotations

import datetime as dt

from lanstat.plans.landings import members_diff, response_quality
from lanstat.sources import landing
from lanstat.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up metadata documents: a good one, a truncated body, and one variable whose arrays differ in length.
DOCS = [
    (1, "population", T0, '{"title": "t", "variables": [{"code": "Region", "text": "region", '
                          '"values": ["00", "0114"], "valueTexts": ["00 Sweden", "0114 Övre Dal"]}, '
                          '{"code": "Tid", "text": "year", "values": ["2018", "2019"], "valueTexts": ["2018", "2019"]}]}'),
    (2, "population", T0 + dt.timedelta(days=1), '{"title": "t", "variables": [{"code": "Region", "values": ["00"'),
    (3, "population", T0 + dt.timedelta(days=2), '{"title": "t", "variables": [{"code": "Region", "text": "region", '
                                               '"values": ["00", "0117"], "valueTexts": ["00 Sweden", "0117 Älvby"]}, '
                                               '{"code": "Tid", "text": "year", "values": ["2019"], "valueTexts": []}]}'),
]

# Made-up data responses: repeated delivery, NULL body, cut-off body, a short key, a '..' value.
RESPONSES = [
    (10, "population", T0, T0, ["Region", "Alder", "Kon", "Tid"], ["000005FF"],
     '{"data":[{"key":["0114","15-19","1","2019"],"values":["12"]},{"key":["0114","15-19","2"],"values":["3"]}]}'),
    (10, "population", T0, T0, ["Region", "Alder", "Kon", "Tid"], ["000005FF"],
     '{"data":[{"key":["0114","15-19","1","2019"],"values":["12"]},{"key":["0114","15-19","2"],"values":["3"]}]}'),
    (11, "population", T0, T0, ["Region", "Kon", "Alder", "Tid"], ["000005FF"],
     '{"data":[{"key":["0114","2","15-19","2019"],"values":[".."]}]}'),
    (12, "vehicles", T0, T0, ["Region", "Fordonsslag", "Tid"], ["TK1001AC", "TK1001AD"],
     '{"data":[{"key":["0114","10","2019"],"values":["40","2"]}]}'),
    (13, "vehicles", T0, T0, ["Region", "Fordonsslag", "Tid"], ["TK1001AC"], None),
    (14, "vehicles", T0, T0, ["Region", "Fordonsslag", "Tid"], ["TK1001AC"], '{"data":[{"key":["01'),
]


def test_metadata_members_and_quarantine(spark):
    docs = spark.createDataFrame(DOCS, SCHEMAS["cube_metadata"])
    members = {(r["doc_id"], r["variable_code"], r["position"], r["code"], r["label"])
               for r in landing.metadata_members(docs).collect()}
    assert (1, "Region", 1, "0114", "0114 Övre Dal") in members
    assert not any(m[0] == 2 for m in members)
    assert not any(m[0] == 3 and m[1] == "Tid" for m in members)
    assert (3, "Region", 1, "0117", "0117 Älvby") in members
    reasons = {(r["doc_id"], r["variable_code"]) for r in landing.metadata_quarantine(docs).collect()}
    assert reasons == {(2, None), (3, "Tid")}


def test_members_diff(spark):
    docs = spark.createDataFrame(DOCS, SCHEMAS["cube_metadata"])
    got = {(r["doc_id"], r["code"], r["change"]) for r in members_diff(docs).collect()}
    assert got == {(3, "0114", "removed"), (3, "0117", "added")}


def test_landed_cells(spark):
    resp = spark.createDataFrame(RESPONSES, SCHEMAS["landed_responses"])
    cells = sorted(
        (r["response_id"], r["region_code"], r["age_code"], r["sex_code"], r["vehicle_code"], r["year"],
         r["content_code"], r["value"])
        for r in landing.landed_cells(resp).collect()
    )
    assert cells == [
        (10, "0114", "15-19", "1", None, "2019", "000005FF", 12),
        (11, "0114", "15-19", "2", None, "2019", "000005FF", None),
        (12, "0114", None, None, "10", "2019", "TK1001AC", 40),
        (12, "0114", None, None, "10", "2019", "TK1001AD", 2),
    ]
    bad = sorted((r["response_id"], r["cell_index"]) for r in landing.landed_quarantine(resp).collect())
    assert bad == [(10, 1), (13, None), (14, None)]


def test_response_quality(spark):
    resp = spark.createDataFrame(RESPONSES, SCHEMAS["landed_responses"])
    got = {r["cube"]: tuple(r)[1:] for r in response_quality(resp).collect()}
    # deliveries, repeated_rows, rejected_deliveries, accepted_cells, rejected_cells, null_values
    assert got["population"] == (2, 1, 0, 2, 1, 1)
    assert got["vehicles"] == (3, 0, 2, 1, 0, 0)
