"""Credential search against a plain scan of the same texts.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import time

from pyspark.sql import functions as F

from lanstat.llm import credentials, queries

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _scan(text: str | None) -> list[tuple[str, int, int]]:
    """The pattern kinds' places, one match after the other."""
    text = text or ""
    spans = [("assign", *m.span()) for m in re.finditer(ASSIGNED, text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], credentials.KINDS.index(s[0])))


def _texts(count: int) -> list[str | None]:
    rng = random.Random(5)
    code = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    parts = [
        lambda: f"Password = '{code(string.ascii_letters, 3, 12)}' ",
        lambda: f"api_key:{code('0123456789abcdef', 20, 40)}, ",
        lambda: f"AKIA{code(string.ascii_uppercase, 10, 20)}\n",
        lambda: code("0123456789abcdef", 10, 60) + rng.choice([" ", "é", "😀"]),
        lambda: code(string.ascii_letters + string.digits + "+/", 10, 60) + " ",
        lambda: "ordinary words, naïve ones among them ",
    ]
    return ["".join(rng.choice(parts)() for _ in range(rng.randint(0, 12))) for _ in range(count)] + [None, "", "token=", "token=abcdef" * 3]


def test_places_match_a_plain_scan(spark, tmp_path):
    texts = _texts(300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        expected = _scan(text)
        spans = [tuple(s.split(":")) for s in rows[k]["spans"].split(",") if s]
        spans = [(kind, int(first), int(end)) for kind, first, end in spans]
        assert [s for s in spans if s[0] != "random"] == expected
        assert (rows[k]["n_assign"], rows[k]["n_access"], rows[k]["n_hex"]) == tuple(sum(s[0] == kind for s in expected) for kind in credentials.KINDS[:3])
        for _, first, end in (s for s in spans if s[0] == "random"):
            assert all(end <= s[1] or s[2] <= first for s in expected)


def test_redaction_leaves_the_rest_of_the_text(spark):
    docs = credentials.with_secrets(spark.createDataFrame([(t,) for t in _texts(200)], "text string"))
    clean = credentials.redact(F.col("text"), F.col("secrets"), "#").alias("clean")
    for text, spans, found in docs.select("text", F.transform("secrets", lambda s: F.struct(s["first"], s["end"])), clean).collect():
        at, out = 0, ""
        for first, end in spans:
            if first >= at:
                out += text[at:first] + "#"
            at = max(at, end)
        assert found == (out + text[at:] if text is not None else None)


def test_random_letters_without_digits_are_found_and_names_are_not(spark):
    rng = random.Random(3)
    codes = ["".join(rng.choices(string.ascii_letters, k=32)) for _ in range(50)]
    names = ["getElementsByClassNameAndNamespace", "InternationalStatisticalInstitute", "src/main/resources/ApplicationContext", "Donaudampfschifffahrtsgesellschaft"]
    found = credentials.with_secrets(spark.createDataFrame([(c,) for c in codes + names], "text string")).select("text", F.size("secrets")).collect()
    assert sum(n for t, n in found if t in codes) >= 48
    assert not any(n for t, n in found if t in names)


def test_long_texts_of_many_matches(spark):
    rng = random.Random(9)
    text = " ".join("%032x" % rng.getrandbits(128) for _ in range(30_000))
    docs = credentials.with_secrets(spark.createDataFrame([(text,)], "text string"))
    start = time.monotonic()
    assert docs.select(F.size("secrets")).first()[0] == 30_000
    assert time.monotonic() - start < 60
