"""Fill-in-the-middle, Merkle manifest and quality rules against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from lanstat.llm import infilling, merkle, queries, text_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = "the of and river stone bridge over cold light to in a is it".split()
    rows = [(k, "\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 9))), rng.choice(["en", "en", "en", "dé", None]), "s", k) for k in range(400)]
    odd = [None, "", " \n\t", "a", "😀é\r\n  $1 \\ 𐍈" * 40, "has a <S> mark", "x" * 300_000, "same line\nsame line\n\nsame line", "# * $ % & | < >\x85\xa0", rows[3][1]]
    rows += [(1000 + k, t, None if k % 2 else "en", None, None) for k, t in enumerate(odd)]
    return [*rows, rows[5], (7, "another text of a repeated id", "solo", "s", 3)]


@pytest.fixture(scope="module")
def folder(spark, texts, scratch):
    out = os.path.join(scratch, "manifest")
    spark.createDataFrame(texts, SCHEMA).repartition(5).write.parquet(f"{out}/documents.parquet")
    return out


def test_infilled_texts(spark, folder, texts):
    want = []
    for key, text, *_ in texts:
        text = text or ""
        draws = [int(sha(f"1:{key}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(d % (len(text) + 1) for d in draws[:2])
        form = "plain" if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90 else "spm" if draws[3] % 100 < 20 else "psm"
        out = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        want.append((key, len(text), form, *((None, None) if form == "plain" else (a, b - a)), sha(out), sha(text)))
    assert Counter(tuple(r) for r in queries.infilled_texts(spark, folder).collect()) == Counter(want)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}


def test_infilling_keeps_words_whole(spark):
    df = spark.createDataFrame([(k, " one two  three\nfour five ", "x") for k in range(40)], "doc_id long, text string, form string")
    for r in infilling.with_infilling(df, unit=r"(?:\s*+\S++)", moved=100, suffix_first=0).collect():
        parts = re.fullmatch("(?s)<P>(.*)<S>(.*)<M>(.*)", r["output"]).groups()
        assert r["n_units"] == 5 and [len(p.split()) for p in parts] == [r["prefix_units"], 5 - r["prefix_units"] - r["middle_units"], r["middle_units"]]
    assert infilling.with_infilling(df.limit(0)).count() == 0


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes``, two by two, and for each the digests beside its path."""
    beside, level = [""] * len(nodes), [(d, [k]) for k, d in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 2):
            run = level[k : k + 2]
            for j, (_, under) in enumerate(run):
                for leaf in under:
                    beside[leaf] += "".join(d for i, (d, _) in enumerate(run) if i != j)
            above.append((sha("".join(d for d, _ in run)), [leaf for _, under in run for leaf in under]))
        level = above
    return level[0][0], beside


def test_document_proofs(spark, folder, texts):
    def leaf(key, text, lang, source, n_chars):
        values = (None if v is None else str(v) for v in (key, source, lang, n_chars, text))
        return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    groups: dict = {}
    for row in texts:
        groups.setdefault(row[2], []).append((row[0], leaf(*row), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([d for _, d, _ in sorted(groups[g], key=lambda r: r[:2])]) for g in order]
    root, over = climb([top for top, _ in trees])
    want = Counter()
    for g, (top, beside), above in zip(order, trees, over, strict=True):
        for (key, digest, row), path in zip(sorted(groups[g], key=lambda r: r[:2]), beside, strict=True):
            intact = zlib.crc32(str(key).encode()) % 7 != 0 or row[4] is None
            want[(key, digest, top, root, sha(path + above), intact)] += 1
    found = queries.document_proofs(spark, folder).collect()
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found) == want
    assert all((r["folded_root"] == root) == r["verified"] for r in found) and {r["verified"] for r in found} == {True, False}


@pytest.mark.parametrize("n", [0, 1, 2, 257])
def test_small_trees(spark, n):
    leaves = [sha(str(k)) for k in range(n)]
    rows = merkle.with_proofs(spark.createDataFrame([(k, "g", d, "x") for k, d in enumerate(leaves)], "k long, g string, leaf string, root string"), "g", "k").collect()
    assert len(rows) == n and {r["root"] for r in rows} == ({climb(leaves)[0]} if n else set())


def test_rule_counts(spark, folder, texts):
    want = Counter()
    for key, text, *_ in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        want[(key, *counts, len(words) < 50 or 100 * len(again) > 50 * len(words))] += 1
    found = queries.rule_verdicts(spark, folder).collect()
    assert Counter(tuple(r)[:7] for r in found) == want
    assert not any(r["base_failed"] and r["kept"] for r in found)


def test_rules_tell_prose_from_junk(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = queries.table(spark, folder, "labels")
    judged = queries.rule_verdicts(spark, folder).join(labels, "doc_id").where("n_words >= 50").collect()
    good, junk = ([r["kept"] for r in judged if r["quality"] == q] for q in (1, 0))
    assert sum(good) > 0.995 * len(good) and sum(junk) < 0.05 * len(junk)


def test_rules_without_references(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert text_rules.references(empty) == {} and text_rules.with_rules(empty, {}).count() == 0
    prose = " ".join(f"word{k}" for k in range(60))
    row = text_rules.with_rules(spark.createDataFrame([(1, prose, None, "s", 1)], SCHEMA), {}).first()
    assert row["kept"] and row["class_distance"] is None
    assert text_rules.divergence(*map(text_rules.np.array, ([1.0, 0.0], [0.0, 1.0]))) == 1.0
