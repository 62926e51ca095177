"""Near-duplicate documents by an exact Jaccard join over word shingles.

The order of all shingles (by hash) is cut into fragments.  Two sets that are
similar enough differ in few shingles, so their first fragments share some:
that finds the candidates.  Their overlap is then counted fragment by fragment
and summed for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanstat.llm.batches import runs, slices, texts_as_bytes
from lanstat.llm.components import components
from lanstat.llm.embedding_dedup import spanning
from lanstat.operators.joins import broadcast_if_small
from lanstat.session import ensure_checkpoint_dir

BLOCK = 256  # documents that meet another block at once
ENOUGH = 3  # marks that candidates share, if their first fragments hold that many
CROWD = 256  # documents with one mark, beyond which all of them count as candidates
COLUMNS = 4096  # shingles of a fragment whose overlaps are counted at once
_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.RandomState(5).randint(1, 1 << 62, 256).astype(np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text in bytes starts, and its hash; blanks divide words."""
    letter = np.concatenate([[False], codes != 32, [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(16, len(codes).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_LETTERS[codes] * up[: len(codes)], dtype=np.uint64)])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text's words form one shingle, no words none.

    A-Z count as a-z; blanks, tabs and line ends divide words.
    """
    _, word = word_hashes(np.frombuffer(text.translate(_LOWER), dtype=np.uint8))
    if not len(word):
        return word
    take = min(words, len(word))
    total = np.full(len(word) - take + 1, take, dtype=np.uint64)
    for k in range(take):
        total = mix(total * np.uint64(_BASE) + word[k : len(word) - take + 1 + k])
    return np.unique(total)


def leading(found: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """The first fragment of a set in the order of hashes, and how many shingles any similar set's first fragment shares with it.

    Of a set's shingles, a similar set lacks ``100 - percent`` % at most.  Three
    quarters as many again make up what the fragments surely share.
    """
    size = len(found)
    common = -(-size * percent // 100)
    need = min(common, size * (100 - percent) * 3 // 400 + 1)
    return need, found[: size - common + need]


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections: partial counts by fragment of the shingle order, summed by pair."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    place = np.cumsum(times > 1) - 1
    owner, column = owner[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), int(column[high - 1]) - start + 1), dtype=np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)


def _describe(words: int, percent: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(text, words) for text in texts_as_bytes(batch.column(1))]
            firsts = [leading(found, percent) for found in sets]
            columns = [
                batch.column(0),
                pa.array([len(found) for found in sets], pa.int64()),
                pa.array([int(mix(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else None for found in sets], pa.int64()),
                pa.array([need for need, _ in firsts], pa.int32()),
                pa.array([marks.view(np.int64) for _, marks in firsts], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "print", "need", "marks"])

    return task


def _linked(percent: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "cell"):
            if run.num_rows < 2:
                continue
            sets = [np.frombuffer(s, dtype=np.uint64) for s in run.column("found").to_pylist()]
            both, sizes = overlaps(sets), np.array([len(s) for s in sets])
            similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
            label = spanning(similar)
            hung = np.flatnonzero(label != np.arange(len(label)))
            if len(hung):
                ids = run.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(hung)), ids.take(pa.array(label[hung]))], ["a", "b"])

    return task


def _candidates(rare: DataFrame) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that may share enough marks.

    Pairs are counted where a mark has few sets.  Those of a crowded mark hang on
    its least one, if they have enough crowded marks to be similar by these alone.
    """
    marks = rare.groupBy("mark").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    crowded = F.col("sets") > CROWD
    met = rare.join(marks, "mark").withColumn("crowds", F.count_if(crowded).over(Window.partitionBy("print")))
    alone = met.where(crowded & (F.col("crowds") >= F.col("enough"))).select("mark", "print")
    hung = alone.join(alone.groupBy("mark").agg(F.min("print").alias("b")), "mark").select(F.col("print").alias("a"), "b")
    one, other = (met.where(~crowded).select("mark", *(F.col(c).alias(to) for c, to in (("print", n), ("enough", f"enough_{n}"), ("crowds", f"crowds_{n}")))) for n in "ab")
    missing = F.greatest("enough_a", "enough_b") - F.least("crowds_a", "crowds_b")
    pairs = one.join(other, "mark").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.max(missing).alias("missing"))
    return hung.unionByName(pairs.where("shared >= missing").select("a", "b"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(key, ``n_shingles``, ``component_id``) for each row of ``df``.

    Documents link when their intersection is ``percent`` % of their union at
    least; ``component_id`` is the least key reachable by links, the row's own
    included.  Null and empty texts have no shingles and link with nothing.
    Rows that share a key count as one document, which links by any of their
    texts; a row without a key links with nothing and has no component.

    Equal sets count once until the end.  Similar sets share ``need`` shingles of
    their first fragments (marks), so they still meet when each leaves out its
    ``need - ENOUGH`` most frequent ones, and share ENOUGH of the others:
    neither widespread passages nor a chance mark bring strangers together,
    however many documents there are.  The rest form groups of candidates.  Within a group only
    sets of similar sizes are compared, BLOCK by BLOCK, and only a spanning
    tree of their links leaves the task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    source = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = source.mapInArrow(_describe(words, percent), f"id {kind}, n long, print long, need int, marks array<long>").checkpoint()
    able = described.where(F.col("id").isNotNull() & F.col("print").isNotNull())

    classes = able.groupBy("print", "n").agg(F.min("id").alias("id")).checkpoint()
    copies = able.select("print", "n", F.col("id").alias("copy")).join(classes, ["print", "n"]).where("copy > id").select("print", "n", F.col("copy").alias("id")).distinct()
    entries = able.join(broadcast_if_small(copies), ["print", "n", "id"], "left_anti").select("print", "need", F.explode("marks").alias("mark"))
    # Which marks occur twice is counted on their first 40 bits: short rows, and a chance match only keeps a mark more.
    brief = F.shiftrightunsigned("mark", 24).alias("brief")
    shared = entries.groupBy(brief).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    hits = entries.withColumn("brief", brief).join(shared, "brief").distinct()
    own = Window.partitionBy("print")
    rare = hits.withColumns({"rank": F.row_number().over(own.orderBy("times", "mark")), "all": F.count(F.lit(1)).over(own)}).withColumn("enough", F.least("need", F.lit(ENOUGH))).where("rank <= all - need + enough")
    rare = rare.select("mark", "print", "enough").checkpoint()
    groups = components(_candidates(rare))

    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + F.lit(1e-9)).cast("int")
    members = groups.join(classes, F.col("node") == F.col("print")).select("id", "component", F.posexplode(F.array(step, step - 1)).alias("guest", "step"))
    # Guests of the next greater size meet each other at their own step.
    sizes = members.groupBy("component", "step").agg(F.count(F.lit(1)).alias("n"), F.min("guest").alias("guest")).where("n > 1 AND guest = 0").drop("guest")
    places = members.join(sizes, ["component", "step"]).groupBy("id").agg(F.collect_list(F.struct("component", "step", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))).alias("places"))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([shingles(t, words).tobytes() for t in texts_as_bytes(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("places"), found], ["id", "places", "found"])

    chosen = source.join(broadcast_if_small(places), "id").select("id", "places", "text")
    where = chosen.schema["places"].dataType.simpleString()
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (
        chosen.mapInArrow(sets, f"id {kind}, places {where}, found binary")
        .select("id", "found", F.inline("places"))
        .select("id", "found", "component", "step", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("component", "step", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id", "found")
    )
    links = cells.repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(_linked(percent), f"a {kind}, b {kind}")
    # A key with several texts ties their classes together.
    set_of = F.struct("print", "n")
    several = able.groupBy("id").agg(F.min(set_of).alias("low"), F.max(set_of).alias("high")).where("low != high").select("id")
    ties = able.select("id", "print", "n").join(broadcast_if_small(several), "id").join(classes.withColumnRenamed("id", "least"), ["print", "n"])
    linked = components(links.union(ties.where("id != least").select("id", "least")))
    named = classes.join(linked, F.col("id") == F.col("node"), "left").select("print", "n", F.coalesce("component", "id").alias("component_id"))
    result = described.select("id", F.col("n").alias("n_shingles"), "print").join(named.withColumnRenamed("n", "n_shingles"), ["print", "n_shingles"], "left")
    return result.select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
