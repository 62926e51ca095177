"""Search for benchmark passages, exact or lightly edited, in a corpus.

The random-walk embedding of Chakraborty, Goldenberg and Koucky reads a string
with a walk that moves on or stays by random bits for each step and symbol;
strings at a small edit distance then agree at most steps.  So samples of the
steps find similar windows, and an exact edit distance decides.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import texts_as_bytes
from lanstat.llm.shingle_join import mix, word_hashes

SIZES = (16, 32, 64, 128)  # window sizes; an item takes the largest that it fills
SAMPLES, SYMBOLS = 32, 12  # repetitions, and steps that each compares
FEW = 4  # items of fewer words open windows at each of their words, others where two follow each other
ITEMS = 20_000  # benchmark items that one search holds
_TEXTS = 1 << 18  # bytes of text that a task searches at once
_BITS = 22
_RNG = np.random.RandomState(23)
_MOVES = _RNG.randint(0, 2, (SIZES[-1], 256)).astype(np.int32)
_STEPS = {size: np.sort(_RNG.randint(size // 8, size, (SAMPLES, SYMBOLS)), axis=1) for size in SIZES}
#: Punctuation, symbols, blanks and controls beyond ASCII.
_MARKS = re.compile("[%s\U0001f000-\U0001fbff]+" % "".join(chr(c) for c in range(128, 1 << 16) if unicodedata.category(chr(c)) in ("Cc", "Cf") or unicodedata.category(chr(c))[0] in "PSZ"))
#: Runs of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer and their kin, kana, Chinese characters, Yi.
_UNDIVIDED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\ua4cf"
    "\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]+"
)
#: Words are runs of digits, letters and what :func:`plain` leaves beyond ASCII; A-Z count as a-z.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_ASCII = bytes(range(128))
_GAP = b" " * SIZES[-1]


def plain(text: bytes) -> bytes:
    """Lower-case words divided by single blanks; each character of a script without blanks is a word."""
    if not text.isascii():
        foreign = "".join(set(text.translate(None, _ASCII).decode(errors="replace")))
        words = text.decode(errors="replace")
        if foreign != foreign.casefold():
            words = words.casefold()
        if _MARKS.search(foreign):
            words = _MARKS.sub(" ", words)
        if _UNDIVIDED.search(foreign):
            words = _UNDIVIDED.sub(lambda run: f" {' '.join(run[0])} ", words)
        text = words.encode()
    return b" ".join(text.translate(_TO_WORDS).split())


def _openings(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, a hash of it and the next (of the last and the first at the end), and one of it alone."""
    starts, words = word_hashes(codes)
    return starts, mix(words * np.uint64(3) + np.roll(words, -1)) >> np.uint64(64 - _BITS), words >> np.uint64(64 - _BITS)


def _samples(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For windows at ``starts``, one hash for each repetition of the symbols that the walk reads at its steps."""
    at, read = starts.astype(np.int64), np.empty((size, len(starts)), dtype=np.uint8)
    for step in range(size):
        read[step] = codes[at]
        at += _MOVES[step][read[step]]
    out = np.empty((SAMPLES, len(starts)), dtype=np.uint64)
    for k, steps in enumerate(_STEPS[size]):
        total = np.full(len(starts), size * SAMPLES + k, dtype=np.uint64)
        for step in steps:
            total *= np.uint64(257)
            total += read[step]
        out[k] = mix(total)
    return out


def edits(item: bytes, text: bytes) -> int:
    """Least edit distance between ``item`` and any stretch of ``text`` (bit-parallel, one column a step)."""
    places: dict[int, int] = defaultdict(int)
    for k, c in enumerate(item):
        places[c] |= 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for c in text:
        same = places.get(c, 0)
        zero = ((((same & up) + up) ^ up) | same | down) & full
        more, less = (down | ~(zero | up)) & full, up & zero
        now += bool(more & top) - bool(less & top)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = (less | ~(zero | more)) & full, more & zero
        best = min(best, now)
    return best


@dataclass
class Index:
    """Benchmark items, and their windows by sampled hash."""

    ids: list
    texts: list[bytes]
    tolerance: float
    openings: np.ndarray  # sizes, added up, of the items' windows that open with two words, or one, of this hash
    known: np.ndarray  # whether a sample with these bits exists
    windows: dict[int, list[tuple[int, int]]]  # hash to (item, where the window starts in it)
    sizes: list[int]

    def search(self, texts: list[bytes]) -> list[dict[int, int]]:
        """For each plain text, the items found in it and their least edit distances."""
        found: list[dict[int, int]] = [{} for _ in texts]
        first = np.cumsum([0] + [len(t) + len(_GAP) for t in texts])
        whole = _GAP.join(texts) + _GAP
        codes = np.frombuffer(whole, dtype=np.uint8)
        starts, pair, word = _openings(codes)
        opened = self.openings[pair] | self.openings[word]
        every, tried = starts[opened > 0], set()
        opened = opened[opened > 0]
        for size in self.sizes:
            starts = every[opened & size > 0]
            for row in _samples(codes, starts, size):
                for k in np.flatnonzero(self.known[row >> np.uint64(64 - _BITS)]):
                    at = int(starts[k])
                    for item, offset in self.windows.get(int(row[k]), ()):
                        doc = int(np.searchsorted(first, at, side="right")) - 1
                        begin, sought = at - offset, self.texts[item]
                        spare = int(len(sought) * self.tolerance)
                        spot = (doc, item, begin // (spare + 1))
                        if spot in tried or found[doc].get(item) == 0:
                            continue
                        tried.add(spot)
                        low = max(int(first[doc]), begin - 2 * spare)
                        segment = whole[low : min(int(first[doc]) + len(texts[doc]), begin + len(sought) + 2 * spare)]
                        distance = 0 if sought in segment else edits(sought, segment)
                        if distance <= spare:
                            found[doc][item] = min(distance, found[doc].get(item, distance))
        return found


def index(items: list[tuple], tolerance: float) -> Index:
    """Index (id, text) pairs by windows at each word of an item that leaves room for what the walk reads."""
    kept = [(i, t) for i, t in ((i, plain((t or "").encode())) for i, t in items) if len(t) >= SIZES[0]]
    openings, known = np.zeros(1 << _BITS, dtype=np.uint8), np.zeros(1 << _BITS, dtype=bool)
    windows, sizes = defaultdict(list), set()
    for item, (_, text) in enumerate(kept):
        size = max(s for s in SIZES if s <= len(text))
        codes = np.frombuffer(text + _GAP, dtype=np.uint8)
        starts, pair, word = _openings(codes)
        room = starts <= len(text) - size // 2  # the walk stays at half of its steps
        openings[pair[room]] |= size
        if len(starts) < FEW:
            openings[word[room]] |= size
        starts = starts[room]
        sizes.add(size)
        for row in _samples(codes, starts, size):
            known[row >> np.uint64(64 - _BITS)] = True
            for h, at in zip(row.tolist(), starts.tolist(), strict=True):
                windows[h].append((item, at))
    return Index([i for i, _ in kept], [t for _, t in kept], tolerance, openings, known, dict(windows), sorted(sizes))


def with_passages(df: DataFrame, benchmark: DataFrame, name: str = "passages", key: str = "item_id", item: str = "text", text: str = "text", tolerance: float = 0.1) -> DataFrame:
    """Add ``name``: an array of (item id, ``edits``), one for each benchmark item that occurs in the whole text.

    An item occurs where a stretch of the text is within ``tolerance`` times
    the item's length of it in edits; case, punctuation and spacing don't
    count.  Lengths and edits are in bytes of UTF-8.  Null and empty texts hold
    nothing.  Items of fewer than 16 bytes are too short to tell a passage by
    and are not searched; one of a single word is found where that word stands
    unchanged.  The benchmark is searched ITEMS items at a time, however
    many it has.
    """
    items = benchmark.select(F.col(key).alias("id"), F.col(item).alias("text")).where(F.col("text").isNotNull())
    kind = items.schema["id"].dataType.simpleString()
    parts = max(1, -(-items.count() // ITEMS))
    column = F.array().cast(f"array<struct<id:{kind},edits:int>>")
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        column = F.concat(column, _search(index(list(zip(mine["id"].to_pylist(), mine["text"].to_pylist(), strict=True)), tolerance), mine.schema.field("id").type, kind)(F.col(text)))
    return df.withColumn(name, column)


def _search(known: Index, id_type: pa.DataType, kind: str):
    row = pa.list_(pa.struct([("id", id_type), ("edits", pa.int32())]))

    def parts(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
        held, size = [], 0
        for text in texts:
            held.append(plain(text))
            size += len(text)
            if size > _TEXTS:
                yield held
                held, size = [], 0
        yield held

    @F.arrow_udf(f"array<struct<id:{kind},edits:int>>")
    def search(column: pa.Array) -> pa.Array:
        found = [f for part in parts(texts_as_bytes(column)) if part for f in known.search(part)]
        return pa.array([[{"id": known.ids[i], "edits": d} for i, d in sorted(f.items())] for f in found], row)

    return search
