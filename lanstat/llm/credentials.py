"""Detection of credentials by patterns and by tests of randomness, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import free_name

#: A credential behind its name, its value being group 2.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What every text with such a name holds, in lower case.
NAMES = ("passw", "secret", "token", "api_key", "apikey")
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
#: Strings worth testing: 20 characters or more of an encoding's alphabet, with a letter and a digit or a capital after
#: a small letter.  Shorter strings and plain words tell the tests too little: ordinary text would pass for random.
CODED = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9]|[A-Z+/_-]*[a-z][a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}+"

#: Encodings from the narrowest: name, pattern of its alphabet, size, pattern of the alphabet's lower half.
ENCODINGS = [
    ("base16", "[0-9a-f]+|[0-9A-F]+", 16, "[0-7]"),
    ("base32", "[A-Z0-9]+", 36, "[0-9A-H]"),
    ("base36", "[a-z0-9]+", 36, "[0-9a-h]"),
    ("base64", ".+", 64, "[+/_0-9A-T-]"),
]
KINDS = ("assign", "access", "hex", "random")
DISMISSED_WRONGLY = 0.01


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array by ``combine``: each step doubles how far back a total reaches, so n values take log n steps."""

    def step(totals: Column, reach: Column) -> Column:
        further = F.zip_with(F.slice(totals, reach + 1, F.size(totals)), F.slice(totals, F.lit(1), F.size(totals) - reach), combine)
        return F.concat(F.slice(totals, F.lit(1), reach), further)

    reaches = F.array(*(F.lit(1 << k) for k in range(31)))
    return _bind(values, lambda v: F.aggregate(F.filter(reaches, lambda r: r < F.size(v)), v, step))


def _further(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _places(text: Column, pattern: str, may_match: Column) -> Column:
    """Matches of ``pattern`` from left to right: array of (first, end, value), in code points.

    The lengths of the matches and of the pieces between them add up to their places.
    """

    def placed(hits: Column) -> Column:
        before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        ends = _running(F.zip_with(hits, before, lambda hit, gap: F.length(gap) + F.length(hit)), lambda a, b: a + b)
        return F.zip_with(hits, ends, lambda hit, end: F.struct((end - F.length(hit)).alias("first"), end.alias("end"), hit.alias("value")))

    none = F.array().cast("array<struct<first:int,end:int,value:string>>")
    return F.when(may_match, _bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def _apart(found: Column, known: Column) -> Column:
    """Those of ``found`` that overlap none of ``known``.

    In order of where a known span starts and a found one ends, the furthest
    end of the known spans so far tells whether one reaches into the found one.
    """
    value = lambda m, of: F.struct(m["first"].alias("first"), m["end"].alias("end"), of.alias("value"))
    event = lambda at, late, reach, m: F.struct(at.alias("at"), F.lit(late).alias("late"), reach.alias("reach"), m.alias("match"))
    events = F.array_sort(
        F.concat(
            F.transform(found, lambda m: event(m["end"], 0, F.lit(0), value(m, m["value"]))),
            F.transform(known, lambda m: event(m["first"], 1, m["end"], value(m, F.lit("")))),
        )
    )

    def free(ordered: Column) -> Column:
        reach = _running(F.transform(ordered, lambda e: e["reach"]), _further)
        judged = F.zip_with(ordered, reach, lambda e, r: F.when((e["late"] == 0) & (r <= e["match"]["first"]), e["match"]))
        return F.filter(judged, lambda m: m.isNotNull())

    return F.when((F.size(found) > 0) & (F.size(known) > 0), _bind(events, free)).otherwise(found)


def _tail(z: Column) -> Column:
    """Chance that a standard normal exceeds ``z``, by a logistic fit within 0.0002."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _by_encoding(value: Column, pick) -> Column:
    chosen = F.lit(pick(ENCODINGS[-1]))
    for encoding in reversed(ENCODINGS[:-1]):
        chosen = F.when(value.rlike(f"^(?:{encoding[1]})$"), F.lit(pick(encoding))).otherwise(chosen)
    return chosen


def randomness(value: Column) -> Column:
    """How well ``value`` agrees with random characters of its encoding: a p-value.

    Three tests, of which the worst counts: chi-squared uniformity over the
    alphabet, the number of runs in its lower and upper half, and the
    correlation of neighbouring characters.
    """
    n = F.length(value).cast("double")
    letters = F.split(value, "")
    size = _by_encoding(value, lambda e: float(e[2]))
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    free, chi = size - 1, size / n * squares - n
    uniform = _tail((F.cbrt(F.greatest(chi, F.lit(0.0)) / free) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free)))
    halves = F.regexp_replace(value, _by_encoding(value, lambda e: e[3]), F.lit("."))
    low = n - F.length(F.replace(halves, F.lit("."), F.lit("")))
    runs = 1.0 + F.regexp_count(halves, F.lit(r"(?<=\.)(?=[^.])|(?<=[^.])(?=\.)"))
    mixed = 2 * low * (n - low)
    spread = F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9)))
    even = 2 * _tail(F.abs(runs - 1 - mixed / n) / spread)
    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    mean = total(codes) / n
    around = F.greatest(total(F.transform(codes, lambda x: (x - mean) * (x - mean))), F.lit(1e-9))
    nearby = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: (a - mean) * (b - mean))
    apart = 2 * _tail(F.abs(total(nearby) / around + 1 / n) * F.sqrt(n))
    return F.least(F.lit(1.0), 3 * F.least(uniform, even, apart))


def _random(tested: Column) -> Column:
    """Of (first, end, p) triples, those whose randomness stands.

    Strings are dismissed by the Benjamini-Hochberg rule, so that at most a
    share of DISMISSED_WRONGLY of a text's dismissed strings is random.  A
    string's share of that allowance follows its length, since short strings
    can tell little.
    """
    length = lambda t: t["end"] - t["first"]
    total = F.aggregate(tested, F.lit(0.0), lambda sum_, t: sum_ + length(t))
    weighed = _bind(total / F.size(tested), lambda mean: F.transform(tested, lambda t: F.struct((t["p"] * mean / length(t)).alias("p"), t.alias("span"))))

    def standing(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda t: t["p"]))
        passed = F.zip_with(ranked, F.sequence(F.lit(1), F.size(found)), lambda p, rank: F.when(p <= DISMISSED_WRONGLY * rank / F.size(found), p))
        return _bind(F.coalesce(F.array_max(passed), F.lit(-1.0)), lambda bar: F.transform(F.filter(found, lambda t: t["p"] > bar), lambda t: t["span"]))

    return F.when(F.size(tested) > 0, _bind(weighed, standing)).otherwise(tested)


def with_secrets(df: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add ``name``: an array of (first, rank, end), by place; ``KINDS[rank]`` is the kind.

    Places are in characters from 0, the end exclusive.  Pattern kinds may
    overlap one another; a random string is added only where no pattern
    matched.  A null or empty text has an empty array.
    """
    whole, low = F.coalesce(F.col(text), F.lit("")), F.lower(F.coalesce(F.col(text), F.lit("")))
    named = low.contains(NAMES[0])
    for other in NAMES[1:]:
        named = named | low.contains(other)
    raw, known, tested = (free_name(df, n) for n in ("raw_hits", "known_hits", "tested_hits"))
    as_span = lambda rank: lambda m: F.struct(m["first"].alias("first"), F.lit(rank).alias("rank"), m["end"].alias("end"))
    found = df.withColumn(
        raw,
        F.struct(
            F.filter(_places(whole, ASSIGNED, named), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= 6).alias("assign"),
            _places(whole, ACCESS_KEY, whole.contains("AKIA")).alias("access"),
            _places(whole, HEX_KEY, whole.rlike(HEX_KEY)).alias("hex"),
            _places(whole, CODED, whole.rlike(CODED)).alias("coded"),
        ),
    )
    kinds = [F.transform(F.col(raw)[k], as_span(rank)) for rank, k in enumerate(KINDS[:3])]
    found = found.withColumn(known, F.concat(*kinds))
    apart = _apart(F.col(raw)["coded"], F.col(known))
    found = found.withColumn(tested, F.transform(apart, lambda m: F.struct(m["first"].alias("first"), m["end"].alias("end"), randomness(m["value"]).alias("p"))))
    spans = F.array_sort(F.concat(F.col(known), F.transform(_random(F.col(tested)), as_span(3))))
    return found.withColumn(name, F.when((F.size(known) > 0) | (F.size(tested) > 0), spans).otherwise(F.col(known))).drop(raw, known, tested)


def written(spans: Column) -> Column:
    """Spans as text: kind:first:end, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["first"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or stretch of overlapping spans, replaced by ``mark``; unchanged without spans."""
    reach = _running(F.transform(spans, lambda s: s["end"]), _further)

    def pieces(reached: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), F.slice(reached, F.lit(1), F.size(reached) - 1))
        ahead = lambda s, at: F.when(s["first"] >= at, F.concat(F.substring(text, at + 1, s["first"] - at), F.lit(mark))).otherwise("")
        rest = F.substring(text, F.element_at(reached, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.zip_with(spans, before, ahead), ""), rest)

    return F.when(F.size(spans) > 0, _bind(reach, pieces)).otherwise(text)
