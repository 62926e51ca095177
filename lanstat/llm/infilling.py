"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

One regular expression for each row, with counted quantifiers, captures the
prefix, the middle and the suffix in a single match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import free_name

CHARACTER = r"[\x{0}-\x{10FFFF}]"  # any code point
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_BLOCKS = (1024, 32, 1)  # units counted at once


def unit_count(text: Column, unit: str = CHARACTER) -> Column:
    """How many units follow each other from the start of ``text``.

    Large blocks are counted first and single units only in what they leave, so
    a long text never becomes a list of its characters.
    """
    total = F.lit(0).cast("long")
    for size in _BLOCKS:
        block = f"{unit}{{{size}}}+"
        total += F.regexp_count(text, F.lit(block)) * size
        text = F.regexp_replace(text, block, "")
    return total


def _draw(digest: Column, k: int) -> Column:
    """The k-th group of 8 hexadecimal digits, from 0, as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from; a text with none of the three marks comes back exactly."""
    back = {"psm": (PREFIX, SUFFIX, "$1$3$2"), "spm": (SUFFIX, PREFIX, "$2$3$1")}
    parts = {name: F.regexp_replace(output, rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*+)\z", order) for name, (first, second, order) in back.items()}
    return F.when(form == "psm", parts["psm"]).when(form == "spm", parts["spm"]).otherwise(output)


def with_infilling(
    df: DataFrame, key: str = "doc_id", text: str = "text", unit: str = CHARACTER, moved: int = 90, suffix_first: int = 20, seed: int = 1
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_units``, ``middle_units`` and ``output``, replacing columns of these names.

    ``moved`` % of the texts are cut at two places drawn from the key and
    ``seed``: ``psm`` puts prefix, suffix and middle in this order, each behind
    its mark, and ``spm``, ``suffix_first`` % of them, begins with the suffix.
    The rest stay ``plain``, as do empty texts and those that hold a mark;
    their ``prefix_units`` and ``middle_units`` are null.  A null text counts as
    empty, and a null key as an empty one; rows that share a key share the draw.

    ``unit`` is a pattern for what is never cut, by default one character; a
    longer one is a group, such as ``(?:\\s*+\\S++)`` for words.
    Possessive counted groups step over the units without going back, so a
    match takes time in proportion to the text and no stack.
    """
    n, digest, a, b, kind = (free_name(df, base) for base in ("units", "digest", "low", "high", "kind"))
    whole = F.coalesce(F.col(text), F.lit(""))
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = df.withColumns({n: unit_count(whole, unit), digest: F.sha2(seeded.cast("binary"), 256)})
    ends = [_draw(F.col(digest), k) % (F.col(n) + 1) for k in (0, 1)]
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((F.col(n) == 0) | marked | (_draw(F.col(digest), 2) % 100 >= moved), "plain")
        .when(_draw(F.col(digest), 3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    placed = drawn.withColumns({a: F.least(*ends), b: F.greatest(*ends), kind: form})

    pattern = F.concat(F.lit(rf"(?s)\A({unit}{{"), a, F.lit(rf"}}+)({unit}{{"), F.col(b) - F.col(a), F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col(kind) == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    plain = F.col(kind) == "plain"
    return placed.withColumns(
        {
            "n_units": F.col(n),
            "form": F.col(kind),
            "prefix_units": F.when(~plain, F.col(a)),
            "middle_units": F.when(~plain, F.col(b) - F.col(a)),
            "output": F.when(plain, whole).otherwise(F.regexp_replace(whole, pattern, order)),
        }
    ).drop(n, digest, a, b, kind)
