"""String functions for member labels and codes.

The statistics service prints labels as ``<code> <name>``, sometimes with
leading blanks or a no-break space, and a code that lost its leading zero
(``114`` for ``0114``).  These helpers take such labels apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length argument of ``substring`` meaning "to the end of the text".
_TO_END = 2**31 - 1
# Any leading Unicode white space, no-break space included.
_LEADING_SPACE = r"(?U)^\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substring_between(s: Column | str, start: int, stop: int | None = None) -> Column:
    """Characters ``start`` .. ``stop`` (1-based, inclusive); to the end when ``stop`` is None."""
    s = _col(s)
    if stop is None:
        return F.substring(s, start, _TO_END)
    return F.substring(s, start, stop - start + 1)


def char_length(s: Column | str) -> Column:
    return F.length(_col(s))


def trim_leading_space(s: Column | str) -> Column:
    """Strip leading white space of any kind; inner and trailing text stay."""
    return F.regexp_replace(_col(s), _LEADING_SPACE, "")


def first_token(s: Column | str) -> Column:
    """Text before the first space, or all of it."""
    return F.substring_index(_col(s), " ", 1)


def after_first_token(s: Column | str) -> Column:
    """Text after the first space; NULL when there is no space."""
    s = _col(s)
    pos = F.instr(s, " ")
    return F.when(pos > 0, F.substring(s, pos + 1, F.lit(_TO_END)))


def remove_first(s: Column | str, literal: str) -> Column:
    """Remove the first occurrence of ``literal`` (plain text, not a pattern)."""
    s = _col(s)
    pos = F.instr(s, literal)
    return F.when(
        pos > 0,
        F.concat(F.substring(s, 1, pos - 1), F.substring(s, pos + len(literal), F.lit(_TO_END))),
    ).otherwise(s)


def replace_first(s: Column | str, pattern: str, replacement: str = "") -> Column:
    """Replace the first match of a Java regex (``regexp_replace`` replaces all)."""
    return F.regexp_replace(_col(s), "(?s)^(.*?)(?:" + pattern + ")", "$1" + replacement)


def is_digits(s: Column | str) -> Column:
    """True when the text is non-empty and only ASCII digits 0-9."""
    return _col(s).rlike("^[0-9]+$")


def whole_number_text(s: Column | str) -> Column:
    """A digit string written as a whole number: leading zeros dropped (``0000`` -> ``0``)."""
    return F.regexp_replace(_col(s), "^0+(?=[0-9])", "")


def pad_code(s: Column | str) -> Column:
    """Put ``0`` before 3-character codes only (``114`` -> ``0114``); others unchanged."""
    s = _col(s)
    return F.when(F.length(s) == 3, F.concat(F.lit("0"), s)).otherwise(s)


def to_number(s: Column | str) -> Column:
    """Parse a digit string as bigint; NULL for anything else (``..``, ``1e3``, blanks)."""
    s = _col(s)
    return F.when(is_digits(s), s.try_cast("bigint"))


def number_or_label(s: Column | str) -> Column:
    """The first token as a number written in decimal if it is one, else the whole text."""
    s = _col(s)
    tok = first_token(s)
    return F.when(is_digits(tok), whole_number_text(tok)).otherwise(s)


def code_from_label(label: Column | str) -> Column:
    """Recover a municipality code from a printed label, or NULL.

    Leading white space is removed, the text before the first space must be
    all digits, it is read as a whole number, a 3-digit result gets a ``0``
    in front, and only results longer than 2 characters are kept.  So
    ``' 0114 A'`` and ``'114 A'`` give ``0114`` while ``'01 X county'``,
    ``'0099 C'`` and ``'0114A0010'`` give NULL.
    """
    tok = first_token(trim_leading_space(label))
    code = pad_code(whole_number_text(tok))
    return F.when(is_digits(tok) & (F.length(code) > 2), code)
