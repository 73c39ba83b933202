"""Small column expressions used across jobs: text fields, integer sizes, clock arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: ASCII tab..CR and space, NEL, no-break space, Ogham
# space mark, en quad..hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space (Java regex syntax).
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# A size field: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def parse_int32(col: Column) -> Column:
    """The integer a text field spells, or null unless it is ASCII digits that fit 32 bits."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds (null when either is null)."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_text(us: Column) -> Column:
    """A non-negative duration in microseconds as seconds with three decimals.

    Milliseconds are rounded half up on integers, ``(us + 500) div 1000``, so the text
    never depends on floating-point formatting.
    """
    ms = F.floor((us + F.lit(500)) / F.lit(1000)).cast("long")
    whole = F.floor(ms / F.lit(1000)).cast("long")
    frac = ms - whole * F.lit(1000)
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 3, "0"))


def smallest_pow2_exponent(m: Column) -> Column:
    """Smallest ``p >= 0`` with ``m <= 2^p`` for ``m >= 1``: the bit length of ``m - 1``."""
    return F.when(m <= 1, F.lit(0)).otherwise(F.length(F.bin(m - F.lit(1))))


def pow2(p: Column) -> Column:
    """``2^p`` as a long for ``0 <= p <= 62`` (powers of two are exact in a double)."""
    return F.pow(F.lit(2.0), p).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000000)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """An instant rounded down to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    step = seconds * 1000000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))
