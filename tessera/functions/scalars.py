"""Scalar column functions built only from Spark's own expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Word characters in the Unicode sense: letters, digits and underscore.
UNICODE_NON_WORD = r"[^\p{L}\p{N}_]+"
# Word characters in the ASCII sense.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
# Runs of white space.
BLANKS = r"\s+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_field(col: ColumnOrName, sep: str, index: int) -> Column:
    """Zero-based field of a string split on a literal separator; null when the
    line has too few fields."""
    return F.get(F.split(_col(col), re.escape(sep), -1), index)


def tokenize(col: ColumnOrName, unicode: bool = True) -> Column:
    """Split text on every run of non-word characters, keeping the empty tokens a
    leading or trailing separator produces."""
    return F.split(_col(col), UNICODE_NON_WORD if unicode else ASCII_NON_WORD, -1)


def trim_blanks(col: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def split_blanks(col: ColumnOrName) -> Column:
    """Split on runs of white space, ignoring leading and trailing white space."""
    trimmed = trim_blanks(col)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANKS, -1))


def lowercase(col: ColumnOrName) -> Column:
    """Lower-case text with full Unicode case mapping."""
    return F.lower(_col(col))


def regex_extract(col: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Group of the first match; the empty string when nothing matches."""
    return F.regexp_extract(_col(col), pattern, group)


def strip_non_ascii(col: ColumnOrName) -> Column:
    """Delete every character above code point 127, with no transliteration."""
    return F.regexp_replace(_col(col), r"[^\x00-\x7F]", "")


def format_values(template: str, *cols: ColumnOrName) -> Column:
    """printf-style report text, e.g. ``format_values("%s\\t%.2fF", id, temp)``.
    Round numbers first: ``%.2f`` itself rounds half-even on some engines."""
    return F.format_string(template, *[_col(c) for c in cols])


def tenths_c_to_f(col: ColumnOrName) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, in double precision and in
    the order t * 0.1 * 1.8 + 32."""
    return _col(col).cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def round_half_up(col: ColumnOrName, scale: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(_col(col), scale)


def exact_mean(total: ColumnOrName, count: ColumnOrName, scale: int = 2) -> Column:
    """Mean of an exact decimal total over a count, rounded half away from zero to
    ``scale`` decimals, as a double; null when the count is 0.

    The rounding is done in integers, so it is exact for any count: with ``u``
    the total in units of 10^-10 (totals carry at most 10 fractional digits),
    the rounded mean in units of 10^-scale is
    ``sign(u) * floor((2|u| * 10^scale + n * 10^10) / (2 * n * 10^10))``.  Floor
    division is written as ``(a - pmod(a, b)) / b``, whose quotient is a whole
    number, so no intermediate rounding can move it."""
    n = _col(count).cast("decimal(38,0)")
    units = (_col(total).cast("decimal(38,10)") * F.lit(10 ** 10)).cast("decimal(38,0)")
    a = F.abs(units) * F.lit(2 * 10 ** scale) + n * F.lit(10 ** 10)
    b = n * F.lit(2 * 10 ** 10)
    whole = ((a - F.pmod(a, b)) / b).cast("long")
    rounded = F.when(units < 0, -whole).otherwise(whole)
    return F.when(_col(count) > 0, rounded / F.lit(float(10 ** scale)))


def money(col: ColumnOrName, precision: int = 12) -> Column:
    """A float or double amount read as the two-decimal value it encodes."""
    return F.round(_col(col).cast("double"), 2).cast(f"decimal({precision},2)")


def parse_date(col: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; null when the text does not parse under the pattern."""
    return F.try_to_date(_col(col), fmt)


def parse_iso_date(col: ColumnOrName) -> Column:
    """Text that is exactly yyyy-MM-dd and a real calendar day to a date, else null."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


_LOCAL_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_local_timestamp(col: ColumnOrName) -> Column:
    """Zone-less ``yyyy-MM-ddTHH:mm:ss`` text to TIMESTAMP_NTZ, built from its
    parts so no session time zone (and no daylight-saving gap) is involved;
    null when the text has another shape or is not a real date and time."""
    c = _col(col)
    parts = [F.regexp_extract(c, _LOCAL_TS, i).cast("int") for i in range(1, 7)]
    return F.when(c.rlike(_LOCAL_TS), F.try_make_timestamp_ntz(*parts))


def epoch_micros(col: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, exactly."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(col))


def unit_interval(seed: int, *cols: ColumnOrName) -> Column:
    """A reproducible value in [0, 1) from a seed and key columns: the top 53 bits
    of a 64-bit xxHash, so it depends only on the values, never on partitioning."""
    h = F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def strict_cast(col: ColumnOrName, dtype: str, what: str | None = None) -> Column:
    """Cast that fails the job on a value that does not convert (a non-null input
    giving null), whatever the session's ANSI setting."""
    c = _col(col)
    converted = c.try_cast(dtype)
    label = what or dtype
    message = F.concat(F.lit(f"cannot convert to {label}: "), c.cast("string"))
    return F.when(c.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)
