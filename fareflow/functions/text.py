"""Strict parsing of trip fields that arrive as text.

Every parser trims its input first; pass ``cleaned=True`` for a column that
:func:`clean_text` already produced.

Each parser returns a typed value, or NULL when the text is unreadable; the
matching ``*_readable`` test tells a missing field (fine) from a bad one (the
line must be quarantined). Patterns are anchored regular expressions evaluated
by Spark, so parsing never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# All patterns end with \z, as $ also matches before a final line break.
# Accepted numeric text: optionally signed digits; optionally signed decimal
# with an optional exponent.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Accepted timestamp layouts: yyyy-MM-dd HH:mm:ss, the same with a T, and
# MM/dd/yyyy hh:mm:ss AM|PM.
ISO_PATTERN = r"^(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
US_PATTERN = r"^([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-5][0-9]) (AM|PM)\z"
FLAG_VALUES = ("Y", "N")


def clean_text(c: Column) -> Column:
    """Trim ASCII spaces (only U+0020); empty text becomes NULL."""
    t = F.trim(c)
    return F.when(t != "", t)


def _int_part(s: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(s, pattern, group).cast("int")


def parse_timestamp(c: Column, cleaned: bool = False) -> Column:
    """Naive timestamp from one of the accepted layouts, else NULL.

    Impossible calendar times (February 30, hour 25, month 0) give NULL.
    """
    s = c if cleaned else clean_text(c)
    iso = F.try_make_timestamp_ntz(
        _int_part(s, ISO_PATTERN, 1),
        _int_part(s, ISO_PATTERN, 2),
        _int_part(s, ISO_PATTERN, 3),
        _int_part(s, ISO_PATTERN, 4),
        _int_part(s, ISO_PATTERN, 5),
        _int_part(s, ISO_PATTERN, 6),
    )
    hh = _int_part(s, US_PATTERN, 4)
    pm = F.regexp_extract(s, US_PATTERN, 7) == "PM"
    hour24 = F.when((hh >= 1) & (hh <= 12), (hh % 12) + F.when(pm, 12).otherwise(0))
    us = F.try_make_timestamp_ntz(
        _int_part(s, US_PATTERN, 3),
        _int_part(s, US_PATTERN, 1),
        _int_part(s, US_PATTERN, 2),
        hour24,
        _int_part(s, US_PATTERN, 5),
        _int_part(s, US_PATTERN, 6),
    )
    return (
        F.when(s.rlike(ISO_PATTERN), iso)
        .when(s.rlike(US_PATTERN), us)
    )


def parse_int(c: Column, cleaned: bool = False) -> Column:
    s = c if cleaned else clean_text(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def int_readable(c: Column, cleaned: bool = False) -> Column:
    s = c if cleaned else clean_text(c)
    return s.isNull() | (s.rlike(INT_PATTERN) & s.try_cast("int").isNotNull())


def parse_double(c: Column, cleaned: bool = False) -> Column:
    s = c if cleaned else clean_text(c)
    return F.when(s.rlike(DOUBLE_PATTERN), s.try_cast("double"))


def double_readable(c: Column, cleaned: bool = False) -> Column:
    s = c if cleaned else clean_text(c)
    return s.isNull() | (s.rlike(DOUBLE_PATTERN) & s.try_cast("double").isNotNull())


def parse_flag(c: Column, cleaned: bool = False) -> Column:
    """Y or N in either case, upper-cased; anything else is NULL.

    (No other character upper-cases to Y or N, so comparing with both cases
    equals upper-casing first, without a locale-aware case mapping per row.)
    """
    s = c if cleaned else clean_text(c)
    out = F.lit(None).cast("string")
    for flag in FLAG_VALUES:
        out = F.when(s.isin(flag, flag.lower()), F.lit(flag)).otherwise(out)
    return out


def flag_readable(c: Column, cleaned: bool = False) -> Column:
    s = c if cleaned else clean_text(c)
    return s.isNull() | s.isin(*FLAG_VALUES, *[v.lower() for v in FLAG_VALUES])
