"""Text helpers: state code from a location, platform from a user agent, loose comparison keys,
UTF-8 byte lengths and exact sums of second counts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def state_from_location(location: Column | str) -> Column:
    """Text after the last ', ', up to its first '-', trimmed ('A-B, NY-NJ' gives 'NY').
    NULL when the location is NULL or holds no ', '."""
    loc = _col(location)
    tail = F.substring_index(loc, ", ", -1)
    code = F.substring_index(tail, "-", 1)
    return F.when(F.instr(loc, ", ") > 0, _strip_ws(code))


# Platform markers searched in a user agent, first match wins: (substring, platform).
PLATFORM_MARKERS = [
    ("iPhone", "iOS"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
]


def platform_from_user_agent(user_agent: Column | str) -> Column:
    ua = _col(user_agent)
    expr = F.when(ua.isNull(), F.lit(None).cast("string"))
    for marker, platform in PLATFORM_MARKERS:
        expr = expr.when(F.instr(ua, marker) > 0, F.lit(platform))
    return expr.otherwise(F.lit("Other"))


def byte_length(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes (an accented letter counts 2)."""
    return F.octet_length(_col(c))


@F.pandas_udf(T.StringType())
def _loose_key(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).lower().strip(),
        na_action="ignore",
    )


def loose_text(c: Column | str) -> Column:
    """Comparison key that ignores Unicode composition, case and surrounding white space.

    Spark has no Unicode normalization function, so this is an Arrow-batched Python helper;
    apply it to already-reduced key sets, not to raw rows.
    """
    return _loose_key(_col(c))


MICROS = 1_000_000


def micro_units(seconds: Column | str) -> Column:
    """Seconds as a whole number of microseconds, so sums are exact and order independent."""
    return F.round(_col(seconds) * F.lit(float(MICROS))).cast("long")


def seconds_from_micros(total: Column | str) -> Column:
    return _col(total).cast("double") / F.lit(float(MICROS))


def exact_seconds_sum(seconds: Column | str) -> Column:
    """Sum of second counts at microsecond precision, 0 when there are none.

    Floating-point addition depends on the order rows arrive in; summing whole microseconds
    as integers gives the same answer under any partitioning.
    """
    return seconds_from_micros(F.coalesce(F.sum(micro_units(seconds)), F.lit(0)))


SQL_SECONDS_SUM = "CAST(coalesce(sum(CAST(round({c} * 1000000.0) AS BIGINT)), 0) AS DOUBLE) / 1000000.0"
