"""Epoch-millisecond times and their calendar parts.

Logged times are epoch milliseconds held as doubles.  They are turned into zone-less
timestamps by adding whole milliseconds to the epoch, so milliseconds survive and the result
does not depend on the session time zone.  All parts are read from that UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds (double) to ``timestamp_ntz``; a fractional millisecond is dropped
    toward zero and NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", _col(ts).cast("long"), _epoch())


def hour(t: Column | str) -> Column:
    return F.hour(_col(t))


def day_of_month(t: Column | str) -> Column:
    return F.dayofmonth(_col(t))


def iso_week(t: Column | str) -> Column:
    """ISO-8601 week number 1-53: weeks start on Monday and week 1 holds the first Thursday."""
    return F.weekofyear(_col(t))


def iso_year(t: Column | str) -> Column:
    """ISO-8601 week-based year (2025-12-29 belongs to 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(t)).cast("int")


def month(t: Column | str) -> Column:
    return F.month(_col(t))


def year(t: Column | str) -> Column:
    return F.year(_col(t))


def weekday(t: Column | str) -> Column:
    """Day of week with Sunday 0 up to Saturday 6."""
    return F.dayofweek(_col(t)) - F.lit(1)


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ts_ms))


def calendar_parts(t: Column | str) -> list[Column]:
    """The six parts stored in the time dimension, in table order."""
    return [
        hour(t).alias("hour"),
        day_of_month(t).alias("day"),
        iso_week(t).alias("week"),
        month(t).alias("month"),
        year(t).alias("year"),
        weekday(t).alias("weekday"),
    ]


# The same conversions in DuckDB SQL, used by the SQL statements that state query results.
SQL_START_TIME = "make_timestamp(CAST(trunc(ts) AS BIGINT) * 1000)"
SQL_UTC_DATE = f"CAST({SQL_START_TIME} AS DATE)"
