"""How many things run at the same moment, from their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_timestamp, utc_date
from starmart.operators.star import plays
from starmart.schemas import LOG_COLUMNS

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def play_spans(events: DataFrame) -> DataFrame:
    """``(start, end)`` in epoch milliseconds of each play with a length, re-sent copies once."""
    timed = plays(events).where((F.col("length") > 0) & ~F.isnan("length"))
    return timed.select(*LOG_COLUMNS).distinct().select(F.col("ts").alias("start"), (F.col("ts") + 1000 * F.col("length")).alias("end"))


def peak_per_day(spans: DataFrame) -> DataFrame:
    """``(day, peak, peak_at)`` for each UTC date on which a span starts.

    ``peak`` is the greatest number of spans running at one instant of the date, spans begun
    earlier included, and ``peak_at`` the first such instant.  A span no longer runs at its end.

    Starts and ends are summed per instant and counted up within each minute; only one total per
    minute is then added up in order, so no day of a busy log meets in one task.
    """
    step = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    midnight = F.floor(F.col("start") / DAY_MS) * F.lit(float(DAY_MS))
    steps = F.explode(F.array(step(F.col("start"), 1), step(F.col("end"), -1), step(midnight, 0)))
    changes = spans.select(steps.alias("s")).groupBy("s.at").agg(F.sum("s.change").alias("change"))
    changes = changes.withColumn("minute", F.floor(F.col("at") / MINUTE_MS))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    totals = changes.groupBy("minute").agg(F.sum("change").alias("total"))
    carried = totals.select("minute", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("here", F.sum("change").over(so_far)).join(carried, "minute")
    running = running.select("at", (F.col("carried") + F.col("here")).alias("running"))
    days = spans.select(utc_date("start").alias("day")).distinct()
    best = F.max_by("at", F.struct("running", -F.col("at")))
    peaks = running.groupBy(utc_date("at").alias("day")).agg(F.max("running").alias("peak"), best.alias("at"))
    return peaks.join(days, "day", "left_semi").select("day", "peak", epoch_ms_to_timestamp("at").alias("peak_at"))
