"""Approximate answers with stated error bounds.

* Distinct listeners: HyperLogLog++ (``approx_count_distinct``); where a promise asks for exact
  small counts, groups whose estimate falls below a cut-off are recounted exactly.
* Quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error 1/accuracy.
* Heavy hitters: counted exactly; partial counts bound the rows that are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import utc_date


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01,
                            exact_below: int = 100) -> DataFrame:
    """(key, estimate) of distinct ``value`` per key; keys estimated under 2 x ``exact_below``
    are recounted exactly, so every count under ``exact_below`` is exact."""
    est = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("estimate"))
    small = est.where(F.col("estimate") < 2 * exact_below).select(key)
    exact = (
        df.join(small, key, "left_semi").select(key, value).where(F.col(value).isNotNull()).distinct()
        .groupBy(key).agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, key, "left").select(
        key, F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("estimate")
    )


def approx_daily_listeners(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    known = events.where(F.col("user_id").isNotNull())
    daily = known.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("listeners_estimate")
    )
    total = known.agg(F.approx_count_distinct("user_id", rsd).alias("listeners_estimate")).select(
        F.lit(None).cast("date").alias("day"), "listeners_estimate"
    )
    return daily.unionByName(total)


def approx_quantiles(df: DataFrame, measures: list[str], probs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per measure with its approximate quantiles (rank error at most 1/accuracy)."""
    row = df.agg(*[F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m) for m in measures])
    entries = [F.struct(F.lit(m).alias("measure"), *[F.col(m)[i].alias(n) for i, n in enumerate(names)])
               for m in measures]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def heavy_hitters(df: DataFrame, a: str, b: str, share: float) -> DataFrame:
    """Keys (a, b) holding more than ``share`` of all rows, with their exact counts.

    Counts are merged before and after one shuffle and spill to disk, so an exact count needs no
    more memory than a sketch.  Rows with a NULL key part are left out."""
    counts = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))  # one row
    frequent = counts.join(F.broadcast(total), F.col("n") > F.lit(share) * F.col("total"))
    return frequent.select(a, b, F.col("n").alias("plays_estimate"))
