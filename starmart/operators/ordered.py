"""The previous row of the same key in a total order, without putting a whole key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task, and one
listener can own a large share of the log.  Here rows are split by (key, bucket), where the
bucket is a coarse, order-preserving slice of the order (an hour of event time by default):

1. ``lag`` within each (key, bucket) gives the previous row for all but a bucket's first row;
2. the last row of every (key, bucket) is summarized (one row per non-empty bucket);
3. a window over those summaries, per key and ordered by bucket, hands each bucket the last
   row of the key's previous non-empty bucket, which becomes the previous row of its first row.

Steps 1 and 2 share one shuffle; step 3 and the join back touch only the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each column of ``carry``: its value on the previous row of the
    same ``keys`` when rows are sorted ascending by ``order`` (which must be a total order
    within a key), NULL on a key's first row.  ``bucket`` must never decrease along ``order``.
    Also adds ``prefix + "exists"``, true when a previous row exists."""
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    local = Window.partitionBy(*keys, b).orderBy(*order)
    flag = prefix + "exists"
    lagged = staged.select(
        "*",
        *[F.lag(c).over(local).alias(prefix + c) for c in carry],
        F.row_number().over(local).alias("_rn"),
    )
    summary = lagged.groupBy(*keys, b).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(b)
    handed = summary.select(
        *keys, b, F.lag("_last").over(across).alias("_carry_in")
    )
    joined = lagged.join(handed, [*keys, b], "left")
    first = F.col("_rn") == 1
    out = joined.select(
        *[F.col(c) for c in staged.columns if c != b],
        *[
            F.when(first, F.col("_carry_in")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in carry
        ],
        (~first | F.col("_carry_in").isNotNull()).alias(flag),
    )
    return out


def hour_bucket(ts_ms: str) -> Column:
    """Order-preserving bucket of an epoch-millisecond column: its hour."""
    return F.floor(F.col(ts_ms) / F.lit(HOUR_MS))


def fill_forward(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` at or before each row of the same key in
    ``order`` (NULL when there is none), split by (key, bucket) like ``previous_in_order``."""
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    local = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = staged.withColumn("_in_bucket", F.last(value, ignorenulls=True).over(local))
    v = F.col(value)
    summary = staged.groupBy(*keys, b).agg(
        F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    handed = summary.select(*keys, b, F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    joined = filled.join(handed, [*keys, b], "left")
    return joined.select(
        *[F.col(c) for c in staged.columns if c != b],
        F.coalesce(F.col("_in_bucket"), F.col("_carry")).alias(out),
    )


def negated(cols: list[str], prefix: str = "_neg_") -> list[Column]:
    """Negated copies of numeric order columns, to walk an order backwards."""
    return [(-F.col(c)).alias(prefix + c) for c in cols]
