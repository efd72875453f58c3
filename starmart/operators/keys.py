"""Generated surrogate keys.

``with_unique_ids`` gives unique 64-bit ids in one pass with no shuffle; values have gaps.
``with_dense_ids`` numbers rows ``start, start + 1, ...`` with no gaps: it counts the rows of
each partition, turns those counts (one row per partition) into offsets, and adds each row's
position within its partition.  No row moves, and the only data gathered in one place is one
row per partition.  Both passes must see identical partitions, so the input is checkpointed
to the shared checkpoint folder first, which also makes the ids survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_unique_ids(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.monotonically_increasing_id())


def with_dense_ids(df: DataFrame, name: str, start: int = 0, materialize: bool = True) -> DataFrame:
    """Add ``name`` numbered from ``start`` with step 1 over all rows, without gaps."""
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # one row per partition: a size bounded by the partition count, safe to broadcast
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name,
        F.lit(start).cast("long")
        + F.col("_off")
        + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)),
    )
    return numbered.drop("_pid", "_mid", "_off")
