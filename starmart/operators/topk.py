"""Top-k rows per group without sorting a whole group in one task.

Rows are first ranked within (group, bucket) where the bucket is a hash of a tie-free row key,
keeping k per bucket; the survivors (at most k x buckets per group) are ranked per group.  The
order is total (the caller's order columns end with a unique key), so the top k of a group is
always among the top k of its buckets and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket_key: list[str],
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*bucket_key), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_bucket", "_local_rank")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
