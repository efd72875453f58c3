"""Differences between two versions of a table whose keys may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compared_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Distinct rows of both versions with ``in_before`` and ``in_after``; NULL equals NULL, NULL keys are left out."""
    sides = [rows.where(F.col(key).isNotNull()).withColumn("_after", F.lit(new)) for rows, new in ((before, False), (after, True))]
    return sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(
        F.bool_or(~F.col("_after")).alias("in_before"), F.bool_or("_after").alias("in_after")
    )


def row_changes(compared: DataFrame) -> DataFrame:
    """The rows to ``delete`` and to ``insert`` that turn the earlier version into the later one."""
    action = F.when(F.col("in_before"), "delete").otherwise("insert")
    return compared.where("in_before <> in_after").withColumn("action", action).drop("in_before", "in_after")


def key_changes(compared: DataFrame, key: str) -> DataFrame:
    """Keys whose sets of rows differ: ``key``, ``change``, ``rows_before`` and ``rows_after``."""
    keys = compared.groupBy(key).agg(
        F.count_if("in_before").alias("rows_before"), F.count_if("in_after").alias("rows_after"),
        F.bool_or(F.col("in_before") != F.col("in_after")).alias("_differs"),
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select(key, change.alias("change"), "rows_before", "rows_after")
