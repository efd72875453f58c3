"""Data checks: required columns, UTF-8 byte limits, repeated keys and orphaned foreign keys.

Checks report; they never drop or change rows.  ``guard`` turns the same rules into a write
guard that fails the job on the first violation, so a table receives all rows or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import byte_length
from starmart.schemas import TableSpec



def _unpivot(agg_row: DataFrame, entries: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one aggregated row into one row per entry."""
    structs = [F.struct(F.lit(label).alias(names[0]), *cols) for label, cols in entries]
    return agg_row.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")


def null_counts(table_name: str, df: DataFrame, required: list[str]) -> DataFrame:
    """One row per required column: (table_name, column_name, null_count)."""
    row = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}") for c in required])
    entries = [(c, [F.col(f"n_{c}").alias("null_count")]) for c in required]
    return _unpivot(row, entries, ["column_name"]).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def length_violations(table_name: str, df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """One row per limited column: (table_name, column_name, max_bytes, over_count, longest)."""
    aggs = []
    for c, limit in limits.items():
        n = byte_length(c)
        aggs += [F.count(F.when(n > limit, F.lit(1))).alias(f"o_{c}"), F.max(n).alias(f"l_{c}")]
    row = df.agg(*aggs)
    entries = [
        (c, [F.lit(limit).cast("int").alias("max_bytes"), F.col(f"o_{c}").alias("over_count"),
             F.col(f"l_{c}").cast("int").alias("longest")])
        for c, limit in limits.items()
    ]
    return _unpivot(row, entries, ["column_name"]).select(
        F.lit(table_name).alias("table_name"), "column_name", "max_bytes", "over_count", "longest"
    )


def repeated_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row: (table_name, key_value, row_count).  Timestamps
    are written as 'yyyy-MM-dd HH:mm:ss.SSS', other keys as their text."""
    is_time = dict(df.dtypes)[key].startswith("timestamp")
    counted = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    text = F.date_format("_k", "yyyy-MM-dd HH:mm:ss.SSS") if is_time else F.col("_k").cast("string")
    return counted.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), text.alias("key_value"), "row_count"
    )


def orphan_count(fact: DataFrame, column: str, parent_name: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Fact rows whose non-NULL ``column`` matches no ``parent_key`` value of the parent.

    Fact rows are counted per key value before the anti join, so a popular key is one row."""
    per_key = fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = per_key.join(keys, "_k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows")).select(
        F.lit(column).alias("fact_column"), F.lit(parent_name).alias("parent_table"), "orphan_rows"
    )


def violation_condition(spec: TableSpec, columns: list[str] | None = None) -> tuple[Column, Column]:
    """(any violation, message) over a row, for the required columns and byte limits of ``spec``."""
    cols = set(columns) if columns is not None else set(spec.columns)
    checks = [(F.col(c).isNull(), f"{spec.name}.{c} is NULL") for c in spec.required if c in cols]
    checks += [
        (byte_length(c) > n, f"{spec.name}.{c} longer than {n} bytes") for c, n in spec.limits.items() if c in cols
    ]
    if not checks:
        return F.lit(False), F.lit("")
    bad = checks[0][0]
    msg = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, text in checks[1:]:
        bad = bad | F.coalesce(cond, F.lit(False))
        msg = msg.when(cond, F.lit(text))
    return F.coalesce(bad, F.lit(False)), msg


def guard(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Pass rows through unchanged, failing the job at the first row that breaks a required
    column or byte limit of ``spec``.  Nothing is dropped or truncated to pass."""
    bad, msg = violation_condition(spec, df.columns)
    first = df.columns[0]
    return df.withColumn(
        first, F.when(bad, F.raise_error(F.concat(F.lit("guard failed: "), msg))).otherwise(F.col(first))
    ).select(*df.columns)
