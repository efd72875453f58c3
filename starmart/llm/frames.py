"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import scratch_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Costly rows are then made once, and survive the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def packed(df: DataFrame, *extra: Column, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df``, or all, in one struct ``row``: new columns cannot clash."""
    return df.select(F.struct(*(keep or ["*"])).alias("row"), *extra)


def unpacked(df: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``row`` followed by ``results``, which replace columns of their names."""
    taken = {name.lower() for name in results}
    names = [name for name in df.schema["row"].dataType.names if name.lower() not in taken]
    kept = [F.col("row").getField(name).alias(name) for name in names]
    return df.select(*kept, *(value.alias(name) for name, value in results.items()))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = ~text.rlike("[^\\x00-\\x7F]")
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
