"""Read the staged input tables of a data folder with their declared schemas.

A data folder holds one Parquet table per name, ``<root>/<name>.parquet``.  Passing the schema
avoids an inference pass and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def listen_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged activity log rows (one per logged app request)."""
    return read_table(spark, root, "listen_events")


def catalog_songs(spark: SparkSession, root: str) -> DataFrame:
    """Staged song catalog rows."""
    return read_table(spark, root, "catalog_songs")
