"""Removal of boilerplate lines that spread over many sites.

Per line hash, a HyperLogLog sketch of its sites is merged by aggregation.  Lines whose estimate
lies near the threshold are counted exactly, so the decision is that of an exact count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import packed, saved, unpacked

MIN_SITES = 10
SKETCH_BITS = 8


def line_hashes(text: Column) -> Column:
    """A hash per line, white space at its ends aside; null for a line without any other character."""

    def hashed(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r\u000b\u000c"))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    return F.transform(F.split(text, "\n"), hashed)


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(line, first)`` for each line hash found on ``min_sites`` distinct sites or more.

    ``lines`` has one row ``(key, site, line)`` per line of a document.
    """
    margin = 4 * 1.04 / math.sqrt(1 << SKETCH_BITS)  # four standard errors
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.count("*").alias("times"),
        F.min("key").alias("first"),
    )
    spread = saved(spread.where((F.col("times") >= min_sites) & (F.col("sites") > min_sites * (1 - margin))), "line-spread")
    sure = F.col("sites") > min_sites * (1 + margin) + 1
    near = spread.where(~sure).select("line")
    exact = (
        lines.select("line", "site").distinct().join(near, "line", "left_semi").groupBy("line").agg(F.count("site").alias("n"))
    )
    confirmed = exact.where(F.col("n") >= min_sites).select("line")
    return spread.where(sure).select("line", "first").union(
        spread.join(confirmed, "line").select("line", "first")
    )


def without_boilerplate(
    docs: DataFrame, key: str = "doc_id", site: str = "source", text: str = "text", min_sites: int = MIN_SITES
) -> DataFrame:
    """``docs`` without lines found on ``min_sites`` or more distinct sites, and ``n_removed_lines``.

    The document with the smallest key that holds such a line keeps it, so text that was copied
    whole to many sites survives once.  Every document stays, if need be with an empty text; null
    texts stay null.  Blank lines are never removed, and null sites do not count.
    """
    hashes = line_hashes(F.col(text))
    lines = docs.select(F.col(key).alias("key"), F.col(site).alias("site"), F.explode(hashes).alias("line"))
    lines = saved(lines.where("line is not null"), "lines")
    spread = saved(widespread_lines(lines, min_sites), "widespread-lines")
    gone = (
        lines.join(spread, "line")
        .where(~F.col("key").eqNullSafe(F.col("first")))
        .groupBy("key")
        .agg(F.collect_set("line").alias("gone"))
    )
    rows = packed(docs, F.col(key).alias("own"), F.col(text).alias("text"))
    rows = rows.join(gone, F.col("own").eqNullSafe(F.col("key")), "left")
    marked = F.arrays_zip(F.split("text", "\n").alias("line"), line_hashes(F.col("text")).alias("hash"))
    kept = F.filter(marked, lambda x: x["hash"].isNull() | ~F.array_contains(F.col("gone"), x["hash"]))
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept["line"], "\n"))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(kept))
    names = {text: cleaned, "n_removed_lines": removed.cast("long")}
    return unpacked(rows, **names)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without cross-site boilerplate lines."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc_id", "text", "n_removed_lines")
