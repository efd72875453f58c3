"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Fingerprints are embedded as vectors of set bits per two-bit segment.  The Manhattan distance of
two such vectors never exceeds the bit distance, so linked fingerprints lie at most three apart
in a grid of 32 dimensions.  The dimensions are dealt into six slabs; three differing bits touch
at most three slabs, so linked fingerprints share a grid cell of at least one choice of three
slabs.  Fingerprints are joined per cell, filtered by distance and verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import star_edges
from starmart.llm.frames import packed, saved, unpacked
from starmart.operators.graph import connected_components

SHINGLE = 3
MAX_BITS = 3
SLABS = [(0, 6), (6, 11), (11, 16), (16, 22), (22, 27), (27, 32)]  # ranges of two-bit segments
BLOCK = 1024  # fingerprints of one cell compared in one task at a time
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text over shingles of three words; 0 if it has no word."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    size = min(SHINGLE, len(words))
    spans = zip(start[: len(words) - size + 1].tolist(), end[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        part = hashes[k : k + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _with_fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.binary())
        prints = np.array([fingerprint(t.as_py() or b"") for t in texts], np.uint64).view(np.int64)
        columns = [*batch.columns[:-1], pa.array(prints, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "fingerprint"])


def fingerprinted(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(row, fingerprint)``: every row of ``docs`` in a struct with its signed fingerprint."""
    rows = packed(docs, F.col(text).cast("string").alias("text"), keep=keep)
    schema = rows.select("row", F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(_with_fingerprint, schema)


def _cells(value: Column) -> Column:
    """The grid cells of a fingerprint: its segment counts in each choice of three slabs."""
    pairs, other = F.lit(0x5555555555555555), F.shiftrightunsigned(value, 1)
    two = F.shiftleft(value.bitwiseAND(other).bitwiseAND(pairs), 1)
    counts = two.bitwiseOR(value.bitwiseXOR(other).bitwiseAND(pairs))
    cells = []
    for n, chosen in enumerate(combinations(SLABS, len(SLABS) - MAX_BITS)):
        mask = sum(((1 << 2 * b) - (1 << 2 * a)) for a, b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.xxhash64(F.lit(n), counts.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*cells)


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges between the fingerprints of a block, or of two blocks, that keep their components."""
    for batch in batches:
        ends: list[np.ndarray] = []
        for left, right in zip(batch["left"], batch["right"]):
            both = np.array(left if right is None else [*left, *right], np.int64)
            bits = both.view(np.uint64)
            total = np.bitwise_count(bits).astype(np.int16)
            if len(both) == 2:
                if np.bitwise_count(bits[0] ^ bits[1]) <= MAX_BITS:
                    ends.append(both[None, :])
                continue
            order = np.argsort(total, kind="stable")
            both, bits, total = both[order], bits[order], total[order]
            linked = np.zeros((len(both), len(both)), bool)
            for count in np.unique(total):  # a difference in set bits bounds the distance
                a, b = np.searchsorted(total, [count, count + 1])
                to = np.searchsorted(total, count + MAX_BITS + 1)
                linked[a:b, a:to] = np.bitwise_count(bits[a:b, None] ^ bits[None, a:to]) <= MAX_BITS
            member, centre = star_edges(linked | linked.T)
            ends.append(np.stack([both[member], both[centre]], axis=1))
        found = np.concatenate(ends) if ends else np.empty((0, 2), np.int64)
        found = np.unique(found, axis=0)
        yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``(fingerprint, group)`` for distinct fingerprints; ``group`` is shared by all reachable ones."""
    cells = prints.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("cell"))
    sizes = cells.groupBy("cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    shared = cells.join(sizes, "cell").select(
        "cell", "fingerprint", blocks.alias("n"), F.pmod(F.xxhash64("fingerprint"), blocks).alias("block")
    )
    shared = shared.groupBy("cell", "n", "block").agg(F.sort_array(F.collect_list("fingerprint")).alias("left"))
    shared = saved(shared, "simhash-cells")
    other = shared.where("n > 1").select("cell", F.col("block").alias("later"), F.col("left").alias("right"))
    apart = shared.where("n > 1").join(other, "cell").where("block < later").select("left", "right")
    alone = shared.where(F.size("left") > 1).select("left").distinct()
    alone = alone.select("left", F.lit(None).cast("array<bigint>").alias("right"))
    edges = alone.union(apart).mapInPandas(_links, "a bigint, b bigint")
    groups = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return prints.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with ``fingerprint`` (16 hex digits), ``component_id`` and ``representative``.

    ``component_id`` is the smallest non-null key among documents reachable over links of at most
    three differing bits.  ``representative`` is true for exactly one row of each component, the
    one with the smallest key (null keys last), even where rows or keys repeat.
    """
    rows = fingerprinted(docs, text, keep).withColumn("place", F.monotonically_increasing_id())
    rows = saved(rows, "simhash")
    own = F.col("row")[key]
    first = F.struct(own.isNull().alias("unknown"), own.alias("key"), "place")
    keyed = rows.select("fingerprint", first.alias("first"))
    prints = saved(keyed.groupBy("fingerprint").agg(F.min("first").alias("first")), "simhash-prints")
    groups = prints.join(fingerprint_groups(prints.select("fingerprint")), "fingerprint")
    firsts = groups.groupBy("group").agg(F.min("first").alias("chosen"))
    chosen = saved(groups.join(firsts, "group").select("fingerprint", "chosen"), "simhash-groups")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return unpacked(
        rows.join(chosen, "fingerprint"),
        fingerprint=digits,
        component_id=F.col("chosen.key"),
        representative=F.col("place") == F.col("chosen.place"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
    return found.select("doc_id", "fingerprint", "component_id")
