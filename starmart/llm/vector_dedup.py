"""Near-duplicate vectors by an exact cosine threshold, compared through nested balls.

Distinct vectors are gathered around centres and cut into blocks of neighbours; a block is a ball.
Two balls are only opened if their centres are near enough for a link between them.  Inside a block
the same descent goes on over a small cover tree with halving radii, and the pairs that are left are
compared exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import star_edges
from starmart.llm.frames import packed, saved, unpacked
from starmart.operators.graph import connected_components
from starmart.session import few_rows_at_once

MIN_COSINE = 0.9
CENTRES = 256  # drawn from all vectors to order them; any choice gives the same links
BLOCK = 1024  # vectors per block
SLACK = 1e-9  # for rounding in the bounds; links themselves are decided by the cosine


def _unit(rows: list[bytes] | np.ndarray) -> np.ndarray:
    vectors = np.stack([np.frombuffer(r, "<f8") for r in rows])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cover_levels(points: np.ndarray, radius: float = 1.0, least: float = 0.1) -> list[tuple]:
    """Nested levels of a cover tree over unit vectors, coarse to fine, as (centre, owner, reach).

    ``centre`` holds the points that stand for a ball, ``owner`` the ball of each point, and
    ``reach`` the distance from a centre to the farthest point it owns.  Each level halves the
    radius and splits the balls of the one above.
    """
    levels, above = [], np.zeros(len(points), int)
    while radius > least:
        owner, centres = np.full(len(points), -1), []
        for ball in range(above.max() + 1):
            left = np.flatnonzero(above == ball)
            while len(left):
                near = points[left] @ points[left[0]] >= 1 - radius * radius / 2
                near[0] = True
                owner[left[near]] = len(centres)
                centres.append(left[0])
                left = left[~near]
        centre = np.array(centres)
        away = np.linalg.norm(points - points[centre[owner]], axis=1)
        reach = np.zeros(len(centre))
        np.maximum.at(reach, owner, away)
        levels.append((centre, owner, reach))
        above, radius = owner, radius / 2
    return levels


def linked_pairs(
    left: np.ndarray, left_tree: list[tuple], right: np.ndarray, right_tree: list[tuple], min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs (i, j) of unit vectors with a cosine of ``min_cosine`` or more.

    Both cover trees are descended together.  Pairs of balls too far apart for any link are dropped with
    everything in them.
    """
    most = np.sqrt(2 - 2 * min_cosine) + SLACK
    open_left, open_right = np.ones(len(left), bool), np.ones(len(right), bool)
    allowed = None
    for (a, own_a, reach_a), (b, own_b, reach_b) in zip(left_tree, right_tree):
        apart = np.sqrt(np.maximum(2 - 2 * (left[a] @ right[b].T), 0))
        near = apart <= most + reach_a[:, None] + reach_b[None, :] + SLACK
        if allowed is not None:
            near &= allowed[0][np.ix_(allowed[1][a], allowed[2][b])]
        allowed = near, own_a, own_b
        open_left, open_right = near.any(axis=1)[own_a], near.any(axis=0)[own_b]
        if not open_left.any():
            break
    i, j = np.flatnonzero(open_left), np.flatnonzero(open_right)
    close = left[i] @ right[j].T >= min_cosine
    x, y = np.nonzero(close)
    return i[x], j[y]


def _blocks(centres: np.ndarray, size: int):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosine = _unit(batch["vector"]) @ centres.T
                yield batch.assign(cell=cosine.argmax(axis=1), cosine=cosine.max(axis=1))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, n = None, 0
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            while len(rest) >= size:
                yield block(rest.iloc[:size], n)
                rest, n = rest.iloc[size:], n + 1
        if rest is not None and len(rest):
            yield block(rest, n)

    def block(rows: pd.DataFrame, n: int) -> pd.DataFrame:
        unit = _unit(rows["vector"])
        centre = unit.mean(axis=0)
        return pd.DataFrame(
            {
                "part": rows["part"].iloc[:1].to_numpy(),
                "nth": [n],
                "nodes": [rows["node"].to_numpy("<i8").tobytes()],
                "copies": [rows["copies"].to_numpy("<i8").tobytes()],
                "vectors": [b"".join(rows["vector"])],
                "tree": [pickle.dumps(cover_levels(unit))],
                "centre": [centre.tolist()],
                "reach": [float(np.linalg.norm(unit - centre, axis=1).max())],
            }
        )

    return assign, cut


def _apart(a: str, b: str):
    """Distance of two centres given as array columns."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x))


def block_pairs(blocks: DataFrame, min_cosine: float) -> DataFrame:
    """Each two blocks that may hold a link, once, with their columns as ``<name>_a`` and ``<name>_b``.

    Tasks read the blocks from where they are written and drop pairs too far apart before copying them, so
    no block is shuffled however many others it meets.
    """
    most = float(np.sqrt(2 - 2 * min_cosine)) + 1e-6
    sides = [blocks.select(*(F.col(name).alias(f"{name}_{side}") for name in blocks.columns)) for side in "ab"]
    near = _apart("centre_a", "centre_b") <= F.col("reach_a") + F.col("reach_b") + most
    return sides[0].join(sides[1], (F.col("block_a") <= F.col("block_b")) & near)


def _compare(min_cosine: float):
    def read(row, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple]]:
        nodes = np.frombuffer(row[f"nodes_{side}"], "<i8")
        vectors = np.frombuffer(row[f"vectors_{side}"], "<f8").reshape(len(nodes), -1)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return nodes, np.frombuffer(row[f"copies_{side}"], "<i8"), unit, pickle.loads(row[f"tree_{side}"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                nodes, copies, left, tree = read(row, "a")
                if row["block_a"] == row["block_b"]:
                    i, j = linked_pairs(left, tree, left, tree, min_cosine)
                    i, j = i[i != j], j[i != j]
                else:
                    others, more, right, other_tree = read(row, "b")
                    i, j = linked_pairs(left, tree, right, other_tree, min_cosine)
                    i, j = np.concatenate([i, j + len(nodes)]), np.concatenate([j + len(nodes), i])
                    nodes, copies = np.concatenate([nodes, others]), np.concatenate([copies, more])
                used, places = np.unique(i, return_inverse=True)
                if not len(used):
                    continue
                links = np.bincount(i, weights=copies[j], minlength=len(nodes))[used].astype(np.int64)
                linked = np.zeros((len(used), len(used)), bool)
                linked[places, np.searchsorted(used, j)] = True
                member, centre = star_edges(linked)
                hub = np.arange(len(used))
                hub[member] = centre
                yield pd.DataFrame({"node": nodes[used], "links": links, "hub": nodes[used[hub]]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE, keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``vectors``, or all, with ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows with a cosine of ``min_cosine`` or more; ``component_id`` is
    the smallest key reachable over links; ``kept`` says whether that is the row's own.  Null and
    zero vectors and vectors with a null or non-finite component link with nothing.  Equal
    vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = sound & F.exists(values, lambda x: x != 0)
    rows = packed(vectors, F.col(key).alias("key"), F.when(sound, values).alias("vector"), keep=keep)
    rows = saved(rows.withColumn("hash", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    sound_rows = rows.where("vector is not null")
    distinct = sound_rows.groupBy("hash").agg(
        F.count("*").alias("copies"), F.min("key").alias("first"), F.any_value("vector").alias("vector")
    )
    distinct = saved(distinct.withColumnRenamed("hash", "node"), "vectors-distinct")
    sample = [r[0] for r in distinct.orderBy(F.hash("node")).limit(CENTRES).select("vector").collect()]
    if not sample:
        nothing = dict(n_links=F.lit(0).cast("long"), component_id=F.col("key"), kept=F.lit(True))
        return unpacked(rows, **nothing)
    assign, cut = _blocks(_unit([np.array(v, "<f8").tobytes() for v in sample]), BLOCK)

    def to_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(vector=[np.asarray(v, "<f8").tobytes() for v in batch["vector"]])

    flat = distinct.select("node", "copies", "vector").mapInPandas(to_bytes, "node bigint, copies bigint, vector binary")
    placed = saved(flat.mapInPandas(assign, "node bigint, copies bigint, vector binary, cell int, cosine double"), "vectors-cells")
    wide = max(1, -(-placed.count() // (8 * BLOCK)))
    order = ["cell", F.desc("cosine"), "node"]
    placed = placed.repartitionByRange(wide, *order).sortWithinPartitions(*order)
    placed = placed.withColumn("part", F.spark_partition_id()).drop("cell", "cosine")
    blocks = placed.mapInPandas(
        cut, "part int, nth int, nodes binary, copies binary, vectors binary, tree binary, centre array<double>, reach double"
    )
    number = F.col("part").cast("long") * (1 << 20) + F.col("nth")
    blocks = saved(blocks.withColumn("block", number), "vectors-blocks")
    pairs = block_pairs(blocks.drop("part", "nth"), min_cosine)
    with few_rows_at_once(spark):
        found = saved(pairs.mapInPandas(_compare(min_cosine), "node bigint, links bigint, hub bigint"), "vectors-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    known = distinct.select("node", "copies", "first").join(links, "node", "left").join(groups, "node", "left")
    known = known.select("node", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    least = known.groupBy("component").agg(F.min("first").alias("least"))
    known = saved(known.join(least, "component").select("node", "links", "least"), "vectors-components")
    result = rows.drop("vector").join(known, F.col("hash") == F.col("node"), "left")
    component = F.coalesce("least", "key")
    return unpacked(result, n_links=F.coalesce("links", F.lit(0)), component_id=component, kept=component.eqNullSafe(F.col("key")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and survivor for every vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return near_duplicate_vectors(vectors, keep=["vec_id"]).select("vec_id", "n_links", "component_id", "kept")
