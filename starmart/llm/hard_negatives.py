"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels within a score window.

Candidates are dealt into slices, each searched by one task for a group of anchors.  A slice is a cover tree:
nested balls whose radii halve from level to level, over vectors lengthened by one component so that all have
the same norm.  The distance to a ball's centre and its radius then bound the inner product of everything in
it.  Anchors descend from the balls with the greatest bounds, skip those outside their windows, and check
what is left exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import saved

SLICE = 4096, 131072  # least and most candidates per slice; between them their number grows with the root of the rows
ANCHORS = 16384  # anchors that one task searches for
TOGETHER = 64  # anchors that descend together
FAN = 32  # balls that a ball is split into
LEAF = 64  # candidates in a ball that is not split further
CHECKED = 4096  # candidates checked at once
SCORES = "anchor long, place int, row long, id long, score long"


class CoverTree:
    """Nested balls over candidates; each covers a run of ``order``."""

    def __init__(self, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.square = squares.max()
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.order = np.arange(len(vectors))
        self.levels = []
        radius, balls = 2 * math.sqrt(self.square), [(0, len(vectors))]
        parents = [0]
        while balls:
            centres = np.array([self.points[self.order[start:stop]].mean(axis=0) for start, stop in balls])
            reach = [self._away(c, start, stop).max() for c, (start, stop) in zip(centres, balls)]
            leaf = np.array([stop - start <= LEAF or r <= 1e-9 * math.sqrt(self.square) for r, (start, stop) in zip(reach, balls)])
            self.levels.append((centres, np.array(reach), np.array(balls), np.array(parents), leaf))
            radius /= 2
            split = [(k, ball) for k in np.flatnonzero(~leaf) for ball in self._split(*balls[k], radius)]
            parents, balls = [k for k, _ in split], [ball for _, ball in split]

    def _away(self, centre: np.ndarray, start: int, stop: int) -> np.ndarray:
        return np.linalg.norm(self.points[self.order[start:stop]] - centre, axis=1)

    def _split(self, start: int, stop: int, radius: float) -> list[tuple[int, int]]:
        """Runs around points more than ``radius`` apart, or the farthest ``FAN`` if there are more of these."""
        nearest = self._away(self.points[self.order[start]], start, stop)
        owner, n = np.zeros(stop - start, int), 1
        while n < FAN and (n == 1 or nearest.max() > radius) and nearest.max() > 0:
            away = self._away(self.points[self.order[start + nearest.argmax()]], start, stop)
            owner[away < nearest] = n
            nearest, n = np.minimum(nearest, away), n + 1
        self.order[start:stop] = self.order[start:stop][np.argsort(owner, kind="stable")]
        ends = start + np.cumsum(np.bincount(owner, minlength=n))
        return [(a, b) for a, b in zip([start, *ends[:-1]], ends) if a < b]

    def leaves(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs that may hold a score from ``least`` to ``most`` for some anchor, and each anchor's upper bound there."""
        anchors = np.column_stack([anchors, np.zeros(len(anchors))])
        squares = np.einsum("ij,ij->i", anchors, anchors)[:, None]
        slack = 1e-9 * (1 + squares + self.square)
        runs, bounds, opened = [], [], None
        for centres, reach, balls, parents, leaf in self.levels:
            at = np.arange(len(balls)) if opened is None else np.flatnonzero(opened[parents])
            apart = squares - 2 * anchors @ centres[at].T + np.einsum("ij,ij->i", centres[at], centres[at])
            apart = np.sqrt(np.maximum(apart, 0))
            upper = (squares + self.square - np.maximum(apart - reach[at], 0) ** 2) / 2 + slack
            lower = (squares + self.square - (apart + reach[at]) ** 2) / 2 - slack
            inside = (upper >= least[:, None]) & (lower <= most[:, None])
            upper = np.where(inside, upper, -np.inf)
            done = inside.any(axis=0) & leaf[at]
            runs.append(balls[at[done]])
            bounds.append(upper[:, done])
            opened = np.zeros(len(balls), bool)
            opened[at] = inside.any(axis=0) & ~leaf[at]
        return np.concatenate(runs), np.concatenate(bounds, axis=1)


def first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores, ties to the smaller id."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
    left = k - len(above)
    if len(ties) > left:
        ties = ties[np.argpartition(ids[ties], left - 1)[:left]]
    return np.concatenate([above, ties])


def search(tree: CoverTree, rows: dict, anchors: dict, k: int, same: bool) -> Iterator[tuple]:
    """The best ``k`` candidates per anchor and window, as arrays (anchor, place, row, id, score).

    ``anchors["low"]`` and ``["high"]`` hold each anchor's windows; ``same`` asks for its own label, else for others.
    """
    near = np.argsort((anchors["vectors"] @ tree.levels[min(1, len(tree.levels) - 1)][0][:, :-1].T).argmax(axis=1), kind="stable")
    for begin in range(0, len(near), TOGETHER):
        some = near[begin : begin + TOGETHER]
        vectors, low, high = anchors["vectors"][some], [anchors["low"][a] for a in some], [anchors["high"][a] for a in some]
        need = np.array([l.min() for l in low], float)
        most = np.array([h.max() for h in high], float)
        runs, bounds = tree.leaves(vectors, need, most)
        by_bound = np.argsort(-bounds.max(axis=0), kind="stable")
        runs, bounds = runs[by_bound], bounds[:, by_bound]
        ahead = np.maximum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]  # the best that is still to come
        best = [[np.empty(0, int)] * len(l) for l in low]
        scores_of = [[np.empty(0)] * len(l) for l in low]
        batch = np.cumsum(runs[:, 1] - runs[:, 0]) // CHECKED
        starts = np.flatnonzero(np.diff(batch, prepend=-1))
        for at, until in zip(starts, [*starts[1:], len(runs)]):
            if (ahead[:, at] < need).all():
                break
            places = tree.order[np.concatenate([np.arange(a, b) for a, b in runs[at:until]])]
            for part in np.array_split(places, -(-len(places) // (2 * CHECKED))):
                scores = vectors @ tree.points[part, :-1].T
                fits = (scores >= need[:, None]) & (scores <= most[:, None])
                fits &= (rows["label"][part] == anchors["label"][some][:, None]) == same
                fits &= rows["row"][part] != anchors["row"][some][:, None]
                for a in np.flatnonzero(fits.any(axis=1)):
                    hit = np.flatnonzero(fits[a])
                    new, found = part[hit], scores[a, hit]
                    floor = np.inf  # below it no window of the anchor can gain
                    for w in range(len(low[a])):
                        inside = (found >= low[a][w]) & (found <= high[a][w])
                        all_places = np.concatenate([best[a][w], new[inside]])
                        all_scores = np.concatenate([scores_of[a][w], found[inside]])
                        kept = first(all_scores, rows["id"][all_places], k)
                        best[a][w], scores_of[a][w] = all_places[kept], all_scores[kept]
                        floor = min(floor, all_scores[kept].min() if len(kept) == k else low[a][w])
                    need[a] = floor
        for a, anchor in enumerate(some):
            for w, places in enumerate(best[a]):
                n = len(places)
                yield np.full(n, anchors["row"][anchor]), np.full(n, w), rows["row"][places], rows["id"][places], scores_of[a][w]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _best_of_slices(rows: DataFrame, anchors: DataFrame, slices: int, groups: int, k: int, same: bool) -> DataFrame:
    """The best ``k`` per anchor and window in every slice of ``rows``."""

    def compare(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        kinds = pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("row", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        if not len(candidates) or not len(asking):
            return kinds.empty_table()
        known = {name: candidates[name].to_numpy() for name in ("row", "id", "label")}
        asked = {name: asking[name].to_numpy() for name in ("row", "label")}
        asked |= {name: [np.asarray(v, float) for v in asking[name].to_pylist()] for name in ("low", "high")}
        asked["vectors"] = _matrix(asking["vector"])
        found = list(search(CoverTree(_matrix(candidates["vector"])), known, asked, k, same))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.Table.from_arrays([pa.array(c.astype(t.type.to_pandas_dtype())) for c, t in zip(columns, kinds)], schema=kinds)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.select("row", "id", "label", "vector", dealt(slices).alias("slice"), every(groups).alias("group"))
    anchors = anchors.select("row", "label", "vector", "low", "high", dealt(groups).alias("group"), every(slices).alias("slice"))
    return rows.groupBy("slice", "group").cogroup(anchors.groupBy("slice", "group")).applyInArrow(compare, SCORES)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) where ``anchor`` holds.

    Components become ``floor(scale * x)``, and scores are inner products of these whole numbers, exact up to 53 bits.
    An anchor's positives are its ``positives`` best other rows of the same label.  For each, the best
    ``negatives`` rows of other labels come back whose score is ``low`` to ``high`` percent of the positive's.
    Ties go to the smaller ``vec_id``.  Repeated rows count each.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part; shorter vectors
    count as filled up with zeros.  Anchors without positives or negatives give no rows.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        whole.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    rows = saved(rows, "negatives-rows")
    n, asking, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    slices = max(1, math.ceil(n / min(max(SLICE[0], 32 * math.sqrt(n)), SLICE[1])))
    groups = max(1, math.ceil(asking / ANCHORS))
    width = max(width or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", F.when(F.size("vector") < width, filled).otherwise(F.col("vector")))

    anchors = rows.where("anchor")
    anyone = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    best = _ranked(_best_of_slices(rows, anchors.withColumns(anyone), slices, groups, positives, True), positives)
    best = best.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    anchors = saved(anchors.join(best, "row"), "negatives-positives")
    scores = F.col("positives.score")
    windows = {
        "low": F.transform(scores, lambda s: F.ceil(s * low / 100).cast("double")),
        "high": F.transform(scores, lambda s: F.floor(s * high / 100).cast("double")),
    }
    found = _ranked(_best_of_slices(rows, anchors.withColumns(windows), slices, groups, negatives, False), negatives)
    found = found.select(F.col("anchor").alias("row"), "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    found = found.join(anchors.select("row", F.col("id").alias("anchor_id"), "positives"), "row")
    positive = F.get("positives", F.col("place"))
    return found.select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id", positive["score"].alias("positive_score"), "negative_score"
    )
