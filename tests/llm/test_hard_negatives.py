"""Hard negatives equal a search over all pairs, on vectors made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score int"


def answer(rows, positives=5, negatives=10):
    """Every anchor against every row, in plain Python."""
    rows = [(k, [int(np.floor(256.0 * x)) for x in v], y) for k, v, y, *_ in rows
            if None not in (k, v, y) and all(x is not None and np.isfinite(x) for x in v)]
    found = Counter()
    for at, (key, vector, label) in enumerate(rows):
        if key % 100:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), k, y) for i, (k, v, y) in enumerate(rows) if i != at]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            fits = sorted(s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p)
            for rank, (score, negative, _) in enumerate(fits[:negatives], 1):
                found[key, positive, rank, negative, -p, -score] += 1
    return found


def result(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return Counter(tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0).collect())


def made_up(n, spread, seed):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(12, 8))
    vectors = middles[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, 8))
    return [(int(k), [float(np.float32(x)) for x in v], int(y), "x", 1) for k, v, y in zip(rng.permutation(n), vectors, rng.integers(0, 4, n))]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_all_pairs_over_several_slices(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SLICE", (150, 300))
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    rows = made_up(900, spread, 1)
    assert result(spark, rows) == answer(rows)


def test_odd_rows(spark):
    rows = made_up(300, 0.3, 2)
    rows += [(1000 + i, [0.5] * 8, i % 3, None, None) for i in range(150)]  # equal vectors: ties
    rows += [(None, [1.0] * 8, 1, "", 0), (1200, None, 1, "", 0), (1300, [1.0] * 7 + [None], 1, "", 0),
             (1400, [float("nan")] * 8, 1, "", 0), (1500, [1.0] * 8, None, "", 0), (1600, [0.0] * 8, 1, "", 0), (1700, [2.0, 1.0], 2, "", 0)]
    assert result(spark, rows) == answer(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = made_up(120, 0.3, 3)
    rows += [r for r in rows if r[0] in (0, 100, 7)]
    assert result(spark, rows) == answer(rows)
    assert result(spark, []) == Counter()


def test_tree_skips_far_balls():
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(40, 16))
    tree = hard_negatives.CoverTree(np.repeat(middles, 100, axis=0) + 0.01 * rng.normal(size=(4000, 16)))
    runs, _ = tree.leaves(middles[:1], np.array([0.9 * middles[0] @ middles[0]]), np.array([np.inf]))
    assert 100 <= (runs[:, 1] - runs[:, 0]).sum() <= 1000
