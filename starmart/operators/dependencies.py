"""Functional dependencies: which columns of a table determine which others.

A set of columns determines another column if adding that column doesn't make more distinct values.
Sets are tried from small to large, and one distinct count per set, all sets of a size in one job, decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_counts(rows: DataFrame, sets: list[frozenset[str]]) -> dict[frozenset[str], int]:
    """Distinct values of every column set, NULL counting as a value; values are told apart by 128-bit hashes."""
    if not sets:
        return {}

    def value(i: int, names: frozenset[str]):
        parts = [part for name in sorted(names) for part in (F.col(name).isNull(), F.col(name))]
        return F.struct(F.lit(i).alias("i"), F.xxhash64(F.lit("a"), *parts).alias("a"), F.xxhash64(F.lit("b"), *parts).alias("b"))

    values = rows.select(F.explode(F.array(*(value(i, names) for i, names in enumerate(sets)))).alias("v")).select("v.*")
    return {sets[r["i"]]: r["count"] for r in values.distinct().groupBy("i").count().collect()}


def minimal_dependencies(rows: DataFrame) -> list[tuple[frozenset[str], str]]:
    """``(determinant, dependent)`` for every column and every minimal set of columns that determines it.

    The result, like the work kept outside Spark, is bounded by the number of columns.
    """
    columns, empty = rows.columns, frozenset()
    rows = rows.distinct()
    counts = {empty: 1} | _distinct_counts(rows, [frozenset([c]) for c in columns])
    if not rows.limit(1).count():
        return [(empty, c) for c in columns]
    found: list[tuple[frozenset[str], str]] = []
    level = [empty]
    while level:
        open_pairs = [(x, a) for x in level for a in columns if a not in x and not any(y <= x and b == a for y, b in found)]
        larger = list({x | {a} for x, a in open_pairs})
        counts |= _distinct_counts(rows, [s for s in larger if s not in counts])
        found += [(x, a) for x, a in open_pairs if counts[x] == counts[x | {a}]]
        # a set with a column that the others determine is minimal for nothing
        level = [s for s in larger if all(s - {a} in counts and counts[s - {a}] < counts[s] for a in s)]
    return found
