"""Join of texts that differ in a few characters, without comparing every pair.

A stored text is cut into one segment more than the edits allowed.  Edits can't touch all segments, so a
similar text holds at least one of them unchanged, moved by no more places than there are edits.  Both
sides turn into keys of (length, segment number, segment), and an ordinary join on these finds the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start, from 0, and size of segment ``i`` of a text with ``length`` characters."""
    start = F.floor(length * i / parts)
    return start, F.floor(length * (i + 1) / parts) - start


def stored_keys(text: Column, edits: int) -> Column:
    """Keys of the segments of ``text``, as an array."""
    length = F.length(text)
    parts = [(F.lit(i), *_segment(length, i, edits + 1)) for i in range(edits + 1)]
    return F.array(*(F.xxhash64(length, i, F.substring(text, (start + 1).cast("int"), size.cast("int"))) for i, start, size in parts))


def searched_keys(text: Column, edits: int) -> Column:
    """Keys of the parts of ``text`` that may be a segment of a similar stored text, as an array."""
    keys = []
    for longer in range(-edits, edits + 1):
        length = F.length(text) - longer  # of the stored text
        for i in range(edits + 1):
            start, size = _segment(length, i, edits + 1)
            for moved in range(-((edits - longer) // 2), (edits + longer) // 2 + 1):
                inside = (length >= 0) & (start + moved >= 0) & (start + moved + size <= F.length(text))
                part = F.substring(text, (start + moved + 1).cast("int"), size.cast("int"))
                keys.append(F.when(inside, F.xxhash64(length, F.lit(i), part)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def candidate_pairs(searched: DataFrame, stored: DataFrame, edits: int) -> DataFrame:
    """``(text, stored_text)`` of the distinct texts of both sides that may be ``edits`` or fewer edits apart.

    No such pair is missing.  Both inputs have one column, ``text``.
    """
    left = searched.select("text", F.explode(searched_keys(F.col("text"), edits)).alias("key"))
    right = stored.select(F.col("text").alias("stored_text"), F.explode(stored_keys(F.col("text"), edits)).alias("key"))
    near = F.levenshtein("text", "stored_text", edits) >= 0
    return left.join(right, "key").where(near).select("text", "stored_text").distinct()
