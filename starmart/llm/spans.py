"""Places of pattern matches in a text, as expressions that stay inside Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.frames import bind


def running_total(numbers: Column) -> Column:
    """Each element of an array plus all before it, in as many passes as the length has binary digits."""
    doublings = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int"))

    def add(sums: Column, k: Column) -> Column:
        back = F.pow(F.lit(2), k).cast("int")
        return F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - back), F.lit(0)))

    return F.aggregate(doublings, numbers, add)


def found(text: Column, pattern: str | Column, before: int = 0) -> Column:
    """Leftmost matches that do not overlap, as structs ``start``, ``end`` (exclusive), ``text``, ``before``.

    Positions count characters (code points) from 0.  The text between matches comes from a split by
    the same pattern, so each match starts where the lengths before it add up to.  ``before`` holds up to that
    many characters in front of the match, looked for among the ``before // 6`` matches before it and the text
    between them, which is enough for matches of five characters and more.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")
    )

    def placed(parts: Column) -> Column:
        ends = running_total(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["match"])))

        def span(i: Column, end: Column) -> Column:
            part = F.get(parts, i)
            near = [F.coalesce(F.get(parts, i - k)[name], F.lit("")) for k in range(before // 6, 0, -1) for name in ("gap", "match")]
            context = F.right(F.concat(*near, part["gap"]), F.lit(before)) if before else F.lit("")
            return F.struct(
                (end - F.length(part["match"])).alias("start"), end.alias("end"), part["match"].alias("text"), context.alias("before")
            )

        return F.transform(ends, lambda end, i: span(i, end))

    return bind(F.filter(parts, lambda p: p["match"].isNotNull()), placed)
