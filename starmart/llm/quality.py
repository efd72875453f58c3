"""Quality filter: rules vote on each document and a learned posterior decides.

The rules are common heuristics for web text (length, repetition, symbols, letters, shouting, lists).
Most junk fails several of them and much good text fails one, so a document need not pass them all;
how much a vote counts is learned from the corpus by :mod:`starmart.llm.voting`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import bind, packed, saved, unpacked
from starmart.llm.voting import learn_reliabilities, probability

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"  # one character of a word
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more, first included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: (F.get(s, i + 1)["h"] == x["h"]) | (F.get(s, i - 1)["h"] == x["h"]),
            ),
        )
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        new = bind(
            starts,
            lambda p: F.transform(
                p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))
            ),
        )
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))),
    )
    found = bind(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0),
    )
    return F.when(F.size(words) >= WINDOW, found).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of counts over a whole non-null text; all are zero for an empty one."""
    long = lambda value, name: value.cast("long").alias(name)
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(
        words,
        lambda w: F.struct(
            long(F.size(w), "n_words"),
            long(F.length(F.array_join(w, "")), "word_chars"),
            long(repeated_words(w), "n_repeat_words"),
            long(F.size(F.array_distinct(w)), "n_distinct_words"),
        ),
    )
    line_counts = bind(
        lines,
        lambda x: F.struct(
            long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")
        ),
    )
    return F.struct(
        counts.alias("words"),
        line_counts.alias("lines"),
        long(F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", "")), "n_symbols"),
        long(F.length(text) - F.length(F.regexp_replace(text, r"[A-Z!]", "")), "n_loud"),
        long(F.length(F.regexp_replace(text, r"[^\p{L}]++", "")), "n_letters"),
        long(F.regexp_count(text, F.lit(rf"(?<!{WORD})(?:(?!\p{{L}}){WORD})++(?!{WORD})")), "n_letterless"),
    )


# Chances of the votes (-1, 0, 1) on junk and on good text that a rule starts from.
START = ((0.2, 0.1, 0.7), (0.005, 0.145, 0.85))


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote: -1 for junk, 1 for good text, 0 where the rule cannot tell."""
    words, lines = m["words"], m["lines"]
    n = F.greatest(words["n_words"], F.lit(1))

    def rule(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    length = words["word_chars"] / n
    repeated = words["n_repeat_words"] / n
    return {
        "enough_words": rule(words["n_words"] < MIN_WORDS, words["n_words"] >= 50),
        "few_repeats": rule(repeated > MAX_REPEATED_PERCENT / 100, repeated < 0.1),
        "few_symbols": rule(m["n_symbols"] / n > 0.2, m["n_symbols"] / n < 0.02),
        "quiet": rule(m["n_loud"] > 0.3 * words["word_chars"], m["n_loud"] < 0.1 * words["word_chars"]),
        "new_lines": rule(
            (lines["n_dup_lines"] > 2) & (lines["n_dup_lines"] > 0.3 * lines["n_lines"]),
            lines["n_dup_lines"] <= 0.1 * lines["n_lines"],
        ),
        "mostly_letters": rule(m["n_letters"] < 0.75 * words["word_chars"], m["n_letters"] > 0.9 * words["word_chars"]),
        "real_words": rule(m["n_letterless"] > 0.2 * n, m["n_letterless"] < 0.05 * n),
        "usual_words": rule((length < 2) | (length > 15), (length >= 3) & (length <= 10)),
        "varied_words": rule(
            (words["n_words"] >= MIN_WORDS) & (words["n_distinct_words"] < F.sqrt(n)),
            words["n_distinct_words"] > 4 * F.sqrt(n),
        ),
    }


def judged(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with a struct column ``quality``: the counts, ``base_failed``, ``probability``, ``kept``.

    Texts under 20 words or with more than 30% repeated words always fail; for the rest
    ``kept`` means a posterior of one half or more.  Null texts are empty and fail.  Every row is
    judged by itself, so repeated rows and repeated ids get equal verdicts.
    """
    counts = measures(F.coalesce(F.col(text), F.lit("")))
    measured = saved(packed(docs, counts.alias("m"), keep=keep), "quality")
    vote = votes(F.col("m"))
    cast = measured.select(*(value.alias(name) for name, value in vote.items()))
    model = learn_reliabilities(cast, {name: START for name in vote}, share=0.7)
    words = F.col("m.words")
    failed = (words["n_words"] < MIN_WORDS) | (
        100 * words["n_repeat_words"] > MAX_REPEATED_PERCENT * words["n_words"]
    )
    chance = probability(model, vote)
    report = F.struct(
        words["n_words"].alias("n_words"),
        words["word_chars"].alias("word_chars"),
        F.col("m.n_symbols").alias("n_symbols"),
        F.col("m.lines.n_dup_lines").alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"),
        chance.alias("probability"),
        (~failed & (chance >= 0.5)).alias("kept"),
    )
    return unpacked(measured, quality=report)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judged(docs, keep=["doc_id"]).select("doc_id", "quality.*")
