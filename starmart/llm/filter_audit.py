"""How quality filters interact: what each removes, repeats or loses in every order of application.

Every filter's failing documents are stored as a table of ids.  Left-anti and left-semi joins with these
tables tell, for each set of filters applied before and each filter that comes next, which documents are
still there, which go now and which had gone already.  Documents of the same part, labels and failures
count alike everywhere, so one id stands for all of them in those joins, with their number.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import bind, saved
from starmart.session import scratch_path

SPLITS = 16  # tasks that share the copies of one text
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), lambda word: word != "")


def text_failures(text: Column) -> Column:
    """Letters of the filters that a text fails on its own, as an array.

    ``A`` under 50 words, ``B`` under 65% distinct words, ``C`` over 5% capitals A-Z, ``D`` any of ``#$%&*|``.
    """
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))

    def failed(found: Column) -> Column:
        rules = {
            "A": F.size(found) < 50,
            "B": 100 * F.size(F.array_distinct(found)) < 65 * F.size(found),
            "C": 100 * capitals > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]"),
        }
        return F.array_compact(F.array(*(F.when(rule, name) for name, rule in rules.items())))

    return bind(words(text), failed)


def later_copies(docs: DataFrame) -> DataFrame:
    """``row`` of each document whose ``digest`` some smaller ``doc_id`` has too."""
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("split"))
    split = F.pmod(F.col("row"), F.lit(SPLITS)).cast("int")
    return docs.withColumn("split", split).join(first, ["digest", "split"]).where("doc_id > first").select("row")


def interactions(docs: DataFrame, failures: DataFrame, filters: str) -> DataFrame:
    """Counts for each part, order of the filters and step in it.

    ``docs`` holds ``row`` (unique), ``part``, ``good`` and ``toxic``; ``failures`` holds ``filter``, one letter of
    ``filters``, and the ``row`` of a document that fails it.
    """
    failed = failures.groupBy("row").agg(F.sort_array(F.collect_set("filter")).alias("failed"))
    alike = docs.join(failed, "row", "left").groupBy("part", "good", "toxic", "failed")
    alike = saved(alike.agg(F.min("row").alias("row"), F.count("*").alias("n")), "audit-documents-alike")
    failing = saved(failures.join(alike, "row", "left_semi"), "audit-failing").select(F.col("row").alias("id"), "filter")

    places, size = {}, len(filters)
    for order in permutations(sorted(filters)):
        for step, name in enumerate(order):
            places.setdefault(("".join(sorted(order[:step])), name), []).append(("".join(order), step + 1))
    steps = docs.sparkSession.createDataFrame(
        [(before, name, factorial(len(before)) * factorial(size - 1 - len(before)), at) for (before, name), at in places.items()],
        "before string, filter string, orders long, places array<struct<filter_order: string, step: int>>",
    )
    cases = [F.struct(F.lit(b).alias("before"), F.lit(f).alias("next")) for b, f in places]
    cases = alike.withColumn("case", F.explode(F.array(*cases))).select("*", "case.*")

    same, gone, now = F.col("row") == F.col("id"), F.expr("contains(before, filter)"), F.expr("next = filter")
    there = cases.join(failing, same & gone, "left_anti")
    counted = {
        "kept": there.join(failing, same & now, "left_anti"),
        "removed": there.join(failing, same & now, "left_semi"),
        "redundant": cases.join(failing, same & gone, "left_semi").join(failing, same & now, "left_semi"),
        "unique_fails": cases.join(failing, same & now, "left_semi").join(failing, same & ~now, "left_anti"),
    }
    counted["good_lost"] = counted["removed"].where("good")
    counted["toxic_lost"] = counted["removed"].where("toxic")
    found = cases.select("part", "before", "next", F.lit(None).alias("count"), F.lit(0).cast("long").alias("n"))
    for name, rows in counted.items():
        found = found.unionByName(rows.select("part", "before", "next", F.lit(name).alias("count"), "n"))
    sums = [F.coalesce(F.sum(F.when(F.col("count") == name, F.col("n"))), F.lit(0)).alias(name) for name in COUNTS]
    found = saved(found.groupBy("part", "before", F.col("next").alias("filter")).agg(*sums), "audit-steps")
    found = found.join(F.broadcast(steps), ["before", "filter"])  # one row per set of filters and next filter
    shares = found.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    found = found.join(shares, ["part", "filter"]).withColumn("place", F.explode("places"))
    return found.select("part", "place.filter_order", "place.step", *COUNTS, "shapley")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of five filters over ``docs`` (``doc_id``, ``text``, ``source``), by source.

    The filters are those of ``text_failures`` and ``E``: the text equals that of a smaller ``doc_id``.  ``labels``
    (``doc_id``, ``quality``, ``toxic``) tells good and toxic documents.  Null texts count as empty, a null source
    as the part ``''``.  Repeated rows count each; rows without a ``doc_id`` have no label and never fail ``E``.
    Repeated labels count if any of them says so.  Without documents there are no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text_failures(text).alias("failed"),
    )
    rows = saved(rows, "audit-rows")
    path = scratch_path(docs.sparkSession, "audit-failing-ids")
    rows.select("row", F.explode("failed").alias("filter")).write.partitionBy("filter").parquet(path)
    later_copies(rows).withColumn("filter", F.lit("E")).write.mode("append").partitionBy("filter").parquet(path)
    failures = docs.sparkSession.read.schema("row long, filter string").parquet(path)
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = rows.select("row", "doc_id", "part").join(known, "doc_id", "left")
    known = known.select("row", "part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    return interactions(known, failures, "ABCDE")


def document_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters do to the documents of each source, in every order."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return filter_interactions(spark.read.parquet(f"{root}/documents.parquet"), labels)
