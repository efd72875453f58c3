"""Listeners over time: the level valid at a moment, how long they pay, and what they do before they leave."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators.star import PLAY_PAGE
from starmart.schemas import LOG_COLUMNS

CANCELLED = "Cancellation Confirmation"


def with_level_at(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` (``user_id``, ``start_time``) with ``historic_level``, the level valid then, or NULL.

    Validity intervals are split by day, so the rows of a busy listener meet only that day's intervals, and
    are dealt over as many tasks as they cover days."""
    last = F.lit(rows.agg(F.max("start_time").cast("string")).first()[0]).cast("timestamp_ntz")
    day = F.to_date("start_time")
    until = F.least(F.coalesce("valid_to", last), last)
    spans = history.where(F.col("valid_from") <= last).select(
        "user_id", F.col("level").alias("historic_level"), "valid_from", "valid_to",
        F.explode(F.sequence(F.to_date("valid_from"), F.to_date(until))).alias("_day"),
    )
    spans = spans.withColumnRenamed("user_id", "_user")
    valid = (F.col("start_time") >= F.col("valid_from")) & (F.coalesce(F.col("start_time") < F.col("valid_to"), F.lit(True)))
    same = (F.col("user_id") == F.col("_user")) & (day == F.col("_day"))
    return rows.join(spans, same & valid, "left").drop("_user", "_day", "valid_from", "valid_to")


def paid_spells(history: DataFrame, events: DataFrame) -> DataFrame:
    """Whole days of each paid spell after a listener's first level, and whether it ``ended``.

    A spell ends when the level changes or the listener cancels; one that still runs is cut off at the
    latest logged time."""
    last = epoch_ms_to_timestamp(F.lit(events.agg(F.max("ts")).first()[0]))
    left = events.where(F.col("page") == CANCELLED).select(F.col("user_id").alias("_user"), epoch_ms_to_timestamp("ts").alias("_left"))
    spells = history.where((F.col("level") == "paid") & F.col("_prev_level").isNotNull())
    spells = spells.join(left, (F.col("user_id") == F.col("_user")) & (F.col("_left") >= F.col("valid_from")), "left")
    spells = spells.groupBy("user_id", "valid_from", "valid_to", "_event_id").agg(F.min("_left").alias("_left"))
    end = F.least("valid_to", "_left")
    length = F.timestamp_diff("MILLISECOND", F.col("valid_from"), F.coalesce(end, last))
    return spells.select(F.floor(length / 86_400_000).cast("int").alias("day"), end.isNotNull().alias("ended"))


def survival(spells: DataFrame) -> DataFrame:
    """The share of spells (``day``, ``ended``) that outlast each length, those cut off counted up to there."""
    days = spells.groupBy("day").agg(F.count_if("ended").alias("ended"), F.count_if(~F.col("ended")).alias("cut_off"))
    # one row per length in days, so these windows stay small
    from_here = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    up_to_here = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("at_risk", F.sum(F.col("ended") + F.col("cut_off")).over(from_here))
    kept = F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to_here)
    return days.select("day", "at_risk", "ended", "cut_off", kept.alias("survival"))


def last_paths(events: DataFrame) -> DataFrame:
    """``user_id`` and ``path``: the pages each cancelled listener visited before, in that session.

    Plays and the cancel page itself are left out, and re-sent requests count once."""
    order = F.struct("ts", "event_id")
    left = events.where((F.col("page") == CANCELLED) & F.col("user_id").isNotNull())
    left = left.groupBy("user_id").agg(F.min(F.struct("ts", "event_id", "session_id")).alias("_left"))
    rows = events.where(~F.col("page").isin(PLAY_PAGE, "Cancel")).join(left, "user_id")
    rows = rows.where(F.col("session_id") == F.col("_left.session_id"))
    rows = rows.groupBy("_left", *LOG_COLUMNS).agg(F.min("event_id").alias("event_id"))
    rows = rows.where(order < F.struct("_left.ts", "_left.event_id"))
    paths = rows.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("ts", "event_id", "page"))).alias("_rows"))
    return left.join(paths, "user_id", "left").select("user_id", F.coalesce("_rows.page", F.array().cast("array<string>")).alias("path"))


def common_patterns(paths: DataFrame, share: float = 0.1, least: int = 2) -> DataFrame:
    """Page sequences within the ``path`` of at least ``share`` of all listeners, and of ``least``, gaps allowed."""
    paths = paths.select(F.transform("path", lambda page: F.array(page)).alias("sequence"))
    total, longest = paths.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    empty = paths.sparkSession.createDataFrame([], "pattern string, pages int, listeners long, cancelled long")
    if not longest:
        return empty
    needed = max(least, -(-total * round(share * 1000) // 1000))
    # half a listener less keeps rounding from asking for one more
    miner = PrefixSpan(minSupport=min(1.0, (needed - 0.5) / total), maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(paths).where(F.col("freq") >= needed)
    pages = F.flatten("sequence")
    return found.select(
        F.array_join(pages, " > ").alias("pattern"), F.size(pages).alias("pages"), F.col("freq").alias("listeners"), F.lit(total).cast("long").alias("cancelled")
    )
