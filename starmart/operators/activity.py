"""Activity reports over the staged log: per day, month, hour, weekday, page, level, state,
platform and listener.  All are single aggregations; distinct listener counts use Spark's
exact two-phase distinct aggregation, and second counts are summed exactly (see
``functions.text.exact_seconds_sum``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import exact_seconds_sum, platform_from_user_agent, state_from_location
from starmart.functions.timeparts import epoch_ms_to_timestamp, hour, utc_date, weekday
from starmart.operators.star import is_play, plays



def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _listeners() -> F.Column:
    return F.countDistinct("user_id").alias("listeners")


def page_counts_daily(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date("ts").alias("day"), "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("user_id").alias("users"),
        _count_if(F.col("user_id").isNull()).alias("anonymous"),
    )


def error_rate_daily(events: DataFrame) -> DataFrame:
    counted = events.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), _count_if(F.col("status") >= 400).alias("errors")
    )
    return counted.withColumn("error_rate", F.col("errors").cast("double") / F.col("requests"))


def ad_exposure_free_users(events: DataFrame) -> DataFrame:
    free = events.where(F.col("user_id").isNotNull() & (F.col("level") == "free"))
    counted = free.groupBy(utc_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("free_listeners"),
        _count_if(F.col("page") == "Roll Advert").alias("adverts"),
        _count_if(is_play()).alias("plays"),
    )
    return counted.withColumn(
        "adverts_per_listener", F.col("adverts").cast("double") / F.col("free_listeners")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    counted = events.groupBy(utc_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
        _count_if(is_play()).alias("plays"),
        F.count("user_id").alias("_known"),
    )
    return counted.where(F.col("_known") > 0).drop("_known")


def monthly_active_users(events: DataFrame) -> DataFrame:
    day = utc_date("ts")
    counted = events.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.countDistinct("user_id").alias("active_users"),
        _count_if(is_play()).alias("plays"),
        F.count("user_id").alias("_known"),
    )
    return counted.where(F.col("_known") > 0).drop("_known")


def plays_by_level_daily(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(utc_date("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"), _listeners()
    )


def plays_by_hour(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(hour(epoch_ms_to_timestamp("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), _listeners()
    )


def plays_by_weekday(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(weekday(epoch_ms_to_timestamp("ts")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("plays"), _listeners()
    )


def plays_by_listener_state(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(state_from_location("location").alias("state")).agg(
        F.count(F.lit(1)).alias("plays"), _listeners()
    )


def plays_by_platform(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(platform_from_user_agent("user_agent").alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"), _listeners()
    )


def level_gender_rollup(events: DataFrame) -> DataFrame:
    """Plays and listeners for (level, gender), per level and in total."""
    return plays(events).rollup("level", "gender").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.count(F.lit(1)).alias("plays"),
        _listeners(),
    ).select("level", "gender", "grouping", "plays", "listeners")


def user_first_last_seen(events: DataFrame) -> DataFrame:
    known = events.where(F.col("user_id").isNotNull())
    return known.groupBy("user_id").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
        F.countDistinct(utc_date("ts")).alias("active_days"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("session_id").alias("sessions"),
    )


def listening_time_per_user(events: DataFrame) -> DataFrame:
    known = plays(events).where(F.col("user_id").isNotNull())
    return known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        exact_seconds_sum("length").alias("seconds"),
        F.countDistinct("song", "artist").alias("distinct_songs"),
        F.countDistinct(utc_date("ts")).alias("active_days"),
    )


def most_replayed_song_per_user(events: DataFrame) -> DataFrame:
    """Each listener's most played (song, artist); ties go to the smaller song, then artist.

    Pair counts are partially aggregated, then one ``min_by`` aggregation picks the winner, so
    no listener's pairs are ever sorted together in one task.
    """
    known = plays(events).where(
        F.col("user_id").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    pairs = known.groupBy("user_id", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    best = pairs.groupBy("user_id").agg(
        F.min_by(
            F.struct("song", "artist", "plays"),
            F.struct((-F.col("plays")).alias("neg_plays"), "song", "artist"),
        ).alias("best")
    )
    return best.select("user_id", "best.song", "best.artist", "best.plays")


LISTENER_PARTS = 32


def join_per_listener(rows: DataFrame, listeners: DataFrame, how: str = "inner") -> DataFrame:
    """Rows joined to a table of one row per listener, each listener's rows dealt over many tasks.

    The small side is copied once per part, so a listener who owns a tenth of the log is no
    single task's work, also where the result is aggregated per listener right after."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(LISTENER_PARTS - 1))).alias("_part")
    copies = listeners.select("*", parts)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("ts", "event_id"), F.lit(LISTENER_PARTS)).cast("int"))
    return dealt.join(copies, ["user_id", "_part"], how).drop("_part")


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners with a cancellation confirmation: when, at which level, and plays before it."""
    known = events.where(F.col("user_id").isNotNull())
    cancels = (
        known.where(F.col("page") == "Cancellation Confirmation")
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("_cancel_ts"),
            F.min_by("level", F.struct("ts", "event_id")).alias("level_at_cancel"),
        )
    )
    activity = join_per_listener(known.select("user_id", "ts", "event_id", "page"), cancels)
    return activity.groupBy("user_id", "_cancel_ts", "level_at_cancel").agg(
        F.min("ts").alias("_first_ts"),
        _count_if(is_play() & (F.col("ts") < F.col("_cancel_ts"))).alias("plays_before"),
    ).select(
        "user_id",
        epoch_ms_to_timestamp("_cancel_ts").alias("cancelled_at"),
        "level_at_cancel",
        epoch_ms_to_timestamp("_first_ts").alias("first_seen"),
        "plays_before",
    )


def registration_cohort_retention(events: DataFrame) -> DataFrame:
    """Listeners of each sign-up month active in each calendar month."""
    known = events.where(F.col("user_id").isNotNull())
    cohorts = (
        known.where(F.col("registration").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registration").alias("_reg"))
        .select("user_id", F.trunc(utc_date("_reg"), "month").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = known.select("user_id", F.trunc(utc_date("ts"), "month").alias("active_month")).distinct()
    counted = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return counted.join(sizes, "cohort_month").select(
        "cohort_month", "active_month", "active_users", "cohort_size"
    )
