"""Listener sessions and sequences: session summaries, song-to-song transitions, feedback
attributed to the song playing, the latest listener state and level history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import exact_seconds_sum
from starmart.functions.timeparts import epoch_ms_to_timestamp, utc_date
from starmart.operators.ordered import fill_forward, hour_bucket, negated, previous_in_order
from starmart.operators.star import PLAY_PAGE, is_play

SESSION_GAP_MS = 1_800_000
FEEDBACK_PAGES = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def session_summary(events: DataFrame) -> DataFrame:
    """Span, requests, plays, distinct songs and seconds listened per (user_id, session_id)."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    play = is_play()
    return rows.groupBy("user_id", "session_id").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_time"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_time"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(play, F.lit(1))).alias("plays"),
        F.countDistinct(F.when(play, F.col("song")), F.when(play, F.col("artist"))).alias("distinct_songs"),
        exact_seconds_sum(F.when(play, F.col("length"))).alias("listened_seconds"),
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """How often one (song, artist) directly follows another within a session."""
    p = events.where(
        is_play() & F.col("user_id").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    ).select("user_id", "session_id", "ts", "event_id", "song", "artist")
    ordered = previous_in_order(
        p, ["user_id", "session_id"], ["ts", "event_id"], hour_bucket("ts"), ["song", "artist"]
    )
    return (
        ordered.where(F.col("prev_exists"))
        .groupBy(
            F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
            F.col("song").alias("to_song"), F.col("artist").alias("to_artist"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def song_feedback_counts(events: DataFrame) -> DataFrame:
    """Plays per (song, artist) and the thumbs and playlist adds given while each was playing.

    A feedback row belongs to the latest earlier play of the same (user_id, session_id), in
    (ts, event_id) order.  The latest play so far is carried forward as a struct that is NULL on
    rows that are not plays, so only plays and feedback rows take part.
    """
    rows = events.where(
        F.col("user_id").isNotNull() & (is_play() | F.col("page").isin(*FEEDBACK_PAGES))
    ).select("user_id", "session_id", "ts", "event_id", "page", "song", "artist")
    ordered = _latest_play_so_far(rows)
    feedback = ordered.where(F.col("page") != PLAY_PAGE).where(F.col("_play").isNotNull())
    counts = feedback.groupBy(
        F.col("_play.song").alias("song"), F.col("_play.artist").alias("artist")
    ).agg(*[F.count(F.when(F.col("page") == pg, F.lit(1))).alias(name) for pg, name in FEEDBACK_PAGES.items()])
    play_counts = rows.where(is_play()).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    joined = play_counts.join(counts, play_counts["song"].eqNullSafe(counts["song"])
                              & play_counts["artist"].eqNullSafe(counts["artist"]), "left")
    return joined.select(
        play_counts["song"], play_counts["artist"], "plays",
        *[F.coalesce(counts[n], F.lit(0)).cast("long").alias(n) for n in FEEDBACK_PAGES.values()],
    )


def _latest_play_so_far(rows: DataFrame) -> DataFrame:
    """Add ``_play``: the (song, artist) of the latest play at or before each row of its
    session in (ts, event_id) order.  Feedback rows are never plays, so for them this is the
    latest earlier play."""
    staged = rows.withColumn("_p", F.when(is_play(), F.struct("song", "artist")))
    filled = fill_forward(
        staged, ["user_id", "session_id"], ["ts", "event_id"], hour_bucket("ts"), "_p", "_play"
    )
    return filled.drop("_p")


def users_current_level(events: DataFrame) -> DataFrame:
    """One row per listener from their latest request by (ts, event_id)."""
    known = events.where(F.col("user_id").isNotNull())
    latest = known.groupBy("user_id").agg(
        F.max_by(
            F.struct("first_name", "last_name", "gender", "level", "ts"), F.struct("ts", "event_id")
        ).alias("r")
    )
    return latest.select(
        "user_id", "r.first_name", "r.last_name", "r.gender", "r.level",
        epoch_ms_to_timestamp("r.ts").alias("last_seen"),
    )


def level_runs(events: DataFrame) -> DataFrame:
    """Maximal runs of equal level per listener in (ts, event_id) order: the first row of each
    run, with (user_id, level, ts, event_id, prev_level), prev_level NULL for the first run."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("level").isNotNull()).select(
        "user_id", "level", "ts", "event_id"
    )
    ordered = previous_in_order(rows, ["user_id"], ["ts", "event_id"], hour_bucket("ts"), ["level"])
    return ordered.where(~F.col("prev_exists") | (F.col("prev_level") != F.col("level"))).select(
        "user_id", "level", "ts", "event_id", "prev_level"
    )


def users_level_history(events: DataFrame) -> DataFrame:
    """Slowly changing level history: one row per run with its validity interval.

    A run ends where the listener's next run starts; the next run is found by walking the
    runs in reverse order with the same skew-safe previous-row operator."""
    runs = level_runs(events).select("*", *negated(["ts", "event_id"]))
    walked = previous_in_order(
        runs, ["user_id"], ["_neg_ts", "_neg_event_id"], hour_bucket("_neg_ts"), ["ts"], prefix="next_"
    )
    return walked.select(
        "user_id", "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"),
        F.col("prev_level").alias("_prev_level"),
        F.col("ts").alias("_ts"),
        F.col("event_id").alias("_event_id"),
    )


def level_changes_daily(history: DataFrame) -> DataFrame:
    """Upgrades and downgrades per day, from a level history with ``_prev_level``."""
    changes = history.where(F.col("_prev_level").isNotNull())
    return changes.groupBy(F.to_date("valid_from").alias("day")).agg(
        F.count(F.when((F.col("_prev_level") == "free") & (F.col("level") == "paid"), F.lit(1))).alias("upgrades"),
        F.count(F.when((F.col("_prev_level") == "paid") & (F.col("level") == "free"), F.lit(1))).alias("downgrades"),
    )


def session_spans(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Event-time sessions per listener: rows sorted by ts stay in one session while each is at
    most ``gap_ms`` after the previous; a longer gap starts a new one.  The logged session_id
    is not used.  Returns each session's ``first_ts``, ``last_ts``, requests and plays.
    """
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "ts", "event_id", F.when(is_play(), F.lit(1)).otherwise(0).alias("_play")
    )
    keys, order = ["user_id"], ["ts", "event_id"]
    ordered = previous_in_order(rows, keys, order, hour_bucket("ts"), ["ts"])
    starts = ~F.col("prev_exists") | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms))
    marked = ordered.withColumn("_start", F.when(starts, F.col("ts")))
    assigned = fill_forward(marked, keys, order, hour_bucket("ts"), "_start", "_session")
    return assigned.groupBy("user_id", "_session").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("_play").cast("long").alias("plays"),
    ).drop("_session")


def merge_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Whole sessions from those of separate parts of the log: new rows can only join sessions.

    A listener's sessions are ordered in one task.  However busy the listener, there is at most one
    per ``gap_ms`` in each part."""
    order = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    reach = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_ts") - reach > gap_ms, F.lit(True)).cast("int")
    numbered = spans.withColumn("_apart", apart).withColumn("_session", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("requests").alias("requests"), F.sum("plays").alias("plays"),
    ).drop("_session")


def dated_spans(spans: DataFrame) -> DataFrame:
    """Sessions with their first and last time as timestamps."""
    times = [epoch_ms_to_timestamp(f"{side}_ts").alias(name) for side, name in (("first", "session_start"), ("last", "session_end"))]
    return spans.select("user_id", *times, "requests", "plays")


def activity_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session of ``session_spans`` with its first and last time, requests and plays."""
    return dated_spans(session_spans(events, gap_ms))
