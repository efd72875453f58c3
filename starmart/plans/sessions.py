"""Session, sequence and listener-state jobs over the staged log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import SQL_SECONDS_SUM
from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators import lifetimes, sessions, staging, star
from starmart.session import written, written_meanwhile
from starmart.sources.tables import listen_events, read_table


def _ts_of(expr: str) -> str:
    return f"make_timestamp(CAST(trunc({expr}) AS BIGINT) * 1000)"


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_summary(listen_events(spark, root))


SESSION_SUMMARY_SQL = f"""
SELECT user_id, session_id, {_ts_of('min(ts)')} AS first_time, {_ts_of('max(ts)')} AS last_time,
       count(*) AS requests, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL)
         AS distinct_songs,
       {SQL_SECONDS_SUM.format(c="CASE WHEN page = 'NextSong' THEN length END")} AS listened_seconds
FROM listen_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
"""


def song_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.song_transitions(listen_events(spark, root))


SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT user_id, session_id, ts, event_id, song, artist FROM listen_events
           WHERE page = 'NextSong' AND user_id IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL),
t AS (SELECT song AS to_song, artist AS to_artist, lag(song) OVER w AS from_song,
             lag(artist) OVER w AS from_artist, row_number() OVER w AS rn
      FROM p WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, event_id))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions FROM t WHERE rn > 1
GROUP BY 1, 2, 3, 4
"""


def song_feedback_counts(spark: SparkSession, root: str) -> DataFrame:
    return sessions.song_feedback_counts(listen_events(spark, root))


SONG_FEEDBACK_COUNTS_SQL = """
WITH r AS (SELECT * FROM listen_events WHERE user_id IS NOT NULL
           AND page IN ('NextSong', 'Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
o AS (SELECT *, last_value(CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END IGNORE NULLS)
               OVER (PARTITION BY user_id, session_id ORDER BY ts, event_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pl
      FROM r),
fb AS (SELECT pl.s AS song, pl.a AS artist,
              count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
              count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
              count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
       FROM o WHERE page <> 'NextSong' AND pl IS NOT NULL GROUP BY 1, 2),
pc AS (SELECT song, artist, count(*) AS plays FROM r WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT pc.song, pc.artist, pc.plays, coalesce(fb.thumbs_up, 0) AS thumbs_up,
       coalesce(fb.thumbs_down, 0) AS thumbs_down, coalesce(fb.playlist_adds, 0) AS playlist_adds
FROM pc LEFT JOIN fb ON pc.song IS NOT DISTINCT FROM fb.song AND pc.artist IS NOT DISTINCT FROM fb.artist
"""


def users_current_level(spark: SparkSession, root: str) -> DataFrame:
    return sessions.users_current_level(listen_events(spark, root))


USERS_CURRENT_LEVEL_SQL = f"""
SELECT user_id, first_name, last_name, gender, level, {_ts_of('ts')} AS last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM listen_events WHERE user_id IS NOT NULL)
WHERE rn = 1
"""


def users_level_history(spark: SparkSession, root: str) -> DataFrame:
    return sessions.users_level_history(listen_events(spark, root)).drop("_prev_level", "_ts", "_event_id")


_RUNS_SQL = f"""
r AS (SELECT user_id, level, ts, event_id,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_level
      FROM listen_events WHERE user_id IS NOT NULL AND level IS NOT NULL),
s AS (SELECT user_id, level, prev_level, {_ts_of('ts')} AS valid_from, ts, event_id
      FROM r WHERE prev_level IS NULL OR prev_level <> level),
h AS (SELECT user_id, level, prev_level, valid_from,
             lead(valid_from) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS valid_to FROM s)
"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH {_RUNS_SQL}
SELECT user_id, level, valid_from, valid_to, valid_to IS NULL AS is_current FROM h
"""


def level_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    return sessions.level_changes_daily(sessions.users_level_history(listen_events(spark, root)))


LEVEL_CHANGES_DAILY_SQL = f"""
WITH {_RUNS_SQL}
SELECT CAST(valid_from AS DATE) AS day,
       count(*) FILTER (WHERE prev_level = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev_level = 'paid' AND level = 'free') AS downgrades
FROM h WHERE prev_level IS NOT NULL GROUP BY 1
"""


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.activity_sessions(listen_events(spark, root))


ACTIVITY_SESSIONS_SQL = f"""
WITH k AS (SELECT user_id, ts, event_id, page FROM listen_events WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM k WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT user_id, {_ts_of('min(ts)')} AS session_start, {_ts_of('max(ts)')} AS session_end,
       count(*) AS requests, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY user_id, sn
"""


def plays_at_historic_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays of the raw log with the level logged in the line and the one that the listener's history shows."""
    paths = staging.json_paths(read_table(spark, root, "log_paths"))
    lines = staging.classify_log_lines(read_table(spark, root, "log_lines"), paths)
    lines = lines.select("file_path", "line_no", "outcome", "page", "user_id", "ts", "level")
    with written_meanwhile(lines, "parsed-lines") as lines:  # filters then don't parse lines again
        plays = star.plays(lines).where((F.col("outcome") == staging.LOADED) & F.col("user_id").isNotNull()).select(
            "file_path", "line_no", "user_id", epoch_ms_to_timestamp("ts").alias("start_time"), F.col("level").alias("logged_level")
        )
        return written(lifetimes.with_level_at(plays, sessions.users_level_history(listen_events(spark, root))), "historic-levels")


def subscription_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of paid spells that outlast each number of days."""
    events = listen_events(spark, root)
    return lifetimes.survival(lifetimes.paid_spells(sessions.users_level_history(events), events))


SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH {_RUNS_SQL},
last AS (SELECT {_ts_of('max(ts)')} AS t FROM listen_events),
spells AS (
  SELECT valid_from, least(valid_to, (SELECT {_ts_of('min(ts)')} FROM listen_events e
                                      WHERE e.user_id = h.user_id AND e.page = 'Cancellation Confirmation' AND {_ts_of('ts')} >= h.valid_from)) AS done
  FROM h WHERE level = 'paid' AND EXISTS (SELECT 1 FROM h f WHERE f.user_id = h.user_id AND f.valid_from < h.valid_from)),
days AS (
  SELECT CAST((epoch_ms(coalesce(done, t)) - epoch_ms(valid_from)) // 86400000 AS INTEGER) AS day,
         count(done) AS ended, count(*) - count(done) AS cut_off
  FROM spells, last GROUP BY 1),
risk AS (SELECT day, CAST(sum(ended + cut_off) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk, ended, cut_off FROM days)
SELECT day, at_risk, ended, cut_off, (SELECT product(1 - e.ended / e.at_risk) FROM risk e WHERE e.day <= r.day) AS survival FROM risk r
"""


def paths_to_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """Page sequences that many listeners go through in the session in which they cancel."""
    return lifetimes.common_patterns(lifetimes.last_paths(listen_events(spark, root)))
