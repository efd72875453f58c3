"""Activity report jobs over the staged log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import SQL_SECONDS_SUM
from starmart.operators import activity, concurrency
from starmart.plans import sql
from starmart.schemas import LOG_COLUMNS
from starmart.sources.tables import listen_events

D = sql.UTC_DATE
ST = sql.START_TIME


def _ts_of(expr: str) -> str:
    return f"make_timestamp(CAST(trunc({expr}) AS BIGINT) * 1000)"


def page_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.page_counts_daily(listen_events(spark, root))


PAGE_COUNTS_DAILY_SQL = f"""
SELECT {D} AS day, page, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous
FROM listen_events GROUP BY 1, 2
"""


def error_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.error_rate_daily(listen_events(spark, root))


ERROR_RATE_DAILY_SQL = f"""
SELECT day, requests, errors, CAST(errors AS DOUBLE) / requests AS error_rate
FROM (SELECT {D} AS day, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors
      FROM listen_events GROUP BY 1)
"""


def ad_exposure_free_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.ad_exposure_free_users(listen_events(spark, root))


AD_EXPOSURE_FREE_USERS_SQL = f"""
SELECT day, free_listeners, adverts, plays, CAST(adverts AS DOUBLE) / free_listeners AS adverts_per_listener
FROM (SELECT {D} AS day, count(DISTINCT user_id) AS free_listeners,
             count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
             count(*) FILTER (WHERE page = 'NextSong') AS plays
      FROM listen_events WHERE user_id IS NOT NULL AND level = 'free' GROUP BY 1)
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users(listen_events(spark, root))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {D} AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events GROUP BY 1 HAVING count(user_id) > 0
"""


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_users(listen_events(spark, root))


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year({D}) AS INTEGER) AS year, CAST(month({D}) AS INTEGER) AS month,
       count(DISTINCT user_id) AS active_users, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events GROUP BY 1, 2 HAVING count(user_id) > 0
"""


def plays_by_level_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_level_daily(listen_events(spark, root))


PLAYS_BY_LEVEL_DAILY_SQL = f"""
SELECT {D} AS day, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2
"""


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_hour(listen_events(spark, root))


PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour({ST}) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_weekday(listen_events(spark, root))


PLAYS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({ST}) AS INTEGER) AS weekday, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""


def plays_by_listener_state(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_listener_state(listen_events(spark, root))


PLAYS_BY_LISTENER_STATE_SQL = r"""
SELECT CASE WHEN instr(location, ', ') > 0
            THEN regexp_replace(split_part(regexp_extract(location, '.*, (.*)$', 1), '-', 1), '^\s+|\s+$', '', 'g')
       END AS state,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""


def plays_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_platform(listen_events(spark, root))


PLAYS_BY_PLATFORM_SQL = """
SELECT CASE WHEN user_agent IS NULL THEN NULL
            WHEN instr(user_agent, 'iPhone') > 0 THEN 'iOS'
            WHEN instr(user_agent, 'Android') > 0 THEN 'Android'
            WHEN instr(user_agent, 'Windows') > 0 THEN 'Windows'
            WHEN instr(user_agent, 'Macintosh') > 0 THEN 'Mac'
            WHEN instr(user_agent, 'Linux') > 0 THEN 'Linux'
            ELSE 'Other' END AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""


def level_gender_rollup(spark: SparkSession, root: str) -> DataFrame:
    return activity.level_gender_rollup(listen_events(spark, root))


LEVEL_GENDER_ROLLUP_SQL = """
SELECT level, gender, CAST(GROUPING(level, gender) AS INTEGER) AS grouping,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY ROLLUP (level, gender)
"""


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_first_last_seen(listen_events(spark, root))


USER_FIRST_LAST_SEEN_SQL = f"""
SELECT user_id, {_ts_of('min(ts)')} AS first_seen, {_ts_of('max(ts)')} AS last_seen,
       count(DISTINCT {D}) AS active_days, count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM listen_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def listening_time_per_user(spark: SparkSession, root: str) -> DataFrame:
    return activity.listening_time_per_user(listen_events(spark, root))


LISTENING_TIME_PER_USER_SQL = f"""
SELECT user_id, count(*) AS plays, {SQL_SECONDS_SUM.format(c='length')} AS seconds,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
       count(DISTINCT {D}) AS active_days
FROM listen_events WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY user_id
"""


def most_replayed_song_per_user(spark: SparkSession, root: str) -> DataFrame:
    return activity.most_replayed_song_per_user(listen_events(spark, root))


MOST_REPLAYED_SONG_PER_USER_SQL = """
WITH c AS (SELECT user_id, song, artist, count(*) AS plays FROM listen_events
           WHERE page = 'NextSong' AND user_id IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT user_id, song, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song ASC, artist ASC) AS rn FROM c)
WHERE rn = 1
"""


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.churned_users(listen_events(spark, root))


CHURNED_USERS_SQL = f"""
WITH k AS (SELECT * FROM listen_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, ts AS cts, level AS level_at_cancel FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn
        FROM k WHERE page = 'Cancellation Confirmation') WHERE rn = 1)
SELECT c.user_id, {_ts_of('c.cts')} AS cancelled_at, c.level_at_cancel, {_ts_of('min(k.ts)')} AS first_seen,
       count(*) FILTER (WHERE k.page = 'NextSong' AND k.ts < c.cts) AS plays_before
FROM c JOIN k ON k.user_id = c.user_id
GROUP BY c.user_id, c.cts, c.level_at_cancel
"""


def registration_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.registration_cohort_retention(listen_events(spark, root))


REGISTRATION_COHORT_RETENTION_SQL = f"""
WITH k AS (SELECT * FROM listen_events WHERE user_id IS NOT NULL),
co AS (SELECT user_id, CAST(date_trunc('month', {_ts_of('min(registration)')}) AS DATE) AS cohort_month
       FROM k WHERE registration IS NOT NULL GROUP BY user_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1),
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {ST}) AS DATE) AS active_month FROM k)
SELECT co.cohort_month, act.active_month, count(*) AS active_users, sz.cohort_size
FROM act JOIN co ON act.user_id = co.user_id JOIN sz ON sz.cohort_month = co.cohort_month
GROUP BY co.cohort_month, act.active_month, sz.cohort_size
"""


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The most songs playing at one moment of each day, and when that was first reached."""
    peaks = concurrency.peak_per_day(concurrency.play_spans(listen_events(spark, root)))
    return peaks.withColumnRenamed("peak", "peak_plays")


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH plays AS (SELECT DISTINCT {", ".join(LOG_COLUMNS)} FROM ({sql.PLAYS}) WHERE length > 0 AND NOT isnan(length)),
     steps AS (SELECT ts AS t, 1 AS change FROM plays UNION ALL SELECT ts + 1000 * length, -1 FROM plays
               UNION ALL SELECT floor(ts / 86400000) * 86400000, 0 FROM plays),
     running AS (SELECT t, sum(sum(change)) OVER (ORDER BY t) AS n FROM steps GROUP BY t),
     days AS (SELECT DISTINCT {D} AS day FROM plays)
SELECT {_ts_of("t")}::DATE AS day, CAST(max(n) AS BIGINT) AS peak_plays, {_ts_of("arg_max(t, (n, -t))")} AS peak_at
FROM running WHERE {_ts_of("t")}::DATE IN (SELECT day FROM days) GROUP BY 1
"""
