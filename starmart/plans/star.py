"""Star-schema jobs: plays, catalog matching, the fact, the four dimensions and both
top-10 reports, over a data folder holding ``listen_events`` and ``catalog_songs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators import reports, star
from starmart.plans import sql
from starmart.sources.tables import catalog_songs, listen_events


def filter_plays(spark: SparkSession, root: str) -> DataFrame:
    return star.plays(listen_events(spark, root))


FILTER_PLAYS_SQL = sql.PLAYS


def epoch_ms_to_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    return listen_events(spark, root).select(
        "event_id", "ts", epoch_ms_to_timestamp("ts").alias("start_time")
    )


EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT event_id, ts, {sql.START_TIME} AS start_time FROM listen_events"


def match_plays_to_catalog(spark: SparkSession, root: str) -> DataFrame:
    return star.match_plays_to_catalog(listen_events(spark, root), catalog_songs(spark, root))


MATCH_PLAYS_TO_CATALOG_SQL = """
SELECT e.event_id, e.song, e.artist, count(c.title) AS matches
FROM listen_events e
LEFT JOIN catalog_songs c ON e.song = c.title AND e.artist = c.artist_name
WHERE e.page = 'NextSong'
GROUP BY e.event_id, e.song, e.artist
"""


def fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    return star.songplays(listen_events(spark, root), catalog_songs(spark, root))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return star.users(listen_events(spark, root))


DIM_USERS_SQL = sql.USERS


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    return star.songs(catalog_songs(spark, root))


DIM_SONGS_SQL = sql.SONGS


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    return star.artists(catalog_songs(spark, root))


DIM_ARTISTS_SQL = sql.ARTISTS


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return star.time_dim(listen_events(spark, root))


DIM_TIME_SQL = sql.TIME


def top_users(spark: SparkSession, root: str) -> DataFrame:
    events = listen_events(spark, root)
    fact = star.songplays_rows(events, catalog_songs(spark, root))
    return reports.top_users(fact, star.users(events))


TOP_USERS_SQL = f"""
WITH fact AS ({sql.FACT}), users AS ({sql.USERS})
SELECT u.user_id, u.first_name, u.last_name, u.gender, u.level, count(*) AS total_count
FROM fact f JOIN users u ON f.user_id = u.user_id
GROUP BY u.user_id, u.first_name, u.last_name, u.gender, u.level
ORDER BY total_count DESC, user_id ASC NULLS FIRST, first_name ASC NULLS FIRST,
         last_name ASC NULLS FIRST, gender ASC NULLS FIRST, level ASC NULLS FIRST
LIMIT 10
"""


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    catalog = catalog_songs(spark, root)
    fact = star.songplays_rows(listen_events(spark, root), catalog)
    return reports.top_songs(fact, star.songs(catalog), star.artists(catalog))


TOP_SONGS_SQL = f"""
WITH fact AS ({sql.FACT}), songs AS ({sql.SONGS}), artists AS ({sql.ARTISTS})
SELECT s.title AS song_title, a.name AS artist_name, count(*) AS total_count
FROM fact f JOIN songs s ON f.song_id = s.song_id JOIN artists a ON s.artist_id = a.artist_id
GROUP BY s.title, a.name
ORDER BY total_count DESC, song_title ASC NULLS FIRST, artist_name ASC NULLS FIRST
LIMIT 10
"""
