"""Reports over the songplays fact built from the staged log and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import reports, star
from starmart.plans import sql
from starmart.sources.tables import catalog_songs, listen_events


def _fact(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    return star.matched_plays(listen_events(spark, root), catalog_songs(spark, root), extra)


def song_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.song_play_counts(_fact(spark, root))


SONG_PLAY_COUNTS_SQL = f"""
WITH fact AS ({sql.FACT})
SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM fact GROUP BY song_id
"""


def songs_never_played(spark: SparkSession, root: str) -> DataFrame:
    return reports.songs_never_played(catalog_songs(spark, root), _fact(spark, root))


SONGS_NEVER_PLAYED_SQL = f"""
WITH fact AS ({sql.FACT})
SELECT song_id, count(*) AS catalog_rows FROM catalog_songs c
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.song_id = c.song_id)
GROUP BY song_id
"""


def plays_by_release_decade(spark: SparkSession, root: str) -> DataFrame:
    return reports.plays_by_release_decade(_fact(spark, root, ["year"]))


PLAYS_BY_RELEASE_DECADE_SQL = f"""
WITH fact AS ({sql.FACT})
SELECT CAST(CASE WHEN catalog_year IS NULL OR catalog_year = 0 THEN NULL
                 ELSE catalog_year - catalog_year % 10 END AS INTEGER) AS decade,
       count(*) AS plays
FROM fact GROUP BY 1
"""


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_artists(_fact(spark, root))


TOP_ARTISTS_SQL = f"""
WITH fact AS ({sql.FACT})
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact GROUP BY artist_id
ORDER BY plays DESC, artist_id ASC NULLS FIRST LIMIT 10
"""


def top_songs_weekly(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_songs_weekly(_fact(spark, root))


TOP_SONGS_WEEKLY_SQL = f"""
WITH fact AS ({sql.FACT}),
w AS (SELECT CAST(isoyear(start_time) AS INTEGER) AS iso_year, CAST(week(start_time) AS INTEGER) AS week,
             song_id, count(*) AS plays
      FROM fact GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY iso_year, week ORDER BY plays DESC, song_id ASC) AS INTEGER) AS rank
      FROM w)
SELECT iso_year, week, rank, song_id, plays FROM r WHERE rank <= 10
"""
