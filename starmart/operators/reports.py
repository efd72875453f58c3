"""Reports over the star schema.

Joins from the fact to a dimension first count fact rows per join key, so a very active
listener or a very popular song becomes one row before any shuffle on that key; the counts
are then joined to the (possibly repeated) dimension rows and summed per output group.  The
result equals counting joined rows one by one, fan-out from repeated dimension keys included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import iso_week, iso_year
from starmart.operators.topk import top_k_per_group

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def users_play_counts(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows joined to users on user_id alone, counted per full users row."""
    per_user = songplays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_user.join(users, "user_id")
        .groupBy(*USER_COLUMNS)
        .agg(F.sum("_n").cast("long").alias("total_count"))
    )


def top_users(songplays: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k most active listeners; ties broken by the users columns ascending, NULLs first."""
    counted = users_play_counts(songplays, users)
    return counted.orderBy(
        F.col("total_count").desc(), *[F.col(c).asc_nulls_first() for c in USER_COLUMNS]
    ).limit(k)


def top_songs(songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (title, artist name) pairs, reaching artists through songs.artist_id.

    Every matching songs row and artists row counts, so plays repeat once per repeated
    dimension row, and different ids with the same text merge.
    """
    per_song = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n"))
    by_song_row = per_song.join(songs.select("song_id", "title", "artist_id"), "song_id")
    by_artist = by_song_row.groupBy("title", "artist_id").agg(F.sum("_n").alias("_n"))
    joined = by_artist.join(artists.select("artist_id", "name"), "artist_id")
    counted = joined.groupBy(
        F.col("title").alias("song_title"), F.col("name").alias("artist_name")
    ).agg(F.sum("_n").cast("long").alias("total_count"))
    return counted.orderBy(
        F.col("total_count").desc(), F.col("song_title").asc_nulls_first(),
        F.col("artist_name").asc_nulls_first(),
    ).limit(k)


def top_artists(songplays: DataFrame, k: int = 10) -> DataFrame:
    counted = songplays.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    return counted.orderBy(F.col("plays").desc(), F.col("artist_id").asc_nulls_first()).limit(k)


def song_play_counts(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def songs_never_played(catalog: DataFrame, songplays: DataFrame) -> DataFrame:
    """Catalog song ids no fact row refers to, with their number of catalog rows."""
    played = songplays.select("song_id").distinct()
    per_id = catalog.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("catalog_rows")
    )
    return per_id.join(played, "song_id", "left_anti")


def decade_of(year_col: str) -> F.Column:
    y = F.col(year_col)
    return F.when(y.isNull() | (y == 0), F.lit(None).cast("int")).otherwise(y - y % 10).cast("int")


def plays_by_release_decade(songplays_with_year: DataFrame) -> DataFrame:
    """Fact rows counted by the release decade of the catalog row each was matched with."""
    return songplays_with_year.groupBy(decade_of("year").alias("decade")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def top_songs_weekly(songplays: DataFrame, k: int = 10) -> DataFrame:
    """The k most played song ids of every ISO week, ranked by plays then song_id."""
    weekly = songplays.groupBy(
        iso_year("start_time").alias("iso_year"), iso_week("start_time").alias("week"), "song_id"
    ).agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(
        weekly, ["iso_year", "week"], [F.col("plays").desc(), F.col("song_id").asc_nulls_first()],
        ["song_id"], k,
    )
    return ranked.select("iso_year", "week", F.col("rank").cast("int").alias("rank"), "song_id", "plays")
