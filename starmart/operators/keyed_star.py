"""A star schema whose declared keys hold: each play once, one row per dimension key, no orphans.

The plain builders of ``operators.star`` keep whole-row distincts and every catalog match, so keys
can repeat there.  Here a play that was sent again counts once, a play keeps its row whether or not
the catalog knows its song, and each dimension has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators import star


def single_plays(events: DataFrame) -> DataFrame:
    """Plays with a listener; of rows equal in all but ``event_id``, the one with the largest id stays."""
    known = star.plays(events).where(F.col("user_id").isNotNull())
    sent = [c for c in events.columns if c != "event_id"]
    return known.groupBy(*sent).agg(F.max("event_id").alias("event_id"))


def songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """One fact row per play, with song and artist from one catalog row of equal title and artist name.

    The catalog is reduced to one row per text first, so the join can't multiply plays.  Of several
    songs with the same text, the one with the smallest ids is taken."""
    known = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    songs = known.groupBy("title", "artist_name").agg(F.min(F.struct("song_id", "artist_id")).alias("match"))
    same_text = (plays["song"] == songs["title"]) & (plays["artist"] == songs["artist_name"])
    return plays.join(songs, same_text, "left").select(
        epoch_ms_to_timestamp("ts").alias("start_time"), "user_id", "level", "match.song_id", "match.artist_id",
        "session_id", "location", "user_agent")


def users(plays: DataFrame) -> DataFrame:
    """One row per listener, as their latest play shows them."""
    latest = F.max_by(F.struct("first_name", "last_name", "gender", "level"), F.struct("ts", "event_id"))
    return plays.groupBy("user_id").agg(latest.alias("latest")).select("user_id", "latest.*")


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key; rows without a key are left out."""
    others = [c for c in rows.columns if c != key]
    kept = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("kept"))
    return kept.select(key, "kept.*")


def keyed_star(plays: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five tables, built from ``single_plays`` and the whole catalog."""
    return {
        "users": users(plays),
        "songs": one_row_per_key(star.songs(catalog), "song_id"),
        "artists": one_row_per_key(star.artists(catalog), "artist_id"),
        "time": star.time_dim(plays),
        "songplays": songplays(plays, catalog),
    }
