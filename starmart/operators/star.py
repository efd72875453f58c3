"""Star-schema builders: plays, catalog matching, the songplays fact and the four dimensions.

Semantics kept on purpose:

* A play is a log row whose ``page`` equals ``NextSong`` exactly; a NULL page is not a play.
* The fact joins each play to *every* catalog row with the same title and artist name by
  binary string equality.  Case, white space and Unicode form matter; NULL matches nothing;
  duplicate catalog rows and re-sent plays are all kept.
* Dimensions are whole-row distincts, so a key can repeat (a listener at two levels, an artist
  with two spellings).  Reports built on them count such plays once per dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import calendar_parts, epoch_ms_to_timestamp
from starmart.operators.keys import with_unique_ids

PLAY_PAGE = "NextSong"

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


def is_play() -> F.Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def plays(events: DataFrame) -> DataFrame:
    """Log rows that are song plays, all columns unchanged, re-sent copies kept."""
    return events.where(is_play())


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Catalog rows counted per exact (title, artist_name); rows with a NULL part never match."""
    return (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("title", "artist_name")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def _text_match(left: DataFrame, right: DataFrame) -> F.Column:
    return (left["song"] == right["title"]) & (left["artist"] == right["artist_name"])


def match_plays_to_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per play with the number of catalog rows its title and artist match exactly.

    The catalog is first reduced to one row per text key, so the join is many-to-one and the
    play side is never multiplied; adaptive execution splits partitions of very popular songs.
    """
    p = plays(events).select("event_id", "song", "artist")
    keys = catalog_keys(catalog)
    return p.join(keys, _text_match(p, keys), "left").select(
        "event_id", "song", "artist", F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches")
    )


def matched_plays(events: DataFrame, catalog: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each play paired with every catalog row of equal title and artist name (inner join).

    Output holds the fact columns, with ``start_time`` converted, plus any ``extra`` play or
    catalog columns requested.
    """
    extra = extra or []
    p = plays(events).select(
        "ts", "user_id", "level", "session_id", "location", "user_agent", "song", "artist",
        *[c for c in extra if c in events.columns and c not in ("ts", "song", "artist")],
    )
    c = catalog.select(
        "song_id", "artist_id", "title", "artist_name",
        *[x for x in extra if x in catalog.columns and x not in ("song_id", "artist_id", "title", "artist_name")],
    )
    joined = p.join(c, _text_match(p, c), "inner")
    return joined.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        *[F.col(x) for x in FACT_COLUMNS[1:]],
        *[F.col(x) for x in extra if x not in FACT_COLUMNS],
    )


def songplays_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows without the surrogate key, in fact column order."""
    return matched_plays(events, catalog).select(*FACT_COLUMNS)


def songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplays fact with a ``songplay_id`` unique over the result."""
    return with_unique_ids(songplays_rows(events, catalog), "songplay_id").select(
        "songplay_id", *FACT_COLUMNS
    )


def users(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) over all plays."""
    return plays(events).select("user_id", "first_name", "last_name", "gender", "level").distinct()


def songs(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) over the whole catalog."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows of the catalog, renamed to the dimension's columns."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_rows(start_times: DataFrame) -> DataFrame:
    """Distinct instants of a ``start_time`` column with their calendar parts.

    The instants are made distinct before the parts are computed, so the aggregation shuffles
    one column instead of seven.
    """
    distinct_times = start_times.select("start_time").distinct()
    return distinct_times.select("start_time", *calendar_parts("start_time"))


def time_dim(events: DataFrame) -> DataFrame:
    """Each distinct play instant with hour, day, ISO week, month, year and weekday."""
    return time_rows(plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time")))
