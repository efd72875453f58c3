"""Reports on faults of the inputs: plays without a catalog row, repeated rows, spelling variants
and quarantined records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import loose_text
from starmart.operators import dependencies, similar_text, staging, star
from starmart.plans import sql
from starmart.schemas import LOG_COLUMNS
from starmart.sources.tables import catalog_songs, listen_events, read_table


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays that no catalog row matches exactly, per song and artist text, and whether one would
    match if case, outer white space and the composition of accents were ignored."""
    plays = star.plays(listen_events(spark, root)).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    names = catalog_songs(spark, root).select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    missing = plays.join(names, ["song", "artist"], "left_anti")
    loose = [loose_text("song").alias("_song"), loose_text("artist").alias("_artist")]
    known = names.select(*loose).distinct().withColumn("_known", F.lit(True))
    found = missing.select("*", *loose).join(known, ["_song", "_artist"], "left")
    return found.select("song", "artist", "plays", "listeners", F.coalesce("_known", F.lit(False)).alias("loose_match"))


_LOOSE = r"regexp_replace(lower(nfc_normalize({c})), '^\s+|\s+$', '', 'g')"
UNMATCHED_PLAYS_SQL = f"""
WITH loose AS (SELECT DISTINCT {_LOOSE.format(c="title")} AS s, {_LOOSE.format(c="artist_name")} AS a FROM catalog_songs)
SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       EXISTS (SELECT 1 FROM loose WHERE s = {_LOOSE.format(c="song")} AND a = {_LOOSE.format(c="artist")}) AS loose_match
FROM ({sql.PLAYS}) p
WHERE NOT EXISTS (SELECT 1 FROM catalog_songs c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY song, artist
"""


MEANT_WITHIN = 2  # edits between a play's texts and the catalog's


def meant_songs(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog song nearest to each (song, artist) of ``plays`` that the catalog lacks.

    Texts are compared without regard to case, outer white space and composition of accents.  ``distance``
    adds the edits of both texts; above ``MEANT_WITHIN`` no song is named.  Ties go to the smaller title, then
    artist name."""
    names = catalog.select("title", "artist_name").dropna().distinct()
    lost = plays.where(F.col("song").isNotNull() & F.col("artist").isNotNull()).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    lost = lost.join(names.toDF("song", "artist"), ["song", "artist"], "left_anti")

    def text(a: str, b: str) -> Column:  # one text of both, kept apart by a character that titles don't hold
        return F.concat_ws("\x01", loose_text(a), loose_text(b)).alias("text")

    names = names.select(text("title", "artist_name"), F.struct("title", "artist_name").alias("_song"))
    names = names.groupBy("text").agg(F.min("_song").alias("_song"))
    lost = lost.select("*", text("song", "artist"))
    pairs = similar_text.candidate_pairs(lost.select("text").distinct(), names.select("text"), MEANT_WITHIN)

    def part(column: str, i: int) -> Column:
        return F.split_part(F.col(column), F.lit("\x01"), F.lit(i))

    distance = sum((F.levenshtein(part("text", i), part("stored_text", i)) for i in (1, 2)), F.lit(0)).alias("distance")
    pairs = pairs.select("text", "stored_text", distance).where(F.col("distance") <= MEANT_WITHIN)
    pairs = pairs.join(names.withColumnRenamed("text", "stored_text"), "stored_text")
    best = pairs.groupBy("text").agg(F.min(F.struct("distance", "_song")).alias("_best"))
    return lost.join(best, "text", "left").select(
        "song", "artist", "plays", F.col("_best._song.title").alias("title"), F.col("_best._song.artist_name").alias("artist_name"), "_best.distance"
    )


def fuzzy_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    """The song probably meant by each play that is lost for a slight difference in its texts."""
    return meant_songs(star.plays(listen_events(spark, root)), catalog_songs(spark, root))


def catalog_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the song catalog determine which others, to choose keys that really hold."""
    found = dependencies.minimal_dependencies(catalog_songs(spark, root))
    rows = [(",".join(sorted(x)), a, len(x)) for x, a in found]
    return spark.createDataFrame(rows, "determinant string, dependent string, size int")


def duplicate_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent requests: staged rows equal in everything but the generated event id."""
    groups = listen_events(spark, root).groupBy(*LOG_COLUMNS).agg(
        F.min("event_id").alias("first_event_id"), F.max("event_id").alias("last_event_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where("copies > 1").select(
        "first_event_id", "last_event_id", "copies", "user_id", "session_id", "item_in_session", "page", "ts"
    )


DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT min(event_id) AS first_event_id, max(event_id) AS last_event_id, count(*) AS copies,
       user_id, session_id, item_in_session, page, ts
FROM listen_events GROUP BY {", ".join(LOG_COLUMNS)} HAVING count(*) > 1
"""


def catalog_duplicate_songs(spark: SparkSession, root: str) -> DataFrame:
    """Titles of an artist that the catalog lists more than once, with their song ids."""
    groups = catalog_songs(spark, root).groupBy("title", "artist_name").agg(
        F.count(F.lit(1)).alias("catalog_rows"), F.array_sort(F.collect_set("song_id")).alias("song_ids")
    )
    distinct = F.size("song_ids").cast("long").alias("distinct_ids")
    return groups.where("catalog_rows > 1").select("title", "artist_name", "catalog_rows", distinct, "song_ids")


CATALOG_DUPLICATE_SONGS_SQL = """
SELECT title, artist_name, count(*) AS catalog_rows, count(DISTINCT song_id) AS distinct_ids,
       coalesce(list_sort(list(DISTINCT song_id) FILTER (WHERE song_id IS NOT NULL)), []) AS song_ids
FROM catalog_songs GROUP BY title, artist_name HAVING count(*) > 1
"""


def artist_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids with several rows in the artists dimension: their names and number of places."""
    groups = star.artists(catalog_songs(spark, root)).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("name")).alias("names"),
        (F.countDistinct("location") + F.max(F.col("location").isNull().cast("int"))).alias("locations"),
    )
    return groups.where("variants > 1")


ARTIST_VARIANTS_SQL = f"""
SELECT artist_id, count(*) AS variants,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names,
       count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS locations
FROM ({sql.ARTISTS}) GROUP BY artist_id HAVING count(*) > 1
"""


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Log lines and song files that a load sets aside, per reason and date in the file's name."""
    lines = staging.classify_log_lines(
        read_table(spark, root, "log_lines"), staging.json_paths(read_table(spark, root, "log_paths"))
    ).where(F.col("outcome") == staging.QUARANTINED)
    dated = F.try_to_date(F.regexp_extract("file_path", r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1))
    songs = staging.quarantined_song_files(staging.parse_song_files(read_table(spark, root, "song_files")))
    both = lines.select(F.lit("log").alias("source"), dated.alias("file_date"), "reason").unionByName(
        songs.select(F.lit("song").alias("source"), F.lit(None).cast("date").alias("file_date"), "reason")
    )
    reason = (
        F.when(F.col("reason").rlike("^(bad|unreadable) value"), "bad_value")
        .when(F.startswith(F.col("reason"), F.lit("missing ")), "missing_value")
        .otherwise("bad_json")
    )
    return both.groupBy("source", "file_date", reason.alias("reason")).agg(F.count(F.lit(1)).alias("quarantined"))
