"""Jobs that write tables: the guarded star build, surrogate keys across appends, a layout
bucketed by user id, and merges into the songs, time, current-listener and level-history
tables.  Each job writes into a fresh folder under the shared checkpoint directory and returns
the rows it reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators import changes, keyed_star, reports, sessions, staging, star
from starmart.plans import etl, sql
from starmart.schemas import SONGPLAYS, TableSpec
from starmart.session import scratch_path, written_meanwhile
from starmart.sources.tables import catalog_songs, listen_events, read_table


def _warehouse(spark: SparkSession, label: str, extra: dict | None = None):
    from starmart.plans.warehouse import Warehouse

    wh = Warehouse(spark, scratch_path(spark, label), {**etl.ETL_SPECS, **(extra or {})})
    etl.ensure_tables(wh)
    return wh


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Append the five star tables built from the staged log and catalog; rows per table."""
    wh = _warehouse(spark, "star")
    counts = etl.build_star_schema(wh, listen_events(spark, root), catalog_songs(spark, root))
    return etl.appended_counts(spark, counts)


def build_keyed_star(spark: SparkSession, root: str) -> DataFrame:
    """Write the star schema whose declared keys hold, dimensions first, and return its songplays."""
    wh = _warehouse(spark, "keyed-star")
    with written_meanwhile(keyed_star.single_plays(listen_events(spark, root)), "single-plays") as plays:
        for table, rows in keyed_star.keyed_star(plays, catalog_songs(spark, root)).items():
            wh.append(table, rows, id_column="songplay_id" if table == "songplays" else None, guarded=False)
    return wh.read("songplays")


def erase_cancelled_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Write the three tables that hold listener data, then erase everyone who cancelled from them."""
    wh = _warehouse(spark, "erasure")
    events = listen_events(spark, root)
    built = etl.star_builders(events, catalog_songs(spark, root))
    wh.append("staging_events", events, guarded=False)
    wh.append("users", built["users"], guarded=False)
    wh.append("songplays", built["songplays"], id_column="songplay_id", guarded=False)
    counts = etl.erase_listeners(wh, events.where(F.col("page") == "Cancellation Confirmation"))
    return counts.where(F.col("table_name").isin(etl.LISTENER_TABLES))


ERASE_CANCELLED_LISTENERS_SQL = f"""
WITH gone AS (SELECT DISTINCT user_id FROM listen_events WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL),
     held AS (SELECT 'staging_events' AS table_name, user_id FROM listen_events
              UNION ALL SELECT 'users', user_id FROM ({sql.USERS}) UNION ALL SELECT 'songplays', user_id FROM ({sql.FACT}))
SELECT table_name, count(gone.user_id) AS rows_removed, count(*) - count(gone.user_id) AS rows_kept
FROM held LEFT JOIN gone USING (user_id) GROUP BY table_name
"""


def surrogate_keys(spark: SparkSession, root: str, month: str = "2025-12") -> DataFrame:
    """The fact appended in two batches (plays of ``month``, then all others, those without a
    time included); every row with its batch number and its generated songplay_id."""
    wh = _warehouse(spark, "keys")
    fact = star.songplays_rows(listen_events(spark, root), catalog_songs(spark, root))
    in_month = F.coalesce(F.startswith(F.col("start_time").cast("string"), F.lit(f"{month}-")), F.lit(False))
    for label, rows in (("batch-1", fact.where(in_month)), ("batch-2", fact.where(~in_month))):
        wh.append("songplays", rows, label, id_column="songplay_id", guarded=False)
    parts = [
        wh.spark.read.schema(SONGPLAYS.schema).parquet(f"{wh.root}/songplays/{c.batch}").withColumn(
            "batch", F.lit(i + 1)
        )
        for i, c in enumerate(wh.batches("songplays"))
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("songplay_id", "batch", *star.FACT_COLUMNS)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str, spread: list[str]) -> DataFrame:
    """Write ``df`` as files hash-bucketed and sorted by ``key``, and return them as a table.

    Two tables bucketed by the same key into the same number of buckets join, and aggregate on
    that key, without moving rows.  Rows are dealt by the key first, so a bucket is one file, but a key
    with more than a task's even share of the rows is split by the columns ``spread`` over as many
    tasks, and files, as it fills.
    The name ``table`` is free again when the function returns; the files stay at ``path``."""
    spark = df.sparkSession
    sizes = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    with written_meanwhile(sizes, "key-sizes") as sizes:
        share = max(1, -(-(sizes.agg(F.sum("_n")).first()[0] or 0) // buckets))
        hot = sizes.where(F.col("_n") > share).select("_key", F.ceil(F.col("_n") / share).alias("_tasks"))
        # fewer keys than buckets can exceed an even share, so the broadcast is bounded by their number
        rows = df.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_key")), "left")
        step = F.pmod(F.xxhash64(*spread), F.coalesce("_tasks", F.lit(1)))
        rows = rows.withColumn("_task", F.pmod(F.hash(key) + step, F.lit(buckets)).cast("int"))
        rows = rows.repartitionById(buckets, "_task").drop("_key", "_tasks", "_task")
        rows.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("errorifexists").saveAsTable(table)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return written


def cluster_fact_by_user(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Lay songplays and users out by user_id, then count each users row's plays from their join."""
    events = listen_events(spark, root)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = scratch_path(spark, "bucketed")
    tag = uuid.uuid4().hex[:12]
    fact = write_bucketed(star.songplays(events, catalog_songs(spark, root)), f"songplays_{tag}", "user_id", n,
                          f"{base}/songplays", spread=["session_id", "start_time"])
    users = write_bucketed(star.users(events), f"users_{tag}", "user_id", n, f"{base}/users", spread=["last_name", "level"])
    return reports.users_play_counts(fact, users)


CLUSTER_FACT_BY_USER_SQL = f"""
WITH fact AS ({sql.FACT}), users AS ({sql.USERS})
SELECT u.user_id, u.first_name, u.last_name, u.gender, u.level, count(*) AS total_count
FROM fact f JOIN users u ON f.user_id = u.user_id
GROUP BY u.user_id, u.first_name, u.last_name, u.gender, u.level
"""


def merge_new_songs(wh, source: DataFrame, label: str) -> None:
    """Insert source song rows whose song_id the songs table lacks; existing rows never change."""
    rows = source.where(F.col("duration").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration"
    ).distinct()
    present = wh.read("songs").select("song_id").distinct()
    wh.append("songs", rows.join(present, "song_id", "left_anti"), label)


def merge_time_rows(wh, events: DataFrame, label: str) -> None:
    """Insert the play instants of ``events`` that the time table does not hold yet."""
    rows = star.time_dim(events)
    present = wh.read("time").select("start_time")
    wh.append("time", rows.join(present, "start_time", "left_anti"), label)


def _split_by_event_id(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = events.agg(F.percentile_approx("event_id", 0.5, 10000).alias("m")).first()["m"]
    return events.where(F.col("event_id") <= cut), events.where(F.col("event_id") > cut)


def merge_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The time table after merging the log in two batches split at the median event_id."""
    wh = _warehouse(spark, "time-merge")
    for i, batch in enumerate(_split_by_event_id(listen_events(spark, root))):
        merge_time_rows(wh, batch, f"time-batch-{i + 1}")
    return wh.read("time")


LISTENERS = TableSpec(
    "listeners",
    T.StructType([
        T.StructField("user_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()), T.StructField("last_ts", T.DoubleType()),
        T.StructField("last_event_id", T.LongType()),
    ]),
)
LEVEL_HISTORY = TableSpec(
    "level_history",
    T.StructType([
        T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("_ts", T.DoubleType()), T.StructField("_event_id", T.LongType()),  # the run's first row
    ]),
)


def latest_listener_rows(events: DataFrame) -> DataFrame:
    """Each listener's latest request by (ts, event_id), in listener-table form."""
    known = events.where(F.col("user_id").isNotNull())
    latest = known.groupBy("user_id").agg(
        F.max_by(F.struct("first_name", "last_name", "gender", "level", "ts", "event_id"),
                 F.struct("ts", "event_id")).alias("r")
    )
    return latest.select("user_id", "r.first_name", "r.last_name", "r.gender", "r.level",
                         F.col("r.ts").alias("last_ts"), F.col("r.event_id").alias("last_event_id"))


def latest_versions(listeners: DataFrame) -> DataFrame:
    """One row per listener: the one with the latest (ts, event_id), whenever it was stored."""
    merged = listeners.groupBy("user_id").agg(
        F.max_by(F.struct(*[c for c in LISTENERS.columns if c != "user_id"]),
                 F.struct("last_ts", "last_event_id")).alias("r")
    )
    return merged.select("user_id", "r.*")


def listener_view(listeners: DataFrame) -> DataFrame:
    return listeners.select("user_id", "first_name", "last_name", "gender", "level",
                            epoch_ms_to_timestamp("last_ts").alias("last_seen"))


def users_current_level(spark: SparkSession, root: str) -> DataFrame:
    """The listener table after upserting the log in two batches."""
    wh = _warehouse(spark, "listeners", {"listeners": LISTENERS})
    wh.create("listeners")
    for i, batch in enumerate(_split_by_event_id(listen_events(spark, root))):
        merged = latest_versions(wh.read("listeners").unionByName(latest_listener_rows(batch)))
        wh.replace("listeners", merged, f"upsert-{i + 1}", guarded=False)
    return listener_view(wh.read("listeners"))


def merge_level_history(history: DataFrame, staged: DataFrame, batch: DataFrame) -> DataFrame:
    """History after a batch, whose rows are staged already.

    Runs that began before a listener's earliest row in the batch stay, and stand for all rows up to
    there: only staged rows from then on are read again, since a late row can split any later run.
    Listeners without rows in the batch keep their history."""
    known = batch.where(F.col("user_id").isNotNull() & F.col("level").isNotNull())
    place = F.struct("ts", "event_id")
    first = known.groupBy("user_id").agg(F.min(place).alias("first"))
    since = known.agg(F.min("ts")).first()[0]
    if since is None:
        return history
    columns = ["user_id", "level", "ts", "event_id"]
    runs = history.select("user_id", "level", F.col("_ts").alias("ts"), F.col("_event_id").alias("event_id"))
    before = runs.join(first, "user_id").where(place < F.col("first")).select(*columns)
    after = staged.where(F.col("ts") >= since).select(*columns).join(first, "user_id").where(place >= F.col("first"))
    redone = sessions.users_level_history(before.union(after.select(*columns)))
    return history.join(first, "user_id", "left_anti").unionByName(redone.drop("_prev_level"))


def users_level_history(spark: SparkSession, root: str) -> DataFrame:
    """The level history table after staging and merging the log in two batches."""
    wh = _warehouse(spark, "level-history", {"level_history": LEVEL_HISTORY})
    wh.create("level_history")
    for i, batch in enumerate(_split_by_event_id(listen_events(spark, root))):
        wh.append("staging_events", batch, f"events-{i + 1}", guarded=False)
        merged = merge_level_history(wh.read("level_history"), wh.read("staging_events"), batch)
        wh.replace("level_history", merged, f"history-{i + 1}", guarded=False)
    return wh.read("level_history").drop("_ts", "_event_id")


DIMENSION_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def dimension_changes(before: dict[str, DataFrame], after: dict[str, DataFrame], path: str) -> DataFrame:
    """Keys that a new load of the dimensions adds, changes or removes.

    The rows to delete and to insert are written to ``path``, one folder per table, so that copies elsewhere
    can follow.  Keys come back as text."""
    for table, key in DIMENSION_KEYS.items():
        with written_meanwhile(changes.compared_rows(before[table], after[table], key), f"compared-{table}") as compared:
            changes.row_changes(compared).write.partitionBy("action").parquet(f"{path}/{table}")
            text = F.date_format(key, "yyyy-MM-dd HH:mm:ss.SSS") if table == "time" else F.col(key).cast("string")
            found = changes.key_changes(compared, key).select(F.lit(table).alias("table_name"), text.alias("key_value"), "change", "rows_before", "rows_after")
            found.write.parquet(f"{path}/_keys/{table}")
    schema = "table_name string, key_value string, change string, rows_before long, rows_after long"
    return before["users"].sparkSession.read.schema(schema).parquet(*(f"{path}/_keys/{table}" for table in DIMENSION_KEYS))


def star_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What the raw log and song files would change in the dimensions of the staged log and catalog."""
    paths = staging.json_paths(read_table(spark, root, "log_paths"))
    lines = staging.classify_log_lines(read_table(spark, root, "log_lines"), paths)
    files = staging.parse_song_files(read_table(spark, root, "song_files"))
    before = etl.star_builders(listen_events(spark, root), catalog_songs(spark, root))
    with written_meanwhile(staging.loaded_log_rows(lines), "new-events") as events:
        with written_meanwhile(staging.staged_songs(files), "new-songs") as songs:
            return dimension_changes(before, etl.star_builders(events, songs), scratch_path(spark, "changes"))
