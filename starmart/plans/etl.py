"""ETL jobs: stage raw files, build and append the star schema, reset, rerun, resume and load
incrementally.  Each job works on a ``Warehouse`` (a folder of committed tables).

* ``reset_warehouse``   drop all seven tables (the fact first) and create them again
* ``stage_event_log``   raw log files -> staging_events, bad lines -> quarantine_log_lines
* ``stage_song_catalog`` raw song files -> staging_songs, bad files -> quarantine_song_files
* ``build_star_schema`` staged rows -> songplays, users, songs, artists, time (guarded appends)
* ``run_full_etl``      stage both inputs, then build; nothing is reset, every run appends
* ``load_new_files``    stage log files batch by batch, each file exactly once
* ``load_new_songs``    the same for song files
* ``update_star``       bring the star tables up to date with all staged batches

Jobs that take a ``run`` label skip any step already committed under that label, so a run
stopped at any point can be started again with the same label and finishes with the tables an
uninterrupted run leaves; a new label appends again, as a plain rerun does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import staging, star
from starmart.schemas import STAR_TABLES, TableSpec
from starmart.session import many_files_per_task, written_meanwhile
from starmart.sources.raw_files import in_reading_order, number_lines, read_whole_files, scan_lines

QUARANTINE_LINES = TableSpec(
    "quarantine_log_lines",
    T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
                  T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]),
)
QUARANTINE_SONGS = TableSpec(
    "quarantine_song_files",
    T.StructType([T.StructField("file_path", T.StringType()), T.StructField("reason", T.StringType())]),
)
LOADED_LOG_FILES = TableSpec(
    "loaded_log_files", T.StructType([T.StructField("file_path", T.StringType())])
)
LOADED_SONG_FILES = TableSpec("loaded_song_files", LOADED_LOG_FILES.schema)
ETL_SPECS = {s.name: s for s in (QUARANTINE_LINES, QUARANTINE_SONGS, LOADED_LOG_FILES, LOADED_SONG_FILES)}

STAGING_TABLES = ["staging_events", "staging_songs"]
STAR_ORDER = ["songplays", "users", "songs", "artists", "time"]
ALL_TABLES = STAGING_TABLES + STAR_ORDER
LISTENER_TABLES = ["staging_events", "users", "songplays"]

# Drop order puts the fact before its dimensions; create order puts it after them.
DROP_ORDER = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
CREATE_ORDER = ["staging_events", "staging_songs", "users", "songs", "artists", "time", "songplays"]


def open_warehouse(spark: SparkSession, root: str):
    from starmart.plans.warehouse import Warehouse

    return Warehouse(spark, root, ETL_SPECS)


def reset_warehouse(wh) -> None:
    """Drop every table if present, then create all seven, staging strictly."""
    for t in DROP_ORDER + list(ETL_SPECS):
        wh.drop(t)
    for t in CREATE_ORDER:
        wh.create(t, if_not_exists=t not in STAGING_TABLES)
    for t in ETL_SPECS:
        wh.create(t)


def ensure_tables(wh) -> None:
    for t in CREATE_ORDER + list(ETL_SPECS):
        wh.create(t)


def _step(run: str, name: str) -> str:
    return f"{run}-{name}" if run else name


def stage_log_lines(wh, tagged: DataFrame, log_root: str, paths: list[str], run: str = "") -> None:
    """Classify lines, append loadable ones to staging_events and bad ones to quarantine.

    Lines are parsed once.  Only quarantined ones keep their text and need their numbers, so no other
    line is joined or shuffled."""
    skip, bad = bool(run), F.col("outcome") == staging.QUARANTINED
    classified = staging.classify_log_lines(in_reading_order(tagged), paths).withColumn("line", F.when(bad, F.col("line")))
    with written_meanwhile(classified, "parsed-lines") as classified:
        wh.append("staging_events", staging.loaded_log_rows(classified), _step(run, "staging_events"),
                  id_column="event_id", guarded=False, skip_if_committed=skip, stable=True)
        wh.append("quarantine_log_lines", number_lines(classified, log_root, classified.where(bad)),
                  _step(run, "quarantine_log_lines"), guarded=False, skip_if_committed=skip)


def stage_event_log(wh, log_root: str, paths: DataFrame, run: str = "") -> None:
    """Stage every log file below ``log_root``, at any folder depth."""
    if skip_all(wh, run, ["staging_events", "quarantine_log_lines"]):
        return
    stage_log_lines(wh, scan_lines(wh.spark, log_root), log_root, staging.json_paths(paths), run)


def stage_song_catalog(wh, song_root: str, run: str = "", files: list[str] | None = None) -> None:
    """Stage every song file below ``song_root``, at any folder depth, or only ``files`` there."""
    if skip_all(wh, run, ["staging_songs", "quarantine_song_files"]):
        return
    skip = bool(run)
    with many_files_per_task(wh.spark), written_meanwhile(
        staging.parse_song_files(read_whole_files(wh.spark, song_root, files=files)), "parsed-songs"
    ) as parsed:
        wh.append("staging_songs", staging.staged_songs(parsed), _step(run, "staging_songs"),
                  guarded=False, skip_if_committed=skip)
        wh.append("quarantine_song_files", staging.quarantined_song_files(parsed),
                  _step(run, "quarantine_song_files"), guarded=False, skip_if_committed=skip)


def skip_all(wh, run: str, tables: list[str]) -> bool:
    return bool(run) and all(wh.is_committed(t, _step(run, t)) for t in tables)


def star_builders(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    return {
        "songplays": star.songplays_rows(events, catalog),
        "users": star.users(events),
        "songs": star.songs(catalog),
        "artists": star.artists(catalog),
        "time": star.time_dim(events),
    }


def build_star_schema(wh, events: DataFrame, catalog: DataFrame, run: str = "") -> list[tuple[str, int]]:
    """Append the fact and the four dimensions, in that order, each behind its write guard.

    A guard violation fails the job; tables appended before it keep their rows."""
    out = []
    for table, rows in star_builders(events, catalog).items():
        c = wh.append(table, rows, _step(run, table), id_column="songplay_id" if table == "songplays" else None,
                      skip_if_committed=bool(run))
        if c is None:
            c = wh.committed_batch(table, _step(run, table))
        out.append((table, c.rows))
    return out


def run_full_etl(wh, log_root: str, paths: DataFrame, song_root: str, run: str = "") -> None:
    """Stage both inputs and build the star; the seven tables are then views of their names."""
    ensure_tables(wh)
    stage_event_log(wh, log_root, paths, run)
    stage_song_catalog(wh, song_root, run)
    build_star_schema(wh, wh.read("staging_events"), wh.read("staging_songs"), run)
    for table in ALL_TABLES:
        wh.read(table).createOrReplaceTempView(table)


def table_counts(wh, tables: Iterable[str] = ALL_TABLES) -> DataFrame:
    rows = [(t, wh.row_count(t)) for t in tables]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def appended_counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows_appended bigint")


# --- incremental loading -----------------------------------------------------------------

def _batch_label(paths: list[str]) -> str:
    digest = hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()[:16]
    return f"files-{digest}"


def load_new_files(wh, log_root: str, offered: list[str], paths: list[str]) -> int:
    """Stage the offered log files (paths relative to ``log_root``) not loaded before.

    The list of new files is committed before any of their lines.  A call that stops halfway is
    finished by the next one, whatever files that one is offered, so every file is staged exactly
    once.  Returns the number of newly listed files."""
    def stage(label: str, files: list[str]) -> None:
        stage_log_lines(wh, scan_lines(wh.spark, log_root, files=files), log_root, paths, run=label)

    return _load_once(wh, "loaded_log_files", "quarantine_log_lines", offered, stage)


def load_new_songs(wh, song_root: str, offered: list[str]) -> int:
    """Stage the offered song files not loaded before, exactly once, as ``load_new_files`` does."""
    def stage(label: str, files: list[str]) -> None:
        stage_song_catalog(wh, song_root, label, files)

    return _load_once(wh, "loaded_song_files", "quarantine_song_files", offered, stage)


def _load_once(wh, listed: str, last: str, offered: list[str], stage: Callable[[str, list[str]], None]) -> int:
    """``stage`` the offered files that table ``listed`` lacks; ``last`` is the table it commits last."""
    def finish() -> None:
        finished = {c.label for c in wh.batches(last)}
        for c in wh.batches(listed):
            if _step(c.label, last) not in finished:
                stage(c.label, [r["file_path"] for r in wh.read_batches(listed, [c]).collect()])

    finish()
    files = wh.spark.createDataFrame([(p,) for p in offered], "file_path string").distinct()
    new = [r["file_path"] for r in files.join(wh.read(listed), "file_path", "left_anti").collect()]
    if new:
        wh.append(listed, wh.spark.createDataFrame([(p,) for p in new], "file_path string"), _batch_label(new), guarded=False)
        finish()
    return len(new)


def update_star(wh) -> None:
    """Add to the star tables what staged batches not yet in them bring.

    Batches are taken in the order they were staged.  A batch of log lines is joined to the songs
    staged before it and a batch of songs to the log lines staged before it, so each pair of a play
    and a song enters the fact once, whichever came first.  Rows already present stay as they are, and
    a stopped update goes on where it ended."""
    logs, songs = wh.batches("staging_events"), wh.batches("staging_songs")
    finished = {c.label for c in wh.batches("songplays")}
    for c in sorted(logs + songs, key=lambda c: c.seq):
        label = f"staged-{c.seq}"
        if label in finished:
            continue
        in_log = c.table == "staging_events"
        events = wh.read_batches("staging_events", [c] if in_log else [x for x in logs if x.seq < c.seq])
        catalog = wh.read_batches("staging_songs", [x for x in songs if x.seq < c.seq] if in_log else [c])
        built = star_builders(events, catalog)
        for table in ("users", "time") if in_log else ("songs", "artists"):
            columns = wh.specs[table].columns
            new = built[table].select(*columns).subtract(wh.read(table).select(*columns))
            wh.append(table, new, label, guarded=False, skip_if_committed=True)
        wh.append("songplays", built["songplays"], label, id_column="songplay_id", guarded=False, skip_if_committed=True)


# --- erasure -----------------------------------------------------------------------------

def _quarantined_lines_of(gone: DataFrame, names: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Join that finds raw lines of the listeners: by the user id in the line, or by name if it has none."""
    def field(name: str, value: str) -> Column:
        return F.regexp_extract("line", rf'"{name}"\s*:\s*"?({value})', 1)

    ids = gone.select(F.col("user_id").cast("string").alias("_who"))
    ids = ids.unionByName(names.select(F.concat_ws("\n", "first_name", "last_name").alias("_who"))).distinct()

    def matching(rows: DataFrame, how: str) -> DataFrame:
        named = F.concat_ws("\n", field("firstName", '[^"]+'), field("lastName", '[^"]+'))
        known = field("userId", "[0-9]+")
        rows = rows.withColumn("_who", F.when(known != "", F.regexp_replace(known, "^0+(?=.)", "")).otherwise(named))
        return rows.join(ids, "_who", how).drop("_who")

    return matching


def erase_listeners(wh, listeners: DataFrame) -> DataFrame:
    """Remove every row of the listeners (column ``user_id``) from the tables that hold such rows.

    Returns ``table_name``, ``rows_removed`` and ``rows_kept`` for the tables of ``LISTENER_TABLES`` and the
    quarantined log lines; of these, a line without a user id goes if it names one of the listeners.
    Only batches with such rows are written again, under their old labels, so later loads and updates go on
    as before.  Older copies are deleted too; if a table has copies that another run wrote, an error names
    them after all tables are done, since only their owner may delete them."""
    gone = listeners.select("user_id").dropna().distinct()
    counts, left = [], []
    with written_meanwhile(gone, "erased-ids") as gone:
        names = wh.read("staging_events").join(gone, "user_id", "left_semi").select("first_name", "last_name").dropna().distinct()
        with written_meanwhile(names, "erased-names") as names:
            by_id = lambda rows, how: rows.join(gone, "user_id", how)
            matching = dict.fromkeys(LISTENER_TABLES, by_id) | {QUARANTINE_LINES.name: _quarantined_lines_of(gone, names)}
            for table, condition in matching.items():
                removed = wh.remove_rows(table, condition)
                left += wh.delete_old_copies(table)
                counts.append((table, removed, wh.row_count(table)))
    if left:
        raise RuntimeError(f"rows are erased from the tables, but these older copies must still be deleted: {left}")
    return wh.spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")
