"""Loads from files, stops and odd values; all log lines and song files are made up for the tests."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from starmart.operators import activity, concurrency, graph, staging
from starmart.plans import etl, tables
from starmart.schemas import LOG_COLUMNS
from starmart.session import scratch_path
from starmart.sources.tables import catalog_songs, listen_events, read_table

KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
        "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
PATHS = [f"$.{k}" for k in KEYS]


def log_line(**values):
    row = dict.fromkeys(KEYS) | {"auth": "Guest", "itemInSession": 0, "level": "free", "method": "GET", "page": "Home",
                                 "sessionId": 1, "status": 200, "ts": 1764547200000, "userId": ""}
    return json.dumps(row | values)


def outcomes(spark, lines):
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no int, line string")
    found = staging.classify_log_lines(rows, PATHS).orderBy("line_no").collect()
    return [r["outcome"] for r in found]


def test_leading_white_space_and_fractions(spark):
    lines = ["\t " + log_line(), log_line(status=200.0), log_line(userId="7"), log_line(status=1.5), "\t[1]"]
    assert outcomes(spark, lines) == ["loaded", "quarantined", "loaded", "quarantined", "quarantined"]


def test_one_bad_song_file_never_ends_the_load(spark):
    song = {"num_songs": 1, "artist_id": "A", "artist_name": "N", "song_id": "S", "title": "T", "duration": 1, "year": 0}
    bodies = [
        json.dumps(song), json.dumps(song | {"title": "\ud800"}), json.dumps(song | {"duration": 10**400}),
        json.dumps(song)[:-9], json.dumps(song | {"title": None}), "[" * 100_000, json.dumps(song | {"duration": ""}),
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "file_path string, body string")
    found = {r["file_path"]: r["reason"] for r in staging.parse_song_files(rows).collect()}
    assert [path for path, reason in sorted(found.items()) if reason is None] == ["0", "6"]


def write_logs(tmp_path, names):
    for name in names:
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(log_line(song=name) + "\n")
    return str(tmp_path / "logs")


@pytest.mark.parametrize("stop_at", ["loaded_log_files", "staging_events", "quarantine_log_lines"])
def test_files_are_staged_once_after_a_stop(spark, tmp_path, monkeypatch, stop_at):
    root = write_logs(tmp_path, ["a.json", "b.json", "c.json"])
    wh = etl.open_warehouse(spark, scratch_path(spark, "stopped-load"))
    etl.ensure_tables(wh)
    append = type(wh).append

    def stopping(self, table, *args, **options):
        append(self, table, *args, **options)
        if table == stop_at:
            raise KeyboardInterrupt

    monkeypatch.setattr(type(wh), "append", stopping)
    with pytest.raises(KeyboardInterrupt):
        etl.load_new_files(wh, root, ["a.json", "b.json"], PATHS)
    monkeypatch.setattr(type(wh), "append", append)
    etl.load_new_files(wh, root, ["b.json", "c.json"], PATHS)
    assert sorted(r["song"] for r in wh.read("staging_events").collect()) == ["a.json", "b.json", "c.json"]


def test_labels_with_odd_characters_are_kept_apart(spark):
    wh = etl.open_warehouse(spark, scratch_path(spark, "labels"))
    etl.ensure_tables(wh)
    for label in ("a///b", "a/b", "a_b", "a__b"):
        row = spark.createDataFrame([(label,)], "file_path string")
        wh.append("loaded_log_files", row, label, guarded=False, skip_if_committed=True)
        assert wh.append("loaded_log_files", row, label, guarded=False, skip_if_committed=True) is None
    assert wh.read("loaded_log_files").count() == 4


def test_star_is_complete_whichever_comes_first(spark, tmp_path, monkeypatch):
    def put(name, text):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    song = {"num_songs": 1, "artist_id": "A", "artist_name": "N", "song_id": "S", "title": "T", "duration": 1, "year": 0}
    play = log_line(page="NextSong", song="T", artist="N", userId="7") + "\n"
    for name in ("logs/a.json", "logs/b.json"):
        put(name, play + play + log_line() + "\n")
    for name, song_id in (("songs/a.json", "S"), ("songs/b.json", "R"), ("songs/c.json", "S")):
        put(name, json.dumps(song | {"song_id": song_id}))
    wh = etl.open_warehouse(spark, scratch_path(spark, "growing-star"))
    etl.ensure_tables(wh)
    logs, songs = str(tmp_path / "logs"), str(tmp_path / "songs")
    etl.load_new_files(wh, logs, ["a.json"], PATHS)
    etl.update_star(wh)
    assert wh.row_count("songplays") == 0 and wh.row_count("users") == 1
    etl.load_new_songs(wh, songs, ["a.json", "b.json"])
    etl.update_star(wh)
    before = {tuple(r) for r in wh.read("songplays").collect()}
    assert len(before) == 4
    etl.load_new_songs(wh, songs, ["b.json", "c.json"])
    etl.load_new_files(wh, logs, ["a.json", "b.json"], PATHS)
    append = type(wh).append

    def stopping(self, table, *args, **options):
        append(self, table, *args, **options)
        if table == "songplays":
            raise KeyboardInterrupt

    monkeypatch.setattr(type(wh), "append", stopping)
    with pytest.raises(KeyboardInterrupt):
        etl.update_star(wh)
    monkeypatch.setattr(type(wh), "append", append)
    etl.update_star(wh)
    rows = {tuple(r) for r in wh.read("songplays").collect()}
    assert len(rows) == wh.row_count("songplays") == 4 * 3 and before < rows
    assert [wh.row_count(t) for t in ("users", "songs", "artists", "time")] == [1, 2, 1, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_leaves_no_copy_and_nothing_to_erase(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(tables.erase_cancelled_listeners(spark, root), root, tables.ERASE_CANCELLED_LISTENERS_SQL)


def test_erased_rows_are_gone_from_storage(spark):
    wh = etl.open_warehouse(spark, scratch_path(spark, "erasure"))
    etl.ensure_tables(wh)
    rows = spark.createDataFrame([(1, "free"), (2, "paid"), (None, "free")], "user_id int, level string")
    names = [F.lit(None).cast("string").alias(c) for c in ("first_name", "last_name", "gender")]
    wh.append("users", rows.select("*", *names), guarded=False)
    other = etl.open_warehouse(spark, wh.root)
    gone = spark.createDataFrame([(1,), (1,), (None,)], "user_id int")
    for removed in (1, 0):
        counts = {r["table_name"]: (r["rows_removed"], r["rows_kept"]) for r in etl.erase_listeners(wh, gone).collect()}
        assert counts["users"] == (removed, 2)
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/users")
    assert {r["user_id"] for r in stored.collect()} == {2, None}
    with pytest.raises(RuntimeError, match="older copies"):
        etl.erase_listeners(other, spark.createDataFrame([(2,)], "user_id int"))


def test_surrogate_keys_cover_every_row(spark, odd):
    rows = tables.surrogate_keys(spark, odd)
    ids = [r["songplay_id"] for r in rows.orderBy("songplay_id").collect()]
    assert ids == list(range(len(ids))) and ids
    december = F.date_format("start_time", "yyyy-MM") == "2025-12"
    assert rows.where((F.col("batch") == 1) != F.coalesce(december, F.lit(False))).count() == 0


def test_similar_pairs_equal_all_pairs(spark):
    sets = {i: {(i // 3 * 7 + k * (1 + i % 3)) % 60 for k in range(20 + i % 5)} for i in range(60)}
    rows = [(i, m) for i, s in sets.items() for m in s]
    found = graph.similar_pairs(spark.createDataFrame(rows, "item long, member long"), "item", "member", 5, 0.5)
    want = {(a, b) for a in sets for b in sets if a < b and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}
    assert {(r["ia"], r["ib"]) for r in found.collect()} == want


def test_unlike_sets_are_dropped_where_they_meet(spark):
    """Thirty sets share their rarest member only; none of their pairs may reach the exact comparison."""
    rows = [(i, m) for i in range(30) for m in [0, *range(1000 * i + 1, 1000 * i + 30)]]
    sketches = spark.createDataFrame(rows, "i long, m long").groupBy("i").agg(*graph._parities("m"))
    a, b = sketches.alias("a"), sketches.alias("b")
    bits = sum((F.bit_count(F.col(f"a.w{w}").bitwiseXOR(F.col(f"b.w{w}"))) for w in range(graph.WORDS)), F.lit(0))
    least, most = a.join(b, F.col("a.i") < F.col("b.i")).agg(F.min(bits), F.max(bits)).first()
    assert 60 / 3 < least and most <= 58


@pytest.mark.parametrize("hubs", [1, 3])
def test_overlap_components_equal_all_pairs(spark, hubs):
    sets = {i: {0, 1, 2} | {10 * (i // 4) + k for k in range(i % 7)} for i in range(1, 60)}
    rows = [(i, m) for i, s in sets.items() for m in s] + [(99, None)]
    found = graph.overlap_components(spark.createDataFrame(rows, "item long, member long"), "item", "member", 5, hubs)
    want = {i: i for i in [*sets, 99]}
    for _ in sets:
        for a in sets:
            want[a] = min(want[b] for b in sets if a == b or len(sets[a] & sets[b]) >= 5)
    assert {r["item"]: r["component"] for r in found.collect()} == want


def test_peak_counts_spans_that_began_a_day_earlier(spark):
    day = 86_400_000.0
    spans = [(day - 10, day + 50), (day - 5, day + 20), (day + 20, day + 30), (3 * day + 7, 3 * day + 7.5)]
    found = concurrency.peak_per_day(spark.createDataFrame(spans, "start double, end double")).orderBy("day").collect()
    assert [(str(r["day"]), r["peak"], str(r["peak_at"])) for r in found] == [
        ("1970-01-01", 2, "1970-01-01 23:59:59.995000"),
        ("1970-01-02", 2, "1970-01-02 00:00:00"),
        ("1970-01-04", 1, "1970-01-04 00:00:00.007000"),
    ]


def test_unconverged_ranks_are_an_error(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0)], "src long, dst long, weight double")
    with pytest.raises(ValueError, match="still change"):
        graph.pagerank(nodes, edges, max_iter=2)


def test_ranks_of_a_long_ring_settle(spark):
    """Plans must not grow with the number of iterations: this graph takes over a dozen."""
    nodes = spark.createDataFrame([(i,) for i in range(12)], "id long")
    edges = spark.createDataFrame([(i, (i * k + 1) % 12, 1.0) for i in range(12) for k in (1, 2)], "src long, dst long, weight double")
    ranks = graph.pagerank(nodes, edges, tol=1e-3)
    assert ranks.count() == 12 and abs(ranks.agg(F.sum("rank")).first()[0] - 1) < 1e-9


def test_hot_listeners_are_dealt_over_tasks(spark, sf01):
    plan = activity.churned_users(listen_events(spark, sf01))._jdf.queryExecution().optimizedPlan().toString()
    assert "_part" in plan


def test_quarantine_counts_agree_with_the_load(spark, sf01):
    from starmart.plans import findings

    found = findings.quarantine_summary(spark, sf01).groupBy("source").agg(F.sum("quarantined").alias("n")).collect()
    lines = staging.classify_log_lines(read_table(spark, sf01, "log_lines"), PATHS).where("outcome = 'quarantined'").count()
    assert {r["source"]: r["n"] for r in found}["log"] == lines
