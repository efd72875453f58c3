"""The whole load from raw files, against tables worked out in plain Python from the same records.

All log lines and song files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from starmart.operators import star
from starmart.plans import etl, tables
from starmart.schemas import LOG_COLUMNS
from starmart.session import scratch_path
from test_loads import KEYS, PATHS, log_line

DAY = 1764547200000


def events():
    """Plays with and without a catalog row, other pages, a re-sent play, a guest and a level change."""
    rows = []
    for i in range(60):
        user = {"userId": str(i % 5), "firstName": f"F{i % 5}", "lastName": "Ö", "gender": "F"} if i % 6 else {}
        song = {"page": "NextSong", "song": f"T{i % 7}", "artist": "N" if i % 2 else "n", "length": 1.5 + i,
                "userAgent": "Agent", "location": "Åre, ST"} if i % 4 and i % 6 else {}
        rows.append({"ts": DAY + i * 7_200_000 + i, "level": "paid" if i > 30 else "free", "sessionId": i // 10} | user | song)
    return rows + rows[:3] + [rows[9]]


def song(i):
    return {"num_songs": 1, "artist_id": f"A{i % 3}", "artist_latitude": None, "artist_longitude": None, "artist_location": "x" * (i % 2),
            "artist_name": "N", "song_id": f"S{i}", "title": f"T{i}", "duration": 1.5 + i, "year": 2000 + i}


@pytest.fixture
def raw(tmp_path):
    """(log folder, song folder): lines dealt over nested files among blank and broken ones."""
    lines = [log_line(**row) for row in events()]
    for i in range(3):
        folder = tmp_path / "logs" / "2025" / f"{12 - i}"
        folder.mkdir(parents=True)
        (folder / f"2025-{12 - i}-01-events.json").write_text("\n".join([*lines[i::3], "", lines[0][:-9], '{"userId": "x"}']) + "\n")
    for i, body in enumerate([*map(song, [0, 1, 2, 3, 3]), {"title": "only"}]):
        folder = tmp_path / "songs" / "ABC"[i % 3]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.json").write_text(json.dumps(body, indent=i % 2))
    return str(tmp_path / "logs"), str(tmp_path / "songs")


def expected():
    """The rows of all seven tables, without generated ids."""
    default = {"artist": None, "gender": None, "song": None, "firstName": None, "lastName": None, "length": None, "location": None,
               "registration": None, "userAgent": None, "userId": "", "page": "Home", "auth": "Guest", "itemInSession": 0, "method": "GET", "status": 200}
    log = [default | row for row in events()]
    for row in log:
        row |= {"userId": int(row["userId"]) if row["userId"] else None, "ts": float(row["ts"])}
    catalog = [song(i) for i in (0, 1, 2, 3, 3)]
    plays = [row for row in log if row["page"] == "NextSong"]

    def moment(row):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=row["ts"])

    fact = [(moment(p), p["userId"], p["level"], c["song_id"], c["artist_id"], p["sessionId"], p["location"], p["userAgent"])
            for p in plays for c in catalog if (p["song"], p["artist"]) == (c["title"], c["artist_name"])]
    return {
        "staging_events": Counter(tuple(row[k] for k in KEYS) for row in log),
        "staging_songs": Counter(tuple(c.values()) for c in catalog),
        "songplays": Counter(fact),
        "users": Counter({(p["userId"], p["firstName"], p["lastName"], p["gender"], p["level"]) for p in plays}),
        "songs": Counter({(c["song_id"], c["title"], c["artist_id"], c["year"], c["duration"]) for c in catalog}),
        "artists": Counter({(c["artist_id"], "N", c["artist_location"], None, None) for c in catalog}),
        "time": Counter({(t, t.hour, t.day, t.isocalendar().week, t.month, t.year, t.isoweekday() % 7) for t in map(moment, plays)}),
    }


COLUMNS = {
    "staging_events": LOG_COLUMNS,
    "staging_songs": list(song(0)),
    "songplays": star.FACT_COLUMNS,
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year", "duration"],
    "artists": ["artist_id", "name", "location", "latitude", "longitude"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}


def contents(wh):
    return {name: Counter(tuple(r) for r in wh.read(name).select(*columns).collect()) for name, columns in COLUMNS.items()}


def path_table(spark):
    return spark.createDataFrame(list(enumerate(PATHS, 1)), "ordinal int, json_path string")


@pytest.fixture
def wh(spark):
    return etl.open_warehouse(spark, scratch_path(spark, "full-load"))


def test_full_load_fills_all_seven_tables(spark, wh, raw):
    etl.run_full_etl(wh, raw[0], path_table(spark), raw[1])
    want = expected()
    assert contents(wh) == want
    assert {r["table_name"]: r["row_count"] for r in etl.table_counts(wh).collect()} == {t: sum(rows.values()) for t, rows in want.items()}
    for table in want:
        assert spark.table(table).count() == wh.row_count(table)
    ids = sorted(r["songplay_id"] for r in wh.read("songplays").collect())
    assert ids == list(range(len(ids))) and ids
    bad = wh.read("quarantine_log_lines").collect()
    assert len(bad) == 6 and all(r["line"] for r in bad)
    assert wh.row_count("quarantine_song_files") == 1


def test_reruns_append_and_a_reset_empties_every_table(spark, wh, raw):
    paths = path_table(spark)
    etl.run_full_etl(wh, raw[0], paths, raw[1])
    once = {t: wh.row_count(t) for t in etl.ALL_TABLES}
    etl.run_full_etl(wh, raw[0], paths, raw[1])
    again = {t: wh.row_count(t) for t in etl.ALL_TABLES}
    assert again["staging_events"] == 2 * once["staging_events"] and again["users"] == 2 * once["users"]
    assert again["songplays"] == 5 * once["songplays"]  # twice the plays meet twice the songs, after the first run's own rows
    etl.reset_warehouse(wh)
    for table in [*etl.ALL_TABLES, *etl.ETL_SPECS]:
        assert wh.exists(table) and wh.row_count(table) == 0 == wh.read(table).count()
    etl.run_full_etl(wh, raw[0], paths, raw[1])
    assert contents(wh) == expected()


def test_updates_after_an_erasure_add_only_what_is_new(spark, wh, raw, tmp_path):
    etl.ensure_tables(wh)
    logs, songs = raw
    etl.load_new_songs(wh, songs, ["A/0.json", "B/1.json", "C/2.json"])
    etl.load_new_files(wh, logs, ["2025/12/2025-12-01-events.json", "2025/11/2025-11-01-events.json"], PATHS)
    etl.update_star(wh)
    gone = spark.createDataFrame([(1,), (77,)], "user_id int")
    before = {t: contents(wh)[t] for t in COLUMNS}
    counts = {r["table_name"]: r["rows_removed"] for r in etl.erase_listeners(wh, gone).collect()}
    stay = {t: Counter({r: n for r, n in before[t].items() if r[COLUMNS[t].index("user_id")] != 1}) for t in etl.LISTENER_TABLES}
    assert counts["songplays"] == sum(before["songplays"].values()) - sum(stay["songplays"].values()) > 0
    etl.update_star(wh)
    assert contents(wh) == before | stay
    etl.load_new_songs(wh, songs, ["A/3.json", "B/4.json"])
    etl.load_new_files(wh, logs, ["2025/10/2025-10-01-events.json"], PATHS)
    etl.erase_listeners(wh, gone)
    etl.update_star(wh)
    want = expected()
    assert contents(wh)["songplays"] == Counter({r: n for r, n in want["songplays"].items() if r[1] != 1})


def test_erasure_reaches_quarantined_lines_and_scratch_copies(spark, wh, tmp_path):
    person = {"userId": "7", "firstName": "Ada", "lastName": "Moss"}
    other = person | {"userId": "8", "lastName": "Fern"}
    lines = [log_line(**person), log_line(**person | {"itemInSession": "x"}), log_line(**person)[:-20], log_line(**other)[:-20], "{"]
    (tmp_path / "a.json").write_text("\n".join(lines) + "\n")
    etl.ensure_tables(wh)
    etl.stage_event_log(wh, str(tmp_path), path_table(spark))
    assert wh.row_count("quarantine_log_lines") == 4
    etl.erase_listeners(wh, spark.createDataFrame([(7,)], "user_id int"))
    assert sorted(r["line"] for r in wh.read("quarantine_log_lines").collect()) == sorted([lines[3], "{"])
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    assert not any("Moss" in str(r) for t in ("staging_events", "quarantine_log_lines") for r in stored.parquet(f"{wh.root}/{t}").collect())


def test_a_hot_listener_is_written_by_several_tasks(spark, tmp_path):
    rows = [(1 if i % 3 else i, i, f"x{i}") for i in range(900)]
    df = spark.createDataFrame(rows, "user_id int, session_id int, name string")
    before = spark.catalog.listTables()
    path = str(tmp_path / "bucketed")
    written = tables.write_bucketed(df, "hot_listener_rows", "user_id", 8, path, spread=["session_id"])
    assert spark.catalog.listTables() == before
    assert sorted(tuple(r) for r in written.collect()) == sorted(rows)
    files = [f for f in written.inputFiles()]
    hot = [f for f in files if spark.read.parquet(f).where("user_id = 1").count()]
    assert len(hot) >= 4 and len(files) <= 16
    other = tables.write_bucketed(df.select("user_id").distinct(), "hot_listener_ids", "user_id", 8, f"{path}-ids", spread=["user_id"])
    joined = written.hint("merge").join(other, "user_id")
    assert joined.count() == len(rows)
    assert "Exchange hashpartitioning(user_id" not in joined._jdf.queryExecution().executedPlan().toString()


def test_small_song_files_share_tasks(spark, tmp_path, monkeypatch):
    for i in range(1500):
        (tmp_path / f"{i}.json").write_text(json.dumps(song(i)))
    tasks, written = {}, etl.written_meanwhile

    def recorded(rows, label):
        tasks[label] = rows.rdd.getNumPartitions()
        return written(rows, label)

    monkeypatch.setattr(etl, "written_meanwhile", recorded)
    wh = etl.open_warehouse(spark, scratch_path(spark, "small-files"))
    etl.ensure_tables(wh)
    etl.stage_song_catalog(wh, str(tmp_path))
    assert wh.row_count("staging_songs") == 1500
    assert tasks["parsed-songs"] <= spark.sparkContext.defaultParallelism + 1
