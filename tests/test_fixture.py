"""A hand-sized log and catalog covering fan-out, duplicate rows, NULL join keys, case
mismatches, level changes and year boundaries.  All names and rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.operators import reports, star
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS


def _catalog(spark):
    rows = [
        ("S1", "Alpha", "A1", "Ann", "Oslo", 2001),
        ("S1", "Alpha", "A1", "Ann", "Oslo", 2001),
        ("S2", "Beta", "A1", "Ann feat. Bo", "Oslo", 0),
        ("S3", "Alpha", "A2", "Cy", None, 1999),
        ("S4", "Gamma", "A3", "Di", None, None),
    ]
    full = [(1, a, None, None, loc, name, s, t, 200.5, y) for s, t, a, name, loc, y in rows]
    return spark.createDataFrame(full, STAGING_SONGS.schema)


def _events(spark):
    plays = [
        (1, "free", "NextSong", "Alpha", "Ann", 1546214399999.0),
        (1, "paid", "NextSong", "Beta", "Ann feat. Bo", 1546214400000.0),
        (2, "free", "NextSong", "Alpha", "Cy", 1546214400000.0),
        (2, "free", "NextSong", "Alpha", "Cy", 1546214400000.0),
        (3, "free", "NextSong", "alpha", "Ann", 1609459200000.0),
        (3, "free", "NextSong", "Gamma", None, 1609459200001.0),
        (4, "free", "Home", "Gamma", "Di", 1609459201000.0),
        (None, "free", "Home", None, None, 1609459202000.0),
    ]
    rows = []
    for i, (u, level, page, song, artist, ts) in enumerate(plays):
        names = (f"F{u}", f"L{u}") if u is not None else (None, None)
        rows.append((i, artist, "Logged In", names[0], None, 0, names[1], None, level, "Town", "PUT", page,
                     None, u or 0, song, 200, ts, "UA", u))
    return spark.createDataFrame(rows, STAGING_EVENTS.schema)


@pytest.fixture(scope="module")
def tables(spark):
    events, catalog = _events(spark), _catalog(spark)
    return {
        "songplays": star.songplays(events, catalog),
        "users": star.users(events),
        "songs": star.songs(catalog),
        "artists": star.artists(catalog),
        "time": star.time_dim(events),
    }


def test_row_counts(tables):
    assert {k: v.count() for k, v in tables.items()} == {
        "songplays": 5, "users": 4, "songs": 4, "artists": 4, "time": 4,
    }


def test_songplay_ids_unique(tables):
    ids = [r[0] for r in tables["songplays"].select("songplay_id").collect()]
    assert len(ids) == len(set(ids))


def test_time_parts(tables):
    got = sorted(tuple(r) for r in tables["time"].collect())
    ms = dt.timedelta(milliseconds=1)
    assert got == [
        (dt.datetime(2018, 12, 30, 23, 59, 59) + 999 * ms, 23, 30, 52, 12, 2018, 0),
        (dt.datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 1),
        (dt.datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
        (dt.datetime(2021, 1, 1) + ms, 0, 1, 53, 1, 2021, 5),
    ]


def test_top_users(tables):
    got = [(r.user_id, r.level, r.total_count) for r in reports.top_users(tables["songplays"], tables["users"]).collect()]
    assert got == [(1, "free", 3), (1, "paid", 3), (2, "free", 2)]


def test_top_songs(tables):
    got = [tuple(r) for r in reports.top_songs(tables["songplays"], tables["songs"], tables["artists"]).collect()]
    assert got == [("Alpha", "Ann", 2), ("Alpha", "Ann feat. Bo", 2), ("Alpha", "Cy", 2),
                   ("Beta", "Ann", 1), ("Beta", "Ann feat. Bo", 1)]


def test_same_times_under_another_session_zone(spark):
    before = sorted(star.time_dim(_events(spark)).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(star.time_dim(_events(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
