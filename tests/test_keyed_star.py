"""The star schema with keys that hold, and log files replaced by corrected versions.

All log lines, plays and songs are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from starmart.operators import keyed_star, quality
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS
from starmart.sources.tables import catalog_songs, listen_events


def rows(spark, spec, values):
    return spark.createDataFrame([tuple(v.get(c) for c in spec.columns) for v in values], spec.schema)


def test_each_play_is_kept_once_with_or_without_a_song(spark):
    play = {"page": "NextSong", "user_id": 1, "ts": 5.0, "level": "free", "song": "T", "artist": "N", "session_id": 3}
    log = rows(spark, STAGING_EVENTS, [
        play | {"event_id": 1}, play | {"event_id": 2},  # sent twice
        play | {"event_id": 3, "level": "paid"}, play | {"event_id": 4, "song": None}, play | {"event_id": 5, "song": "t"},
        play | {"event_id": 6, "user_id": None}, play | {"event_id": 7, "page": "Home", "ts": 9.0}, play | {"event_id": 8, "user_id": 2, "level": None},
    ])
    song = {"num_songs": 1, "title": "T", "artist_name": "N"}
    catalog = rows(spark, STAGING_SONGS, [
        song | {"song_id": "S2", "artist_id": "A1"}, song | {"song_id": "S1", "artist_id": "A2"}, song | {"song_id": "S1", "artist_id": "A2"},
        song | {"song_id": "S1", "artist_id": "A2", "year": 7}, song | {"song_id": "S3", "artist_id": "A3", "title": "t", "artist_name": "n"},
    ])
    built = keyed_star.keyed_star(keyed_star.single_plays(log), catalog)
    found = Counter((r["user_id"], r["level"], r["song_id"], r["artist_id"]) for r in built["songplays"].collect())
    assert found == {(1, "free", "S1", "A2"): 1, (1, "paid", "S1", "A2"): 1, (1, "free", None, None): 2, (2, None, "S1", "A2"): 1}
    assert {(r["user_id"], r["level"]) for r in built["users"].collect()} == {(1, "free"), (2, None)}
    assert sorted(r["song_id"] for r in built["songs"].collect()) == ["S1", "S2", "S3"]
    assert built["artists"].count() == 3 and built["time"].count() == 1
    nothing = keyed_star.keyed_star(keyed_star.single_plays(log.limit(0)), catalog.limit(0))
    assert all(df.count() == 0 for df in nothing.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_declared_keys_hold(spark, data_root, folder):
    log, catalog = listen_events(spark, f"{data_root}/{folder}"), catalog_songs(spark, f"{data_root}/{folder}")
    built = keyed_star.keyed_star(keyed_star.single_plays(log), catalog)
    keys = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}
    for table, key in keys.items():
        assert quality.repeated_keys(table, built[table], key).count() == 0
        assert quality.orphan_count(built["songplays"], key, table, built[table], key).first()["orphan_rows"] == 0
    sent = [c for c in log.columns if c != "event_id"]
    plays = log.where("page = 'NextSong' AND user_id IS NOT NULL").select(*sent).distinct()
    assert built["songplays"].count() == plays.count() > 0
    texts = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    assert built["songplays"].where("song_id IS NOT NULL").count() == plays.join(texts, ["song", "artist"]).count() > 0
