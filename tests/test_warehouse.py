"""Table folders and ETL lifecycle: strict and lenient creates, drops, guarded appends that
fail without leaving rows, ids unique across appends, reruns that append again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import etl
from starmart.session import scratch_path
from test_fixture import _catalog as catalog_rows, _events as event_rows


def _wh(spark):
    wh = etl.open_warehouse(spark, scratch_path(spark, "test"))
    etl.ensure_tables(wh)
    return wh


def test_create_and_drop(spark):
    wh = etl.open_warehouse(spark, scratch_path(spark, "test"))
    wh.drop("users")
    wh.create("staging_events", if_not_exists=False)
    with pytest.raises(ValueError):
        wh.create("staging_events", if_not_exists=False)
    wh.create("users")
    wh.create("users")
    assert wh.exists("users")
    wh.drop("users")
    assert not wh.exists("users")


def test_failed_guard_leaves_table_unchanged(spark):
    wh = _wh(spark)
    events, catalog = event_rows(spark), catalog_rows(spark)
    wh.append("staging_events", events, "e1", id_column="event_id", guarded=False)
    wh.append("staging_songs", catalog, "s1", guarded=False)
    first = etl.build_star_schema(wh, wh.read("staging_events"), wh.read("staging_songs"))
    assert dict(first) == {"songplays": 5, "users": 4, "songs": 4, "artists": 4, "time": 4}
    long_location = events.withColumn("location", F.lit("é" * 101))
    with pytest.raises(Exception):
        wh.append("songplays", etl.star_builders(long_location, catalog)["songplays"], "bad", id_column="songplay_id")
    assert wh.row_count("songplays") == 5 and wh.read("songplays").count() == 5


def test_rerun_appends_and_ids_stay_unique(spark):
    wh = _wh(spark)
    events, catalog = event_rows(spark), catalog_rows(spark)
    for run in ("a", "b"):
        wh.append("staging_events", events.drop("event_id"), f"{run}-e", id_column="event_id", guarded=False)
        wh.append("staging_songs", catalog, f"{run}-s", guarded=False)
        etl.build_star_schema(wh, wh.read("staging_events"), wh.read("staging_songs"))
    assert wh.row_count("songplays") == 25
    assert wh.row_count("users") == 8 and wh.row_count("time") == 8
    ids = [r[0] for r in wh.read("songplays").select("songplay_id").collect()]
    assert sorted(ids) == list(range(25))
    eids = [r[0] for r in wh.read("staging_events").select("event_id").collect()]
    assert len(set(eids)) == len(eids) == 16


def test_resume_skips_committed_steps(spark):
    wh = _wh(spark)
    events, catalog = event_rows(spark), catalog_rows(spark)
    wh.append("staging_events", events, "r-e", id_column="event_id", guarded=False, skip_if_committed=True)
    wh.append("staging_songs", catalog, "r-s", guarded=False, skip_if_committed=True)
    built = etl.star_builders(wh.read("staging_events"), wh.read("staging_songs"))
    wh.append("songplays", built["songplays"], "r-songplays", id_column="songplay_id", skip_if_committed=True)
    built["users"].write.parquet(f"{wh.root}/users/r-users-stopped")  # a write that never committed
    for _ in range(2):
        etl.build_star_schema(wh, wh.read("staging_events"), wh.read("staging_songs"), run="r")
    counts = {t: wh.row_count(t) for t in etl.STAR_ORDER}
    assert counts == {"songplays": 5, "users": 4, "songs": 4, "artists": 4, "time": 4}
    assert wh.read("users").count() == 4
