"""Streams over a log that arrives in three files, late rows included, equal the batch answers."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from starmart.operators import sessions
from starmart.plans import tables
from starmart.session import scratch_path
from starmart.sources.tables import listen_events


@pytest.fixture(scope="module")
def arriving(spark, sf001):
    """The log as three files that each cover the whole period."""
    folder = scratch_path(spark, "arriving")
    for i in range(3):
        listen_events(spark, sf001).where(F.col("event_id") % 3 == i).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_late_rows_split_level_runs(spark):
    pick = random.Random(5)
    rows = [(i, pick.randint(1, 4), pick.choice(["free", "paid"]), float(pick.randint(0, 40) * 900_000)) for i in range(200)]
    pick.shuffle(rows)
    schema = "event_id long, user_id int, level string, ts double"
    whole = sessions.users_level_history(spark.createDataFrame(rows, schema)).drop("_prev_level")
    history = whole.limit(0)
    for end in (90, 150, 200):
        staged = spark.createDataFrame(rows[:end], schema)
        batch = spark.createDataFrame(rows[90 if end == 150 else 150 if end == 200 else 0 : end], schema)
        history = tables.merge_level_history(history, staged, batch).checkpoint()
    assert rows_of_spark(history) == rows_of_spark(whole)
