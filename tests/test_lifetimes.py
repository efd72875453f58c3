"""Levels at a moment, survival and paths to cancellation, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from starmart.operators import lifetimes
from starmart.plans import sessions
from starmart.schemas import STAGING_EVENTS


def test_level_valid_at_each_moment(spark):
    rng, start = random.Random(1), datetime(2026, 1, 1)
    history, plays = [], []
    for user in range(6):
        cuts = sorted(rng.sample(range(2000), user))
        for a, b in zip(cuts, [*cuts[1:], None]):
            history.append((user, rng.choice(["free", "paid"]), start + timedelta(hours=a), None if b is None else start + timedelta(hours=b)))
    plays = [(rng.choice([*range(7), None]), start + timedelta(hours=rng.randrange(2100))) for _ in range(400)] + [(3, None), (1, history[0][2])]

    def level(user, t):
        return next((lv for u, lv, a, b in history if u == user and t and a <= t and (b is None or t < b)), None)

    rows = spark.createDataFrame(plays, "user_id int, start_time timestamp_ntz")
    table = spark.createDataFrame(history, "user_id int, level string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert Counter(tuple(r) for r in lifetimes.with_level_at(rows, table).collect()) == Counter((u, t, level(u, t)) for u, t in plays)
    assert lifetimes.with_level_at(rows.limit(0), table).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_equals_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(sessions.subscription_survival(spark, root), root, sessions.SUBSCRIPTION_SURVIVAL_SQL)


def test_patterns_equal_all_subsequences(spark):
    rng = random.Random(2)
    pages = ["Home", "Help", "Settings", "Downgrade", "NextSong", "Cancel"]
    rows, paths = [], {}
    for user in range(30):
        visited = [rng.choice(pages) for _ in range(rng.randrange(9))] + ["Cancellation Confirmation"]
        for i, page in enumerate(visited):
            rows += [(user, 5, page, 1000.0 * (i // 2), len(rows) + k) for k in range(rng.choice([1, 1, 2]))]
        rows += [(user, 6, "About", 0.0, len(rows)), (user, 5, "Home", 9e9, len(rows) + 1)]
        paths[user] = [p for p in visited[:-1] if p not in ("NextSong", "Cancel")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "user_id int, session_id int, page string, ts double, event_id long")
    # item_in_session tells requests of the same moment apart
    table = table.withColumn("item_in_session", F.lit(None).cast("int"))
    table = table.select(*(F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING_EVENTS.schema))
    found = {r["user_id"]: r["path"] for r in lifetimes.last_paths(table).collect()}
    want = {}
    for user, path in paths.items():
        mine = sorted({(ts, page): i for u, s, page, ts, i in sorted(rows, key=lambda r: -r[4]) if u == user and s == 5}.items(), key=lambda x: (x[0][0], x[1]))
        end = next(at for at in mine if at[0][1] == "Cancellation Confirmation")
        want[user] = [page for (ts, page), i in mine if (ts, i) < (end[0][0], end[1]) and page not in ("NextSong", "Cancel")]
    assert found == want
    holders = defaultdict(set)
    for user, path in want.items():
        for n in range(1, len(path) + 1):
            for some in combinations(path, n):
                holders[some].add(user)
    answer = {(" > ".join(p), len(p), len(users), 30) for p, users in holders.items() if len(users) >= 3}
    patterns = lifetimes.common_patterns(spark.createDataFrame(list(found.items()), "user_id int, path array<string>"))
    assert {tuple(r) for r in patterns.collect()} == answer and answer
