"""Check and audit jobs over the staged tables and the star rows built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality, star
from starmart.plans import sql
from starmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from starmart.sources.tables import catalog_songs, listen_events


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _built(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    events, catalog = listen_events(spark, root), catalog_songs(spark, root)
    return {
        "staging_events": events,
        "staging_songs": catalog,
        "songplays": star.songplays_rows(events, catalog),
        "users": star.users(events),
        "songs": star.songs(catalog),
        "artists": star.artists(catalog),
        "time": star.time_dim(events),
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every required column of the staged catalog and of each star builder."""
    t = _built(spark, root)
    specs = [STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME]
    return _union([quality.null_counts(s.name, t[s.name], list(s.required)) for s in specs])


def _null_sql(table: str, source: str, cols: tuple[str, ...]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM src_{table}"
        for c in cols
    ]
    return f"src_{table} AS ({source})", " UNION ALL ".join(parts)


def _sources() -> dict[str, str]:
    return {
        "staging_events": "SELECT * FROM listen_events",
        "staging_songs": "SELECT * FROM catalog_songs",
        "songplays": sql.FACT,
        "users": sql.USERS,
        "songs": sql.SONGS,
        "artists": sql.ARTISTS,
        "time": sql.TIME,
    }


def _build_null_sql() -> str:
    src = _sources()
    ctes, selects = [], []
    for s in [STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME]:
        cte, sel = _null_sql(s.name, src[s.name], s.required)
        ctes.append(cte)
        selects.append(sel)
    return "WITH " + ", ".join(ctes) + "\n" + " UNION ALL ".join(selects)


CHECK_NOT_NULL_SQL = _build_null_sql()

LENGTH_SPECS = [STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS]


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Values longer in UTF-8 bytes than their column's limit, per table and column."""
    t = _built(spark, root)
    return _union([quality.length_violations(s.name, t[s.name], s.limits) for s in LENGTH_SPECS])


def _build_length_sql() -> str:
    src = _sources()
    ctes, selects = [], []
    for s in LENGTH_SPECS:
        ctes.append(f"src_{s.name} AS ({src[s.name]})")
        for c, n in s.limits.items():
            selects.append(
                f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_bytes, "
                f"count(*) FILTER (WHERE strlen({c}) > {n}) AS over_count, "
                f"CAST(max(strlen({c})) AS INTEGER) AS longest FROM src_{s.name}"
            )
    return "WITH " + ", ".join(ctes) + "\n" + " UNION ALL ".join(selects)


CHECK_LENGTHS_SQL = _build_length_sql()

KEY_AUDITS = [
    ("staging_events", "event_id"),
    ("staging_songs", "song_id"),
    ("users", "user_id"),
    ("songs", "song_id"),
    ("artists", "artist_id"),
    ("time", "start_time"),
]


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Declared key values held by more than one row, in staging and the dimensions."""
    t = _built(spark, root)
    return _union([quality.repeated_keys(name, t[name], key) for name, key in KEY_AUDITS])


def _build_pk_sql() -> str:
    src = _sources()
    ctes, selects = [], []
    for name, key in KEY_AUDITS:
        ctes.append(f"src_{name} AS ({src[name]})")
        text = f"strftime({key}, '%Y-%m-%d %H:%M:%S.%g')" if key == "start_time" else f"CAST({key} AS VARCHAR)"
        selects.append(
            f"SELECT '{name}' AS table_name, {text} AS key_value, count(*) AS row_count FROM src_{name} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
        )
    return "WITH " + ", ".join(ctes) + "\n" + " UNION ALL ".join(selects)


AUDIT_PRIMARY_KEYS_SQL = _build_pk_sql()

FOREIGN_KEYS = [
    ("start_time", "time", "start_time"),
    ("user_id", "users", "user_id"),
    ("song_id", "songs", "song_id"),
    ("artist_id", "artists", "artist_id"),
]


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose foreign key has no parent row, per foreign key."""
    t = _built(spark, root)
    return _union([
        quality.orphan_count(t["songplays"], col, parent, t[parent], pkey) for col, parent, pkey in FOREIGN_KEYS
    ])


def _build_fk_sql() -> str:
    src = _sources()
    ctes = [f"src_{n} AS ({src[n]})" for n in ["songplays", "time", "users", "songs", "artists"]]
    selects = [
        f"SELECT '{col}' AS fact_column, '{parent}' AS parent_table, count(*) AS orphan_rows FROM src_songplays f "
        f"WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_{parent} p WHERE p.{pkey} = f.{col})"
        for col, parent, pkey in FOREIGN_KEYS
    ]
    return "WITH " + ", ".join(ctes) + "\n" + " UNION ALL ".join(selects)


AUDIT_FOREIGN_KEYS_SQL = _build_fk_sql()
