"""Table specifications: columns and types, required columns, byte limits and declared keys.

One spec per table drives reading, type coercion, the write guards and the key audits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)  # column -> max UTF-8 bytes
    key: str | None = None
    layout_key: str | None = None  # column the table is laid out (bucketed) by, if any

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Column limits of the staged log, in bytes.
STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct([
        ("event_id", L), ("artist", S), ("auth", S), ("first_name", S), ("gender", S),
        ("item_in_session", I), ("last_name", S), ("length", D), ("level", S), ("location", S),
        ("method", S), ("page", S), ("registration", D), ("session_id", I), ("song", S),
        ("status", I), ("ts", D), ("user_agent", S), ("user_id", I),
    ]),
    required=(),
    limits={"artist": 500, "auth": 20, "first_name": 500, "gender": 1, "last_name": 500,
            "level": 50, "location": 500, "method": 10, "page": 100, "song": 500,
            "user_agent": 500},
    key="event_id",
)

# The 18 loaded log columns, in the order the JSON path list fills them.
LOG_COLUMNS = [c for c in STAGING_EVENTS.columns if c != "event_id"]

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct([
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
        ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
        ("duration", D), ("year", I),
    ]),
    required=("num_songs", "artist_id", "artist_name", "song_id", "title"),
    limits={"artist_id": 20, "artist_location": 500, "artist_name": 500, "song_id": 20,
            "title": 500},
    key="song_id",
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct([
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ]),
    required=("start_time", "user_id", "level", "session_id", "user_agent"),
    limits={"level": 50, "song_id": 20, "artist_id": 20, "location": 200, "user_agent": 500},
    key="songplay_id",
    layout_key="user_id",
)

USERS = TableSpec(
    "users",
    _struct([("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)]),
    required=("user_id", "first_name", "last_name", "level"),
    limits={"first_name": 500, "last_name": 500, "gender": 1, "level": 50},
    key="user_id",
    layout_key="user_id",
)

SONGS = TableSpec(
    "songs",
    _struct([("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)]),
    required=("song_id", "title", "artist_id", "duration"),
    limits={"song_id": 20, "artist_id": 20, "title": 500},
    key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    _struct([("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)]),
    required=("artist_id", "name"),
    limits={"artist_id": 20, "name": 500, "location": 500},
    key="artist_id",
)

TIME = TableSpec(
    "time",
    _struct([("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
             ("year", I), ("weekday", I)]),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key="start_time",
)

STAR_TABLES = [SONGPLAYS, USERS, SONGS, ARTISTS, TIME]
ALL_TABLES = [STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES]
SPECS = {t.name: t for t in ALL_TABLES}

# Raw inputs as delivered: log file lines, song files and the log's JSON path list.
LOG_LINES_SCHEMA = _struct([("file_path", S), ("line_no", I), ("line", S)])
SONG_FILES_SCHEMA = _struct([("file_path", S), ("body", S)])
LOG_PATHS_SCHEMA = _struct([("ordinal", I), ("json_path", S)])

# Staged inputs as stored in a data folder: ``listen_events`` holds staged log rows and
# ``catalog_songs`` holds staged catalog rows.
INPUT_SCHEMAS = {
    "listen_events": STAGING_EVENTS.schema,
    "catalog_songs": STAGING_SONGS.schema,
    "log_lines": LOG_LINES_SCHEMA,
    "song_files": SONG_FILES_SCHEMA,
    "log_paths": LOG_PATHS_SCHEMA,
}
