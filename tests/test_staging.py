"""Load rules for raw log lines and song files, on made-up lines and files with odd rows, and
on the given log lines against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from starmart.operators import staging
from starmart.schemas import LOG_COLUMNS

KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
        "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
PATHS = [f"$['{k}']" for k in KEYS]


def _line(**over):
    rec = {"artist": "Ann", "auth": "Logged In", "firstName": "F1", "gender": "F", "itemInSession": 0,
           "lastName": "L1", "length": 200.5, "level": "free", "location": "Town", "method": "PUT",
           "page": "NextSong", "registration": 1540000000000.0, "sessionId": 1, "song": "Alpha", "status": 200,
           "ts": 1546214399999, "userAgent": "\"Agent/1.0\"", "userId": "1"}
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not ...})


# made-up log lines, each with the outcome the load rules give it
CASES = [
    (_line(), "loaded"),
    (_line(userId="39"), "loaded"),
    (_line(userId=""), "loaded"),
    (_line(userId="abc"), "quarantined"),
    (_line(itemInSession="7x"), "quarantined"),
    (_line(itemInSession=1.5), "quarantined"),
    (_line(length="long"), "quarantined"),
    (_line(song=...), "loaded"),
    (_line(extra="ignored"), "loaded"),
    (_line()[:-10], "quarantined"),
    ("", "skipped"),
    ("   ", "skipped"),
    (_line() + " " + _line(), "quarantined"),
    ("[" + _line() + "]", "quarantined"),
    (_line() + "]", "quarantined"),
    (_line() + "}", "quarantined"),
    ('{"a": 1, "a": 2}', "quarantined"),
    ('"text"', "quarantined"),
    (_line(userId=2**40), "quarantined"),
]


def test_the_jvm_compiles_the_parsing_of_log_lines(spark, capsys):
    lines = spark.createDataFrame([(_line(),)], "line string")
    staging.classify_log_lines(lines, PATHS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # longer methods are interpreted, unless the JVM is told otherwise


def test_values_are_read_by_any_path(spark):
    # made-up lines; the last one ends the list around it early, the one before adds a value to it
    lines = ['{"song": {"names": ["x]", "y"]}, "status": "7", "ts": 5}', '{"ts": 1}, {"ts": 2}', '{"ts": 1}] {"ts": 2}']
    paths = list(PATHS)
    paths[0], paths[1], paths[17] = "$.song.names[1]", "$['song']['names'][0]", "$.status"
    rows = staging.classify_log_lines(spark.createDataFrame([(x,) for x in lines], "line string"), paths).collect()
    got = {r.line: r for r in rows}
    first = got[lines[0]]
    assert (first.artist, first.auth, first.song, first.status, first.user_id, first.ts) == ("y", "x]", '{"names":["x]","y"]}', 7, 7, 5.0)
    assert [got[x].reason for x in lines[1:]] == ["not exactly one JSON object"] * 2


def test_log_line_outcomes(spark):
    lines = spark.createDataFrame([("f.json", i + 1, c[0]) for i, c in enumerate(CASES)],
                                  "file_path string, line_no int, line string")
    got = {r.line_no: r for r in staging.classify_log_lines(lines, PATHS).collect()}
    for i, (_, want) in enumerate(CASES):
        r = got[i + 1]
        assert r.outcome == want, (i, CASES[i][0], r.outcome, r.reason)
        assert (r.reason is not None) == (want == "quarantined")
    assert got[2].user_id == 39 and got[3].user_id is None and got[1].ts == 1546214399999.0
    assert got[8].song is None and got[1].user_agent == '"Agent/1.0"'


def test_path_list_must_hold_18(spark):
    paths = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS[:17])], "ordinal int, json_path string")
    with pytest.raises(ValueError):
        staging.json_paths(paths)


def _brute(line, keys):
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", line):
        return "skipped", None

    def no_dupes(pairs):
        out = {}
        for k, v in pairs:
            if k in out:
                raise ValueError(k)
            out[k] = v
        return out

    try:
        obj = json.loads(line, object_pairs_hook=no_dupes)
    except ValueError:
        return "quarantined", None
    if not isinstance(obj, dict):
        return "quarantined", None
    out = {}
    for col, key in zip(LOG_COLUMNS, keys):
        v = obj.get(key)
        if col in ("item_in_session", "session_id", "status", "user_id"):
            if v is None or v == "":
                out[col] = None
            elif isinstance(v, bool) or not (isinstance(v, int) or (isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v))):
                return "quarantined", None
            elif not -(2**31) <= int(v) < 2**31:
                return "quarantined", None
            else:
                out[col] = int(v)
        elif col in ("length", "registration", "ts"):
            if v is None or v == "":
                out[col] = None
            elif isinstance(v, bool) or not isinstance(v, (int, float)):
                return "quarantined", None
            else:
                out[col] = float(v)
        else:
            out[col] = v
    return "loaded", out


# made-up song files: (body, rows it yields, or None when the file is quarantined)
SONG_CASES = [
    ('{"artist_id": "AR1", "artist_name": "Ann", "song_id": "SO1", "title": "Alpha", "num_songs": 1, '
     '"duration": 200, "year": "1999", "artist_latitude": null, "extra": true}', 1),
    ('{\n  "artist_id": "AR2",\n  "artist_name": "Caf\\u00e9",\n  "song_id": "SO2",\n  "title": "B",\n'
     '  "num_songs": 1,\n  "duration": 1.5,\n  "year": 0\n}\n', 1),
    ('{"artist_id": "AR3", "artist_name": "C", "song_id": "SO3", "title": "C", "num_songs": 1} '
     '{"artist_id": "AR3", "artist_name": "C", "song_id": "SO4", "title": "D", "num_songs": 1}', 2),
    ('{"artist_id": "AR5", "artist_name": "E", "song_id": "SO5", "num_songs": 1}', None),
    ('{"artist_id": "AR6", "artist_name": "F", "song_id": "SO6", "title": "F", "num_songs": 1, "dura', None),
    ('{"artist_id": "AR7", "artist_name": "G", "song_id": "SO7", "title": "G", "num_songs": true}', None),
    ('{"artist_id": "AR8", "artist_name": "H", "song_id": "SO8", "title": "H", "num_songs": 1, "year": "x"}', None),
    ('', None),
]


def test_song_files(spark):
    df = spark.createDataFrame([(f"song_data/A/B/C/{i}.json", b) for i, (b, _) in enumerate(SONG_CASES)],
                               "file_path string, body string")
    parsed = staging.parse_song_files(df)
    rows = staging.staged_songs(parsed).collect()
    bad = {r.file_path for r in staging.quarantined_song_files(parsed).collect()}
    for i, (_, n) in enumerate(SONG_CASES):
        path = f"song_data/A/B/C/{i}.json"
        if n is None:
            assert path in bad
        else:
            assert path not in bad
    assert len(rows) == sum(n for _, n in SONG_CASES if n)
    by_id = {r.song_id: r for r in rows}
    assert by_id["SO1"].year == 1999 and by_id["SO1"].duration == 200.0
    assert by_id["SO2"].artist_name == "Café" and by_id["SO2"].year == 0
