"""Load rules for raw JSON: log lines into staged events, song files into staged catalog rows.

Log lines (the largest input) are parsed on the JVM with Spark's VARIANT functions.  Spark's
JSON parsers stop after the first complete value and ignore what follows, so a line counts as
exactly one value only if it also parses when wrapped as ``[line]`` and as ``{"k": line}``:
trailing text can close at most one of those two wrappers, and a list only with a ``]``.  Values are then read by the JSON
paths of the path list, in column order, and coerced:

* integer columns take a JSON integer or a quoted integer; an empty string is NULL;
* double columns take any JSON number; an empty string is NULL;
* string columns take the value's text, with escapes decoded;
* a missing key or JSON null is NULL, unknown keys are ignored.

A blank line is skipped; a line that is not one JSON object, or holds a value that cannot be
coerced, is quarantined with a reason and yields no row.

Song files hold one or more JSON objects separated by white space; they are small and split
into objects by an Arrow-batched Python helper (``_parse_song_bodies``).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import with_unique_ids
from starmart.schemas import LOG_COLUMNS, STAGING_EVENTS, STAGING_SONGS

LOADED, QUARANTINED, SKIPPED = "loaded", "quarantined", "skipped"
_INT_TEXT = r"^-?[0-9]+$"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def json_paths(paths: DataFrame) -> list[str]:
    """The path list in ordinal order; it must map exactly the 18 loaded log columns."""
    rows = paths.select("ordinal", "json_path").orderBy("ordinal").limit(len(LOG_COLUMNS) + 1).collect()
    if len(rows) != len(LOG_COLUMNS):
        raise ValueError(f"the JSON path list must hold {len(LOG_COLUMNS)} paths, found {len(rows)}")
    return [r["json_path"] for r in rows]


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOP_LEVEL_KEY = re.compile(r"\$\.(\w+)|\$\['([^'\\]+)'\]")


def _logged_values(line_columns: list[str], paths: list[str]) -> list[Column]:
    """Generator of one row with the value at each path of the object in ``_listed``: the text of string
    columns, VARIANT for others.

    Finding one key reads the object's keys one by one, so all top-level keys are read in one go."""
    fields, together, alone = {}, [], []
    for i, path in enumerate(paths):
        kind = "STRING" if _is_text(i) else "VARIANT"
        match = _TOP_LEVEL_KEY.fullmatch(path)
        key = match and (match[1] or match[2])
        if key and key not in fields and "`" not in key:
            fields[key] = f"`{key}`: {kind}"
            together.append(f"_v{i}")
        else:
            alone.append(F.expr(f"try_variant_get(_listed, {_sql_literal('$[0]' + path[1:])}, '{kind}')").alias(f"_v{i}"))
    if not together:
        return [*line_columns, *alone]
    row = F.expr(f"try_variant_get(_listed, '$[0]', {_sql_literal('STRUCT<' + ', '.join(fields.values()) + '>')})")
    return [*line_columns, *alone, F.inline(F.array(row)).alias(*together)]


def _is_text(i: int) -> bool:
    return isinstance(STAGING_EVENTS.schema[LOG_COLUMNS[i]].dataType, T.StringType)


def _coerced(i: int) -> Column:
    """The typed value of log column ``i``, from its VARIANT and the name of its kind."""
    value, kind = f"_v{i}", F.col(f"_k{i}")
    # a JSON integer is read as it is, since casts inside of VARIANT functions are slow
    whole = F.when(kind == "BIGINT", F.expr(f"try_variant_get({value}, '$', 'BIGINT')"))
    if isinstance(STAGING_EVENTS.schema[LOG_COLUMNS[i]].dataType, T.IntegerType):
        text = F.when(kind == "STRING", F.expr(f"try_variant_get({value}, '$', 'STRING')"))
        return F.coalesce(whole.try_cast("int"), F.when(F.regexp_like(text, F.lit(_INT_TEXT)), text.try_cast("int")))
    numeric = F.regexp_like(kind, F.lit(f"^({'|'.join(_NUMERIC_TYPES)})"))
    return F.coalesce(whole.cast("double"), F.when(numeric, F.expr(f"try_variant_get({value}, '$', 'DOUBLE')")))


def classify_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Each line with its outcome, reason and typed values.

    Output: the columns of ``lines`` (``line`` and what tells where it is from), outcome, reason,
    then the 18 loaded columns (NULL unless the line is loaded)."""
    origin = lines.columns
    if len(paths) != len(LOG_COLUMNS):
        raise ValueError(f"the JSON path list must hold {len(LOG_COLUMNS)} paths, found {len(paths)}")
    line = F.col("line")
    # without a "]", nothing in the line can end the list early, so one look at the list tells whether it holds one value
    alone = F.when(F.contains(line, F.lit("]")), F.expr("try_parse_json('{\"k\":' || line || '}')").isNotNull())
    alone = alone.otherwise(F.expr("variant_get(_listed, '$[1]')").isNull())
    one_object = F.col("_listed").isNotNull() & F.regexp_like(line, F.lit(r"^[ \t\r\n]*\{")) & alone
    parsed = lines.select(*origin, F.expr("try_parse_json('[' || line || ']')").alias("_listed"))
    parsed = parsed.select("*", one_object.alias("_one"))
    # Generated rows, unlike projections, are not computed again for each condition put on their columns.  Each
    # also starts a new method in Spark's generated code; the JVM leaves methods of over 8,000 bytes uncompiled.
    parsed = parsed.select(*_logged_values([*origin, "_one"], paths))
    numbers = [i for i in range(len(LOG_COLUMNS)) if not _is_text(i)]
    parsed = parsed.select("*", *[F.expr(f"schema_of_variant(_v{i})").alias(f"_k{i}") for i in numbers])
    values = [(F.col(f"_v{i}") if _is_text(i) else _coerced(i)).alias(name) for i, name in enumerate(LOG_COLUMNS)]
    empty = "_k{0} = 'VOID' OR _k{0} = 'STRING' AND try_variant_get(_v{0}, '$', 'STRING') = ''"
    logged = [(~F.expr(empty.format(i))).alias(f"_l{i}") for i in numbers]
    typed = parsed.select(*origin, "_one", F.inline(F.array(F.struct(*values, *logged))))
    fault = F.when(F.regexp_like(line, F.lit(r"^\s*$")), F.lit(SKIPPED)).when(~F.col("_one"), F.lit("not exactly one JSON object"))
    for i in numbers:
        fault = fault.when(F.col(LOG_COLUMNS[i]).isNull() & F.col(f"_l{i}"), F.lit(f"bad value for {LOG_COLUMNS[i]}"))
    typed = typed.select(*origin, F.inline(F.array(F.struct(fault.alias("_fault"), *LOG_COLUMNS))))
    fault = F.col("_fault")
    return typed.select(
        *origin,
        F.when(fault.isNull(), LOADED).when(fault == SKIPPED, SKIPPED).otherwise(QUARANTINED).alias("outcome"),
        F.when(line.isNotNull() & (fault != SKIPPED), fault).alias("reason"),
        *[F.when(fault.isNull(), F.col(c)).alias(c) for c in LOG_COLUMNS],
    )


def validate_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    return classify_log_lines(lines, paths).select("file_path", "line_no", "outcome", "reason")


def loaded_log_rows(classified: DataFrame) -> DataFrame:
    """Loaded lines as staged rows without the generated event_id, in table column order."""
    return classified.where(F.col("outcome") == LOADED).select(*LOG_COLUMNS)


def quarantined_log_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == QUARANTINED).select("file_path", "line_no", "line", "reason")


def stage_events(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Staged event rows for every loadable line, with a unique generated event_id."""
    rows = loaded_log_rows(classify_log_lines(lines, paths))
    return with_unique_ids(rows, "event_id").select(*STAGING_EVENTS.columns)


# --- song files ---------------------------------------------------------------------------

_SONG_INTS = ("num_songs", "year")
_SONG_DOUBLES = ("artist_latitude", "artist_longitude", "duration")
_SONG_STRINGS = ("artist_id", "artist_location", "artist_name", "song_id", "title")
_WS = re.compile(r"[ \t\n\r]*")
_INT_RE = re.compile(_INT_TEXT)
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

SONG_PARSE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("object_no", T.IntegerType()),
     T.StructField("reason", T.StringType())]
    + [T.StructField(f.name, f.dataType) for f in STAGING_SONGS.schema.fields]
)


class _Rejected(ValueError):
    pass


def _reject_constant(name: str):
    raise _Rejected(f"non-standard number {name}")


def _as_int(v, key):
    if v is None:
        return None
    if isinstance(v, bool):
        raise _Rejected(f"bad value for {key}")
    if isinstance(v, int):
        out = v
    elif isinstance(v, str):
        if v == "":
            return None
        if not _INT_RE.match(v):
            raise _Rejected(f"bad value for {key}")
        out = int(v)
    else:
        raise _Rejected(f"bad value for {key}")
    if not _INT_MIN <= out <= _INT_MAX:
        raise _Rejected(f"bad value for {key}")
    return out


def _as_double(v, key):
    if v is None or v == "":
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise _Rejected(f"bad value for {key}")
    return float(v)


def _as_string(v, key):
    if v is None or isinstance(v, str):
        (v or "").encode()  # half of a surrogate pair is no text
        return v
    raise _Rejected(f"bad value for {key}")


def parse_song_body(body: str) -> list[dict]:
    """The song records of one file, or ``_Rejected`` if any part of the file is unusable: first
    for text that is not JSON objects, then for values of a wrong kind, then for missing ones."""
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    pos, objects = _WS.match(body).end(), []
    while pos < len(body):
        try:
            obj, pos = decoder.raw_decode(body, pos)
        except json.JSONDecodeError as exc:
            raise _Rejected(f"invalid JSON at character {exc.pos}") from None
        if not isinstance(obj, dict):
            raise _Rejected("value is not a JSON object")
        objects.append(obj)
        pos = _WS.match(body, pos).end()
    if not objects:
        raise _Rejected("no JSON object")
    readers = {**dict.fromkeys(_SONG_INTS, _as_int), **dict.fromkeys(_SONG_DOUBLES, _as_double),
               **dict.fromkeys(_SONG_STRINGS, _as_string)}
    records = [{k: read(obj.get(k), k) for k, read in readers.items()} for obj in objects]
    for row in records:
        missing = [k for k in STAGING_SONGS.required if row[k] is None]
        if missing:
            raise _Rejected("missing " + ", ".join(missing))
    return records


def _parse_song_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in SONG_PARSE_SCHEMA.fields]
    for pdf in batches:
        out = []
        for path, body in zip(pdf["file_path"], pdf["body"]):
            try:
                for i, rec in enumerate(parse_song_body(body or "")):
                    out.append({"file_path": path, "object_no": i, "reason": None, **rec})
            except (ValueError, OverflowError, RecursionError) as exc:
                reason = str(exc) if isinstance(exc, _Rejected) else f"unreadable value: {type(exc).__name__}"
                out.append({"file_path": path, "object_no": None, "reason": reason})
        frame = pd.DataFrame(out, columns=cols, dtype=object)
        yield frame.where(frame.notna(), None)


def parse_song_files(files: DataFrame) -> DataFrame:
    """One row per song record of every loadable file, plus one row with a reason for every
    quarantined file: (file_path, object_no, reason, staged song columns)."""
    return files.select("file_path", "body").mapInPandas(_parse_song_bodies, SONG_PARSE_SCHEMA)


def staged_songs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*STAGING_SONGS.columns)


def quarantined_song_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "reason")
