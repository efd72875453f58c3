"""Web archives (WARC): pages written as request, response and metadata records, and put together again.

``write_archives`` stores a payload once; further captures of it are revisits that refer to the first.
``records`` reads gzip archives record by record, and ``captures`` joins the records of each transaction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import saved
from starmart.session import scratch_path

BREAK = "\r\n\r\n"  # ends a header and a record
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
#: Columns of a record and the header fields that fill them.
FIELDS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32, 32 characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, block: Column, **fields: Column) -> Column:
    """One record without its closing line breaks; null fields are left out."""
    names = {"id": "WARC-Record-ID", "to": "WARC-Concurrent-To", "uri": "WARC-Target-URI", "date": "WARC-Date",
             "digest": "WARC-Payload-Digest", "refers": "WARC-Refers-To", "profile": "WARC-Profile", "type": "Content-Type"}
    lines = [F.concat(F.lit(f"{names[key]}: "), value) for key, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), *lines, length)
    return F.concat(header, F.lit(BREAK), block)


def _identifier(row: Column, kind: str, run: str) -> Column:
    digest = F.md5(F.concat_ws(" ", F.lit(run), F.lit(kind), row.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzip archives into the new folder ``path``.

    Of pages with equal payloads of ``min_bytes`` or more, that with the largest ``page_id`` is a response and
    the others revisit it; of repeated rows one is taken.  Smaller payloads are always responses.  A null
    html is an empty payload, and null urls and ids leave their fields out.
    """
    html = F.coalesce("html", F.lit(""))
    row = F.monotonically_increasing_id().alias("row")
    rows = saved(pages.select(row, F.col("page_id"), F.col("url"), html.alias("html"), base32_sha1(html).alias("digest")), "archive-pages")
    shared = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
    shared = shared.agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared.select("digest", F.col("first.row").alias("first")), "digest", "left")

    run = path.rsplit("/", 1)[-1]
    capture = _identifier(F.col("row"), "capture", run)
    uri = F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    common = {"uri": uri, "date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    host, target = F.regexp_extract(uri, "^[^:]*://([^/?#]*)", 1), F.regexp_extract(uri, "^[^:]*://[^/?#]*([^#]*)", 1)
    asked = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)), F.lit(" HTTP/1.1\r\nHost: "), host)
    asked = F.concat(F.coalesce(asked, F.lit("GET / HTTP/1.1")), F.lit(BREAK))
    size = F.octet_length("html").cast("string")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(BREAK))
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))
    http, digest = "application/http; msgtype=", F.concat(F.lit("sha1:"), F.col("digest"))
    response = _record("response", F.concat(answer, F.col("html")), id=capture, digest=digest, type=F.lit(f"{http}response"), **common)
    revisit = _record(
        "revisit", answer, id=capture, digest=digest, refers=_identifier(F.col("first"), "capture", run), profile=F.lit(IDENTICAL),
        type=F.lit(f"{http}response"), **common,
    )
    records = F.array(
        _record("request", asked, id=_identifier(F.col("row"), "request", run), to=capture, type=F.lit(f"{http}request"), **common),
        F.when(F.col("first") != F.col("row"), revisit).otherwise(response),
        _record("metadata", about, id=_identifier(F.col("row"), "metadata", run), to=capture, type=F.lit("application/warc-fields"), **common),
    )
    rows.select(F.explode(records)).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the archives of one task, from the pieces between their blank lines."""
    kinds = pa.schema([(name, pa.string()) for name in FIELDS] + [("block", pa.binary())])
    found, held = [], 0
    text, fields = bytearray(), None
    for batch in batches:
        for piece in batch.column(0):
            text += piece.as_py() + BREAK.encode()
            while True:
                if fields is None:
                    text = text.lstrip(b"\r\n")
                    header, end, _ = text.partition(BREAK.encode())
                    if not end:
                        break
                    if not header.startswith(b"WARC/"):
                        raise ValueError(f"not a record of a gzip archive: {bytes(header[:80])!r}")
                    fields = _fields(header)
                    del text[: len(header) + len(end)]
                length = int(fields["content-length"])
                if len(text) < length:
                    break
                found.append({name: fields.get(field) for name, field in FIELDS.items()} | {"block": bytes(text[:length])})
                held += length
                del text[:length]
                fields = None
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(found, kinds)
                found, held = [], 0
    if fields is not None:
        raise ValueError(f"an archive ends within record {fields.get('warc-record-id')}")
    yield pa.RecordBatch.from_pylist(found, kinds)


def records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip archives under ``path``: the columns of ``FIELDS`` and ``block``.

    An archive is read from start to end by one task, which holds one record at a time.
    """
    pieces = spark.read.option("lineSep", BREAK).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(_read, ", ".join(f"{name} string" for name in FIELDS) + ", block binary")


def captures(archive: DataFrame) -> DataFrame:
    """One row per response or revisit of ``archive``, with ``requests`` and ``metadata`` as arrays of records.

    Records belong to a capture if either names the other, or both name the same third record, as concurrent.
    """
    whole = archive.where(F.col("warc_type").isin("response", "revisit"))
    parts = archive.where(F.col("warc_type").isin("request", "metadata"))
    names = F.explode(F.array_compact(F.array("record_id", "concurrent_to"))).alias("name")
    ids = whole.select(F.col("record_id").alias("capture"), names)
    parts = parts.select(F.struct("warc_type", "record_id", "target_uri", "date", "block").alias("part"), names)
    joined = ids.join(parts, "name").groupBy("capture").agg(F.collect_set("part").alias("parts"))
    joined = whole.join(joined, F.col("record_id") == F.col("capture"), "left").drop("capture")

    def of_kind(kind: str) -> Column:
        return F.filter(F.coalesce("parts", F.array()), lambda part: part["warc_type"] == kind)

    return joined.select(*whole.columns, of_kind("request").alias("requests"), of_kind("metadata").alias("metadata"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives under ``path`` hold of each page: its id, size, digest, kind and the page it refers to."""
    found = records(spark, path)
    block = F.col("block")
    start = F.instr(block.cast("string"), BREAK) + len(BREAK)  # after the HTTP header, which is ASCII
    payload = F.when(F.col("warc_type") == "response", F.substring(block, start, F.octet_length(block)))
    small = F.when(F.col("warc_type") == "metadata", block)
    found = found.select(*FIELDS, small.alias("block"), F.octet_length(payload).cast("long").alias("bytes"), base32_sha1(payload).alias("sha1"))
    found = saved(found, "archive-records")
    sizes = found.where("warc_type = 'response'").select("record_id", "bytes", "sha1")
    page = F.regexp_extract(F.get("metadata", F.lit(0))["block"].cast("string"), "(?m)^page-id: (-?[0-9]+)", 1)
    page = F.nullif(page, F.lit("")).cast("long")
    pages = captures(found.drop("bytes", "sha1")).select("record_id", "warc_type", "refers_to", page.alias("page_id"))
    pages = saved(pages.join(sizes, "record_id", "left"), "archive-captures")
    first = pages.where("warc_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"), F.col("bytes").alias("first_bytes"), F.col("sha1").alias("first_sha1")
    )
    pages = pages.join(first, "refers_to", "left")
    return pages.select(
        "page_id",
        F.coalesce("bytes", "first_bytes").alias("payload_bytes"),
        F.coalesce("sha1", "first_sha1").alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.col("first").alias("refers_to"),
    )


def page_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared scratch folder and report what they hold."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return archived_pages(spark, path)
