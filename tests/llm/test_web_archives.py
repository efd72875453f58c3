"""Archives hold exactly the pages written to them, and records find their transaction, on made-up pages."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
from collections import Counter, defaultdict

import pytest

from starmart.llm import web_archives

SCHEMA = "page_id long, url string, html string, digest string, row int"
HTML = ["<p>é 漢字 😀</p>", "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\nb", "ends\r\n", "\r\n\r\n", "\r\n", "", "x" * 3_000_000, "\r\n\r\r\n\r\n\n", "plain"]


def pages_of(htmls):
    return [(i, f"https://h{i % 3}.example/a b?{i}\r\nX: y", html, "old", i) for i, html in enumerate(htmls)]


def answer(rows, min_bytes=0):
    groups = defaultdict(list)
    for key, _, html, *_ in rows:
        groups[(html or "").encode()].append(key)
    found = Counter()
    for payload, keys in groups.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = max((k for k in keys if k is not None), default=None)
        keys.remove(first)
        found[first, len(payload), digest, "response", None] += 1
        for key in keys:
            later = len(payload) >= min_bytes
            found[key, len(payload), digest, "revisit" if later else "response", first if later else None] += 1
    return found


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_round_trip(spark, tmp_path, min_bytes):
    rows = pages_of(HTML + HTML[:5] + [None, "plain", "plain"]) + [(None, None, "no id", None, 1), (None, "no host", "", None, 1), (3, "", "\r\n\r\n", "", 1)]
    path = str(tmp_path / "archives")
    web_archives.write_archives(spark.createDataFrame(rows, SCHEMA), path, min_bytes)
    assert Counter(tuple(r) for r in web_archives.archived_pages(spark, path).collect()) == answer(rows, min_bytes)
    records = web_archives.records(spark, path)
    assert records.count() == 3 * len(rows) == records.select("record_id").distinct().count()
    blocks = Counter(bytes(r["block"]).partition(b"\r\n\r\n")[2] for r in records.where("warc_type = 'response'").collect())
    assert set(blocks) == {(html or "").encode() for _, _, html, *_ in rows}
    start = gzip.open(glob.glob(f"{path}/*.gz")[0]).read(40)
    assert start.startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    web_archives.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert web_archives.archived_pages(spark, path).collect() == []


def test_transactions_in_either_direction(spark):
    def record(kind, key, to=None):
        return kind, key, to, None, "u", "d", None, bytearray(key.encode())

    rows = [
        record("response", "a"), record("request", "a1", "a"), record("metadata", "a2", "a"),
        record("request", "b1"), record("response", "b", "b1"), record("metadata", "b2", "b1"),
        record("revisit", "c"), record("warcinfo", "w"), record("metadata", "lost", "nowhere"),
    ]
    archive = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in web_archives.FIELDS) + ", block binary")
    found = {r["record_id"]: ([p["record_id"] for p in r["requests"]], [p["record_id"] for p in r["metadata"]]) for r in web_archives.captures(archive).collect()}
    assert found == {"a": (["a1"], ["a2"]), "b": (["b1"], ["b2"]), "c": ([], [])}


def test_cut_archive_is_an_error(spark, tmp_path):
    folder = tmp_path / "cut"
    folder.mkdir()
    with gzip.open(folder / "part.warc.gz", "wb") as f:
        f.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")
    with pytest.raises(Exception, match="ends within record"):
        web_archives.records(spark, str(folder)).collect()
