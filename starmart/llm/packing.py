"""Packing of documents into fixed-length training sequences, similar documents side by side.

Each document's token counts are hashed to a few dimensions, its place on a Hilbert curve through
them is its sort key, and documents are laid end to end along the curve.  The stream is cut every
``length`` tokens, so only the very last sequence needs padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.frames import packed, saved
from starmart.llm.memory import Recent

LENGTH = 2048
END_ID = 1
DIMENSIONS = 4
BITS = 12  # per dimension
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Punctuation after a letter; an apostrophe may belong to the letters after it.
word_end = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[a-z].)", re.S).sub
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
only_letters = re.compile(f"[{LETTERS}]+").fullmatch


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of non-negative integer points of shape (n, dimensions)."""
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[k] = axis ^ swap
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


# One sign per dimension for the lowest 16 bits of an id.
_mixed = np.arange(1, (1 << 16) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
SIGNS = 1.0 - 2.0 * ((_mixed[:, None] >> np.arange(40, 40 + DIMENSIONS, dtype=np.uint64)) & np.uint64(1))


def curve_place(ids: np.ndarray) -> np.ndarray:
    """Counts of hashed token ids, scaled to unit length and projected to integer coordinates."""
    tokens, counts = np.unique(ids, return_counts=True)
    spread = (counts @ SIGNS[tokens & 0xFFFF]) / np.sqrt(counts @ counts)
    return ((1 + np.tanh(0.8 * spread)) / 2 * ((1 << BITS) - 1)).astype(np.int64)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    """Encodes UTF-8 texts to little-endian 32-bit ids.

    These vocabularies ignore case and never join characters across white space, nor letters and
    the punctuation after them, so each distinct word is encoded once and remembered.  Normalizing and
    splitting leave a word of small letters whole, so it goes straight to the merges.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    merged = tokenizer.model.tokenize
    written = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LETTERS}

    def encode_word(word: bytes) -> bytes:
        text = word.decode()
        if only_letters(text):
            return array("I", [t.id for t in merged(text.translate(written))]).tobytes()
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    known = Recent(encode_word)

    def encode(texts: list[bytes]) -> list[bytes]:
        return [known.joined(word_end(rb" \g<0>", text.translate(LOWER)).split()) for text in texts]

    return encode


def tokenized(docs: DataFrame, definition: str, key: str, text: str, end_id: int, kind: str) -> DataFrame:
    """``(key, ids, n, curve)``: each document's ids as bytes, their number and its sort key.

    ``kind`` is the integer type that holds an id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = packed(docs, F.coalesce(F.col(text), F.lit("")).alias("text"), keep=[key])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [x + end for x in encode(part.column(1).cast(pa.binary()).to_pylist())]
                ids = [np.frombuffer(x, "<u4") for x in ids]
                places = np.array([curve_place(x) for x in ids])
                columns = [
                    part.column(0),
                    pa.array([x.astype(kind).tobytes() for x in ids], pa.binary()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array(hilbert_key(places, BITS), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "ids", "n", "curve"])

    empty = F.lit(0).cast("long")
    schema = rows.select("row", F.lit(b"").alias("ids"), empty.alias("n"), empty.alias("curve")).schema
    return rows.mapInArrow(run, schema).select(F.col("row")[key].alias("key"), "ids", "n", "curve")


def stream_positions(rows: DataFrame) -> DataFrame:
    """``(place, position)``: tokens before each row in the order of the curve.

    Rows are range-sorted by curve and summed within each partition; only one total per
    partition is then added up.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            ends = total + batch["n"].cumsum()
            yield pd.DataFrame({"place": batch["place"], "part": batch["part"], "before": ends - batch["n"], "upto": ends})
            total = int(ends.iloc[-1]) if len(ends) else total

    order = ["curve", "tie"]
    rows = rows.select("place", "n", "curve", F.xxhash64("place").alias("tie"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("place", "n", F.spark_partition_id().alias("part"))
    sums = saved(rows.mapInPandas(run, "place bigint, part int, before bigint, upto bigint"), "packing-order")
    totals = {r["part"]: r["total"] for r in sums.groupBy("part").agg(F.max("upto").alias("total")).collect()}
    starts, start = [], 0
    for part in sorted(totals):
        starts.append((part, start))
        start += totals[part]
    offsets = rows.sparkSession.createDataFrame(starts, "part int, start bigint")
    return sums.join(F.broadcast(offsets), "part").select("place", (F.col("start") + F.col("before")).alias("position"))


def packed_sequences(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Columns: ``key``; ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit) of the
    piece in its document; ``doc_tokens``; ``sequence_id`` and ``offset`` of the piece there.
    Every document ends with ``end_id``, so a null or empty text has that one token.  Repeated
    keys are separate documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    most = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    kind = "<u2" if most <= 1 << 16 else "<u4"  # half the bytes to write and to shuffle
    rows = tokenized(docs, definition, key, text, end_id, kind)
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "packing")
    placed = rows.select("key", "ids", "place").join(stream_positions(rows), "place")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(x, kind).astype("<u4").tobytes() for x in batch["ids"]]
            count = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            position = batch["position"].to_numpy(np.int64)
            pieces = (position + count - 1) // length - position // length + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = np.maximum((position[row] // length + nth) * length, position[row])
            last = np.minimum((first // length + 1) * length, position[row] + count[row])
            start = first - position[row]
            yield pd.DataFrame(
                {
                    "key": batch["key"].to_numpy()[row],
                    "start": start,
                    "length": last - first,
                    "ids": [ids[r][4 * a : 4 * b] for r, a, b in zip(row, start, start + last - first)],
                    "doc_tokens": count[row],
                    "sequence_id": first // length,
                    "offset": first % length,
                }
            )

    key_kind = docs.schema[key].dataType.simpleString()
    columns = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return placed.mapInPandas(cut, f"key {key_kind}, {columns}").withColumnRenamed("key", key)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")
