"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern.  Within a piece, a segment tree over the byte
positions holds the rank of each adjacent pair of live parts; its root names the leftmost pair
of the least rank.  A merge changes two leaves, so even a piece of many thousand bytes is
encoded in n log n steps.  Frequent pieces are remembered per worker, in bounded memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import packed, unpacked
from starmart.llm.memory import Recent

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, space, rank on each line."""
    pairs = (line.split() for line in lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    none = 1 << 62
    after = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n - 1))  # where the part before the one that starts here starts

    def pair(i: int) -> int:
        """Rank of the pair that starts at ``i``, then its position: the least is leftmost."""
        middle = after[i]
        rank = ranks.get(piece[i : after[middle]]) if middle < n else None
        return none if rank is None else rank * leaves + i

    tree = [none] * (2 * leaves)
    tree[leaves : leaves + n] = map(pair, range(n))
    for k in range(leaves - 1, 0, -1):
        left, right = tree[2 * k], tree[2 * k + 1]
        tree[k] = left if left < right else right

    def put(i: int, value: int) -> None:
        """Changes a leaf and the nodes above it, up to the first that stays as it is."""
        k = leaves + i
        tree[k] = value
        while k > 1:
            other = tree[k ^ 1]
            k >>= 1
            value = other if other < value else value
            if tree[k] == value:
                break
            tree[k] = value

    while tree[1] < none:
        i = tree[1] % leaves
        gone = after[i]
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        put(gone, none)
        put(i, pair(i))
        if before[i] >= 0:
            put(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


@lru_cache(maxsize=2)
def codec(lines: bytes) -> tuple[Callable[[list[str]], Iterator[list[int]]], Callable[[list[int]], bytes]]:
    """Functions that encode texts to ids and decode ids to bytes, for a rank file's content."""
    ranks = read_ranks(lines)
    token = {rank: piece for piece, rank in ranks.items()}
    split = regex.compile(SPLIT).findall
    packed_ids = lambda piece: array("i", merge(piece.encode(), ranks)).tobytes()
    known = Recent(packed_ids)

    def encode(texts: list[str]) -> Iterator[list[int]]:
        return (array("i", known.joined(split(text))).tolist() for text in texts)

    def decode(ids: list[int]) -> bytes:
        return b"".join(map(token.__getitem__, ids))

    return encode, decode


def encoded(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with ``token_ids array<int>``; null texts have none.

    The file is read once by the driver; its size is that of the vocabulary, not of the data.
    """
    return _mapped(docs, rank_file, text, keep, {"token_ids": pa.list_(pa.int32())}, lambda ids, _: (ids,))


def digest(ids: list[int], decode: Callable[[list[int]], bytes]) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the ids joined by commas, SHA-256 of the bytes they decode to."""
    joined = ",".join(map(str, ids)).encode()
    return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decode(ids)).hexdigest()


def _mapped(docs, rank_file, text, keep, results, summary) -> DataFrame:
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = packed(docs, F.coalesce(F.col(text), F.lit("")).alias("text"), keep=keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = codec(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                columns = zip(*(summary(ids, decode) for ids in encode(part.column(1).to_pylist())))
                values = [pa.array(c, kind) for c, kind in zip(columns, results.values())]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], names=["row", *results])

    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.list_(pa.int32()): "array<int>"}
    schema = rows.select("row", *(F.lit(None).cast(kinds[k]).alias(n) for n, k in results.items())).schema
    return unpacked(rows.mapInArrow(run, schema), **{name: F.col(name) for name in results})


def token_digests(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    The last is taken from the decoded ids, so it equals the digest of the text's own UTF-8
    bytes exactly where encoding and decoding lose nothing.
    """
    results = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return _mapped(docs, rank_file, text, keep, results, digest)


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, by the vocabulary in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(docs, rank_file, keep=["doc_id"])
