"""Corpus preparation: from raw documents to packed training sequences.

``STAGES`` lists the steps.  Each takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the same columns; the last returns where each document lies in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import line_dedup, packing, personal_data, quality, simhash
from starmart.llm.frames import packed, saved


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all others in one struct, so that no result can clash with them."""
    others = [name for name in docs.columns if name != "text"]
    return packed(docs, *(F.col(name) for name in ("doc_id", "source", "text")), keep=others)


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, with the text as it is now."""
    return rows.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return _together(quality.judged(_apart(docs)).where("quality.kept"), docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many sites share."""
    return _together(line_dedup.without_boilerplate(_apart(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _together(simhash.near_duplicates(_apart(docs)).where("representative"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind."""
    return personal_data.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document's pieces and their places in the training sequences."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
