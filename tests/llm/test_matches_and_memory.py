"""Match places equal Python's own on random texts, long texts take linear time, and word memory stays within its size."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from starmart.llm import memory, spans

PATTERN = r"[0-9]{2,}(?:-[0-9]{3,})+"


def test_places_equal_python(spark):
    rng = random.Random(7)
    texts = ["", "12-345", "no match"] + ["".join(rng.choice("123-é漢 😀") for _ in range(rng.randrange(300))) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", spans.found(F.col("text"), PATTERN, before=24).alias("x")).collect()
    for r in found:
        want = [(m.start(), m.end(), m[0], r["text"][max(0, m.start() - 24) : m.start()]) for m in re.finditer(PATTERN, r["text"])]
        assert [tuple(x) for x in r["x"]] == want


def test_a_long_table_of_numbers(spark):
    text = " ".join(f"{i}-{i:04}" for i in range(10, 400_000))
    row = spark.createDataFrame([(text,)], "text string")
    begun = time.monotonic()
    last = row.select(spans.found(F.col("text"), PATTERN, before=24).alias("x")).select(F.element_at("x", -1).alias("x"), F.size("x").alias("n")).first()
    assert (last["n"], last["x"]["end"], last["x"]["text"]) == (399_990, len(text), "399999-399999")
    assert time.monotonic() - begun < 60


def test_memory_of_words_is_bounded():
    known = memory.Recent(lambda key: key.encode() * 2, room=100_000)
    for i in range(20_000):
        word = f"{i}" + "x" * (i % 300) * (i % 11)
        assert known[word] == word.encode() * 2
        assert known["the"] == b"thethe"
        assert known.used <= 100_000 and len(known) + len(known.older) < 1500
    assert all(len(key) < memory.LONGEST for key in known)
