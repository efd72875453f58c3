"""Filter interactions equal filters applied one after another, on documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from starmart.llm import filter_audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text, key, texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": key is not None and any(k is not None and k < key and t == text for k, t in texts),
    }
    return {name for name, failed in rules.items() if failed}


def answer(docs, labels):
    """Every order applied document by document."""
    texts = [(k, t or "") for k, t, *_ in docs]
    marks = {name: {k for k, *m in labels if k is not None and m[i] == 1} for i, name in enumerate(("good_lost", "toxic_lost"))}
    parts = {}
    for key, text, source, *_ in docs:
        parts.setdefault(source or "", []).append((key, failures(text or "", key, texts)))
    rows, shapley = {}, Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                there = [(k, f) for k, f in members if not f & set(order[:step])]
                gone = [k for k, f in there if name in f]
                failing = [f for _, f in members if name in f]
                rows[part, "".join(order), step + 1] = [
                    len(there) - len(gone), len(gone), len(failing) - len(gone), failing.count({name}),
                    *(sum(k in keys for k in gone) for keys in marks.values()),
                ]
                shapley[part, name] += len(gone)
    return {at: (*counts, shapley[at[0], at[1][at[2] - 1]]) for at, counts in rows.items()}


def result(spark, docs, labels):
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, part int, row string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = filter_audit.filter_interactions(table, labels).collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_filters_applied_in_turn(spark):
    rng = random.Random(5)
    docs = [(1, None, "a", 1, ""), (2, "", "a", 1, ""), (3, " \t\n", None, 1, ""), (None, "", "", None, None), (4, "x " * 9000, "b", 1, "")]
    for key in range(10, 150):
        words = [rng.choice(["Tea", "boat", "é", "a|b", "X"]) if rng.random() < rng.choice([0, 0.1, 0.9]) else f"w{rng.random()}" for _ in range(rng.choice([10, 49, 50, 80]))]
        docs.append((key, rng.choice([" ", "\x0b", "\n "]).join(words), rng.choice("aab"), 1, ""))
    docs += [(key + 200, text, rng.choice("abc"), 2, None) for key, text, *_ in docs[5:60]]  # copies
    docs += docs[20:25]  # repeated rows
    labels = [(key, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for key in range(0, 300, 2)] + [(10, 1, 1), (None, 1, 1)]
    assert result(spark, docs, labels) == answer(docs, labels)


def test_no_documents(spark):
    assert result(spark, [], [(1, 1, 1)]) == {}
