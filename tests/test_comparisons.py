"""Similar texts, dependencies between columns and changes between loads equal brute-force answers on made-up rows."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from itertools import chain, combinations

from starmart.operators import changes, dependencies, similar_text
from starmart.plans import findings


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, n):
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "漢"]) + text[at + rng.randrange(2):]
    return text


def test_no_similar_pair_is_missed(spark):
    rng = random.Random(3)
    stored = {"".join(rng.choice("abé ") for _ in range(rng.randrange(14))) for _ in range(120)} | {""}
    searched = {changed(rng, t, rng.randrange(5)) for t in stored for _ in range(2)}
    for most in (1, 2, 3):
        tables = [spark.createDataFrame([(t,) for t in texts], "text string") for texts in (searched, stored)]
        found = {tuple(r) for r in similar_text.candidate_pairs(*tables, most).collect()}
        assert found == {(a, b) for a in searched for b in stored if edits(a, b) <= most}


def test_meant_songs_equal_all_pairs(spark):
    rng = random.Random(4)
    catalog = [(changed(rng, "Blue Moon", rng.randrange(4)), rng.choice(["The Rén", "The Ren", "X"])) for _ in range(60)] + [("Blue", None)]
    plays = [(changed(rng, t, rng.randrange(3)), rng.choice([a or "X", "the rén ", " X"])) for t, a in catalog for _ in range(2)]
    plays += [(None, "X"), ("Blue", None), ("Something else", "X")] + plays[:5]

    def loose(text):
        return unicodedata.normalize("NFC", text).lower().strip()

    names, want = {c for c in catalog if None not in c}, set()
    for (song, artist), n in Counter(p for p in plays if None not in p and p not in names).items():
        near = min((edits(loose(song), loose(t)) + edits(loose(artist), loose(a)), t.encode(), a.encode()) for t, a in names)
        want.add((song, artist, n, near[1].decode(), near[2].decode(), near[0]) if near[0] <= 2 else (song, artist, n, None, None, None))
    found = findings.meant_songs(spark.createDataFrame(plays, "song string, artist string"), spark.createDataFrame(catalog, "title string, artist_name string"))
    assert {tuple(r) for r in found.collect()} == want


def test_dependencies_equal_all_column_sets(spark):
    rng, names = random.Random(5), "abcdef"
    rows = []
    for _ in range(60):
        a, b, c = rng.randrange(8), rng.choice([None, 1, 2]), rng.randrange(3)
        rows.append((a, b, c, 7, None if b is None else 10 * b + c, a * 3 + c))
    rows += rows[:4]

    def determines(x, a):
        return len({tuple(r[i] for i in x) for r in rows}) == len({tuple(r[i] for i in (*x, a)) for r in rows})

    sets = [set(s) for s in chain.from_iterable(combinations(range(6), n) for n in range(6))]
    holds = [(s, a) for a in range(6) for s in sets if a not in s and determines(sorted(s), a)]
    want = {(frozenset(names[i] for i in s), names[a]) for s, a in holds if not any(t < s and b == a for t, b in holds)}
    table = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    assert set(dependencies.minimal_dependencies(table)) == want
    assert set(dependencies.minimal_dependencies(table.limit(0))) == {(frozenset(), n) for n in names}


def test_changes_turn_one_load_into_the_other(spark):
    rng = random.Random(6)
    before, after = ([(rng.choice([*range(20), None]), rng.choice(["x", None]), rng.choice([0.5, None])) for _ in range(40)] for _ in range(2))
    tables = [spark.createDataFrame(rows, "k int, a string, b double") for rows in (before, after)]
    compared = changes.compared_rows(*tables, "k")
    old, new = ({r for r in rows if r[0] is not None} for rows in (before, after))
    delta = {"delete": set(), "insert": set()}
    for r in changes.row_changes(compared).collect():
        delta[r["action"]].add(tuple(r)[:3])
    assert delta == {"delete": old - new, "insert": new - old}
    want = set()
    for key in {r[0] for r in old | new}:
        a, b = ({r for r in rows if r[0] == key} for rows in (old, new))
        if a != b:
            want.add((key, "changed" if a and b else "removed" if a else "added", len(a), len(b)))
    assert {tuple(r) for r in changes.key_changes(compared, "k").collect()} == want and want
