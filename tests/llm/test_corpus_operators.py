"""Each corpus operator against a plain-Python answer on small, odd rows made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import byte_bpe, licenses, line_dedup, packing, page_text, personal_data, quality, simhash, url_verdicts, vector_dedup

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PROSE = "The quick brown fox jumps over the lazy dog while seven wizards boil tea, and nobody minds at all today. "
DOCS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\r\n ", "b"),
    (4, PROSE * 3 + "Mail jo.doe+x@mail.example.com or +1 (555) 010-9999.", "a"),
    (5, PROSE * 3 + "Mail jo.doe+x@mail.example.com or +1 (555) 010-9999.", "b"),
    (5, PROSE * 3 + "Mail jo.doe+x@mail.example.com or +1 (555) 010-9999.", "b"),
    (6, "é ŝ İ K 漢字 😀 Ünïcode", "c"),
    (7, "spam " * 3000, "d"),
    (8, "x" * 5000, "e"),
    (9, "Released under the MIT License.\nmit license, mit license; CC BY 4.0", "f"),
    (None, "no key here 10.0.0.1 10.0.0.999 4111 1111 1111 1111", "g"),
    (10, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a0\"", "h"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows above, with extra columns named like results and like inner helpers."""
    rows = [(key, text, source, "old", i) for i, (key, text, source) in enumerate(DOCS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string, row int")


def counted(df, *names):
    return Counter(tuple(r) for r in df.select(*names).collect())


def test_quality_counts(docs):
    def answer(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed

    found = quality.judged(docs).select("doc_id", "quality.*")
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert counted(found, *names) == Counter((k, *answer(t)) for k, t, _ in DOCS)
    assert found.where("base_failed and kept").count() == 0


def test_quality_finds_labelled_junk(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality is not null")
    found = quality.quality_verdicts(spark, sf01).join(labels, "doc_id")
    rate = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rate[0] < 0.1 and rate[1] > 0.9


def test_a_large_clean_source_that_fails_one_rule_is_kept(spark, sf01):
    """Tables full of bars, made up for the test, are a third of all rows."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    name = lambda i, k: hashlib.sha256(f"{i} {k}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))[:7]
    rows = [(10**9 + i, "\n".join(f"|Town {name(i, k)} has|{name(k, i)} schools and markets|" for k in range(12))) for i in range(docs.count() // 2)]
    found = quality.judged(docs.union(spark.createDataFrame(rows, docs.schema))).select("doc_id", "quality.kept")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality is not null")
    assert found.where("doc_id >= 1000000000 and kept").count() == len(rows)
    rate = {r["quality"]: r["kept"] for r in found.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rate[0] < 0.1 and rate[1] > 0.9


def test_simhash_fingerprints_and_components(spark, docs):
    def answer(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs)
    assert counted(found, "doc_id", "fingerprint") == Counter((k, f"{answer(t):016x}") for k, t, _ in DOCS)
    groups = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[5] == 4
    assert found.where("representative").count() == found.select("component_id").distinct().count()


def test_simhash_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = set(base.tolist())
    for value in base:
        for _ in range(12):
            value ^= np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False)))
            prints.add(int(value))
    values = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    group = np.arange(len(values))
    for _ in values:
        group = np.where(near, group[None, :], len(values)).min(axis=1)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = {r["fingerprint"]: r["group"] for r in simhash.fingerprint_groups(table).collect()}
    pairs = {(found[int(v)], int(g)) for v, g in zip(values.view(np.int64), group)}
    assert len(pairs) == len(set(found.values())) == len(set(group.tolist()))


def test_byte_bpe_equals_library(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for key, text, _ in DOCS:
        ids = library.encode_ordinary(text or "")
        want[key, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert counted(byte_bpe.token_digests(docs, path), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want
    ids = {r["row"]: r["token_ids"] for r in byte_bpe.encoded(docs, path).collect()}
    assert all(ids[i] == library.encode_ordinary(text or "") for i, (_, text, _) in enumerate(DOCS))


def test_packing_is_gapless_and_exact(docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_sequences(docs, path, length=64).collect()
    streams = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert len(streams[r["sequence_id"]]) == 4 * r["offset"]
        streams[r["sequence_id"]] += bytes(r["ids"])
    stream = np.frombuffer(b"".join(streams[k] for k in sorted(streams)), "<u4")
    found = Counter(tuple(x.tolist()) for x in np.split(stream, np.flatnonzero(stream == 1) + 1)[:-1])
    assert found == Counter((*tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for _, t, _ in DOCS)
    assert all(len(s) == 4 * 64 for k, s in streams.items() if k != max(streams))


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(packing.hilbert_key(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_boilerplate_lines(spark):
    rows = [(i, f"own text {i}\nAccept cookies \n\nshared by few" if i < 4 else f"own text {i}\nAccept cookies", f"s{i}") for i in range(12)]
    rows += [(20, None, "s1"), (21, "", None), (22, "Accept cookies", "s1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in line_dedup.without_boilerplate(table).collect()}
    assert found[0] == (rows[0][1], 0)
    assert found[3] == ("own text 3\n\nshared by few", 1)
    assert found[20] == (None, 0) and found[21] == ("", 0) and found[22] == ("", 1)


def test_near_threshold_lines_are_counted_exactly(spark):
    rows = [(100 * n + k, f"line of {n} sites", f"s{k}") for n in range(5, 16) for k in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    removed = line_dedup.without_boilerplate(table).where("n_removed_lines > 0").select((F.col("doc_id") / 100).cast("int"))
    assert {r[0] for r in removed.collect()} == set(range(10, 16))


def test_personal_data(docs):
    spans = {r["row"]: r for r in personal_data.personal_spans(docs).collect()}
    text = {i: t for i, (_, t, _) in enumerate(DOCS)}
    found = {i: [(s["kind"], text[i][s["start"] : s["end"]]) for s in r["base"]] for i, r in spans.items()}
    assert found[3] == [("email", "jo.doe+x@mail.example.com"), ("phone", "+1 (555) 010-9999")]
    assert found[10] == [("ip", "10.0.0.1")]
    assert found[11] == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[0] == found[1] == found[7] == []
    clean = {r["row"]: r["text"] for r in personal_data.redacted(docs).collect()}
    assert clean[3].endswith("Mail [EMAIL] or [PHONE].") and clean[0] is None and clean[8] == "x" * 5000


def test_secrets_are_learned_from_context(spark):
    made_up = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'the key = "{made_up(i)}" is set in version 12.{i} of the tool') for i in range(40)]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    added = {r["doc_id"]: [(s["start"], s["end"]) for s in r["added"]] for r in found.collect()}
    assert all(added[i] == [(11, 51)] for i in added)


def test_short_secrets_after_telling_words(spark, sf01):
    """The secrets and numbers are made up for the test; the corpus around them teaches the labelers."""
    told = {
        "Your password: Tr0ub4dor for the site.": "Your password: [SECRET] for the site.",
        "Passport no: X12345678, Madrid.": "Passport no: [IDENTITY], Madrid.",
        "phone: 5550101234": "phone: [IDENTITY]",
    }
    clean = ["password: required", "Note: remember the milk.", "Key: the lock and chapter 12", "Score: 12345 points", "login = optional"]
    rows = [(10**9 + i, text) for i, text in enumerate([*told, *clean])]
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"] - 10**9: r["text"] for r in personal_data.redacted(docs).where("doc_id >= 1000000000").collect()}
    assert [found[i] for i in range(len(rows))] == [*told.values(), *clean]


def test_secrets_in_texts_without_digits(spark, sf01):
    """The password is made up for the test; the corpus around it teaches the labelers."""
    made_up = "The secret key = \"ghp_QwErTyUiOpAsDfGhJkLzXcVb\" is ours."
    rows = spark.createDataFrame([(10**9, made_up)], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").union(rows)
    assert personal_data.redacted(docs).where("doc_id = 1000000000").first()["text"] == 'The secret key = "[SECRET]" is ours.'


def test_block_pairs_need_no_shuffle(spark):
    blocks = spark.createDataFrame([(i, [float(i), 0.0], 0.1) for i in range(6)], "block long, centre array<double>, reach double")
    pairs = vector_dedup.block_pairs(blocks, 0.5)
    assert {(r["block_a"], r["block_b"]) for r in pairs.collect()} == {(i, j) for i in range(6) for j in (i, i + 1) if j < 6}
    assert "hashpartitioning" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_license_phrases(docs):
    found = {r["row"]: r for r in licenses.scanned(docs).collect()}
    r = found[9]
    assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (13, 4, 3, 9)
    assert r["base_labels"] == ["cc-by", "mit"] and set(r["labels"]) == {"cc-by", "mit"} and r["score"] == 1
    assert (found[0]["n_words"], found[0]["first_word"], found[0]["labels"], found[0]["score"]) == (0, None, [], 0)


def test_license_rules_nest(spark):
    rows = [(1, "licensed under the GNU Lesser General Public License"), (2, "CC BY-SA 4.0 license"), (3, "a license to drive")]
    found = {r["doc_id"]: r["labels"] for r in licenses.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["lgpl"], 2: ["cc-by", "cc-by-sa"], 3: []}


def matching_texts(pattern):
    """Texts that a signature matches: each optional part taken and left out, each choice made."""
    pattern = re.sub(r"\(\?<?= \)", " ", pattern)
    pattern = re.sub(r"\[(\w)[^]]*\][+*]?", r"\1", pattern)
    part = re.search(r"\(\?:([^()]*)\)(\??)|([^()])\?|\*", pattern)
    if not part:
        return {pattern}
    choices = (part[1] if part[1] is not None else part[3] or "").split("|") + [""] * (part[2] == "?" or part[1] is None)
    return {text for x in choices for text in matching_texts(pattern[: part.start()] + x + pattern[part.end() :])}


def test_each_license_signature_passes_the_prefilter(spark):
    texts = []
    for keyword, label, _, pattern in licenses.signatures():
        variants = [text for text in matching_texts(pattern) if re.search(pattern, text)]
        assert variants and all(keyword in text for text in variants), pattern
        texts.append((min(variants), label))
    assert all(any(part in keyword for part in licenses.TELLING) for keyword in licenses.KEYWORDS)
    found = licenses.scanned(spark.createDataFrame(texts, "text string, label string"))
    assert found.where("not array_contains(labels, label)").collect() == []


def test_license_names_within_longer_words(spark):
    want = {
        "licensed under the GPLv3": ["gpl"],
        "It is GPLv2.": ["gpl"],
        "released under LGPLv3": ["lgpl"],
        "see AGPLv3": ["agpl"],
        "marked CC0 1.0": ["cc0"],
        "Creative Commons Attribution 4.0": ["cc-by"],
        "Creative Commons Attribution-Share Alike 3.0": ["cc-by-sa"],
        "Creative Commons Attribution-Non-Commercial": ["cc-by-nc"],
    }
    found = licenses.scanned(spark.createDataFrame([(text,) for text in want], "text string"))
    assert {r["text"]: r["labels"] for r in found.collect()} == want


def test_license_texts_without_their_name(spark):
    want = {
        'Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the "Software")': ["mit"],
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": ["bsd"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ["isc"],
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": ["boost"],
        "Permission is hereby granted to leave the room.": [],
    }
    found = licenses.scanned(spark.createDataFrame([(text,) for text in want], "text string"))
    assert {r["text"]: r["labels"] for r in found.collect()} == want


def test_url_verdicts_follow_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://A.Example.com/de/x?q=1#t", None),
        (2, "http://shop.test/a", link.format("http://bad.net/a")),
        (3, "http://shop.test/b", '<meta http-equiv="refresh" content="0; url=/a">'),
        (4, "http://other.test/", link.format("http://good.org/fr/")),
        (5, "http://good.org/fr/", link.format("http://bad.net/z")),
        (6, None, link.format("http://bad.net/a")),
        (7, "no address", ""),
        (8, "http://net", ""),
        (9, "http://www.shop.test/a/?utm_source=x", ""),
    ]
    found = url_verdicts.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert got[1] == ("a.example.com", "/de/x", "example.com/de/", "block")
    assert [got[i][3] for i in (2, 3, 4, 5, 9)] == ["block", "block", "allow", "allow", "block"]
    assert got[6] == got[7] == ("", "", None, "allow") and got[8] == ("net", "", None, "allow")


def test_page_text(spark):
    page = (
        '<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div>'
        '<article><h1>Title {0}</h1><p>One &amp; <b>two<br>three {0}<p>  four\n five {0}</p><form>Mail me</form>'
        '<div class="comments"><p>First!</p></div></article><footer>(c)</footer>'
    )
    soup = "<body><div class=top-menu>Home</div><div class=text><div><p>Long text of page {0} goes here.</p><p>More {0}.</p></div></div></body>"
    rows = [(i, f"http://a.test/{i}", page.format(i)) for i in range(5)]
    rows += [(10 + i, f"http://b.test/{i}", soup.format(i)) for i in range(5)]
    rows += [(20, None, None), (21, "http://c.test/", "just text < 5 &lt; 6"), (22, "x", "")]
    found = page_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r["page_id"]: r["text"] for r in found.collect()}
    assert got[3] == "Title 3\nOne & two three 3\nfour five 3"
    assert got[12] == "Long text of page 2 goes here.\nMore 2."
    assert (got[20], got[21], got[22]) == ("", "just text < 5 < 6", "")


def test_page_wrappers_keep_their_article():
    text = "<p>The whole article stands here, in full.</p><p>It has a second paragraph.</p>"
    share = '<div class="share">Tell a friend</div>'
    menu = "<nav>" + "<a href=/>A long menu entry</a>" * 20 + "</nav>"
    pages = [
        f'<html class="no-cookies"><body class="has-sidebar">{menu}{text}{share}</body></html>',
        f'<body><article class="post comments-open">{text}{share}</article></body>',
        f"<body><form action=/page.aspx>{menu}<div>{text}</div>{share}</form></body>",
        f'<body><div class="page header-fixed"><div role="search main">{text}</div>{share}</div></body>',
    ]
    want = "The whole article stands here, in full.\nIt has a second paragraph."
    assert [page_text.main_text(page, None) for page in pages] == [want] * 4
    parts = "".join(f'<div class="text-part">Part {i} of the article.</div>' for i in range(3))
    assert page_text.main_text(f"<body>{parts}</body>", None).count("Part") == 3


def test_page_markup_is_read_as_browsers_do():
    text = page_text.main_text
    assert text('<p class="x"">one<p title=don\'t>two</p><p data-x=\'a>b\'>three</p><p>isn\'t 1 < 2</p>') == "one\ntwo\nthree\nisn't 1 < 2"
    assert text("<table><tr><td>a<td>b<tr><th>c</table><dl><dt>d<dd>e</dl>") == "a\nb\nc\nd\ne"
    items = text("<ul>" + "<li>item" * 100_000)
    assert items == "\n".join(["item"] * 100_000)
    assert text("<div>x" * 20_000).count("x") == 20_000


def test_named_parts_are_left_out_whatever_their_size():
    comments = "".join(f"<div class=comment><p>Reader {i} has a lot to say about this.</p></div>" for i in range(30))
    page = "<body><article><h1>Short</h1><p>A brief note.</p>{0}</article>{1}</body>"
    thread = f'<section id="comments">{comments}</section>'
    assert page_text.main_text(page.format(thread, "")) == page_text.main_text(page.format("", thread)) == "Short\nA brief note."
    parts = '<div class="social-science">Study</div><div class="article-header"><h2>Head</h2></div><div class="site-header-2">Menu</div><div class="ad-slot">Buy</div>'
    assert page_text.main_text(f"<body>{parts}</body>") == "Study\nHead"
    assert page_text.main_text("<body><nav>Home</nav><article></article><footer>(c)</footer></body>") == ""


def test_text_that_a_host_repeats_in_every_article_is_template(spark):
    """The notice stands once on every page; a sentence that only most pages share is content, as is a page's own copy."""
    page = "<body><div><h1>Title {0}</h1><p>{1}</p><p>This story is free for members.</p><p>Body {0}.</p></div></body>"
    rows = [(i, "http://a.test/x", page.format(i, "Shared." if i else "Own.")) for i in range(5)]
    rows += [(10 + i, "http://copies.test/", page.format(7, "Same.")) for i in range(4)]
    found = {r["page_id"]: r["text"] for r in page_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nShared.\nBody 3." and found[0] == "Title 0\nOwn.\nBody 0."
    assert found[12] == "Title 7\nSame.\nThis story is free for members.\nBody 7."


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)  # many blocks from few rows
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    points = [(c + rng.normal(scale=0.25, size=8)).tolist() for c in centres for _ in range(15)]
    points += [points[0]] * 20 + [[2 * x for x in points[1]]]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    table = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<double>")
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    group = np.arange(len(unit))
    for _ in unit:
        group = np.where(near, group[None, :], len(unit)).min(axis=1)
    want = {(i, int(n), int(g), i == g) for i, (n, g) in enumerate(zip(links, group))}
    want |= {(len(points) + i, 0, len(points) + i, True) for i in range(len(odd))}
    found = vector_dedup.near_duplicate_vectors(table)
    assert {tuple(r) for r in found.select("vec_id", "n_links", "component_id", "kept").collect()} == want


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        quality.judged(none),
        simhash.near_duplicates(none),
        line_dedup.without_boilerplate(none),
        personal_data.redacted(none),
        licenses.scanned(none),
        byte_bpe.token_digests(none, path),
        packing.packed_sequences(none, os.path.join(TOKENIZERS, "word_bpe_49k.json")),
        page_text.extracted(pages),
        url_verdicts.judged_urls(pages),
        vector_dedup.near_duplicate_vectors(vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)
