"""License statements in texts, by ordered signature rules.

A signature is a pattern over a text's words: a way to state a license with the license's name, or
a telling sentence of the license itself.  Only texts with a telling word are searched, and only for signatures whose keyword they
hold.  Where detections lie within one another, the one of higher priority stays.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import bind, packed, saved, unpacked
from starmart.llm.spans import found

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Label, keyword, and name as a pattern over lower-case words.  Every text that the pattern matches holds the
# keyword, which may begin and end with the spaces around words.
LICENSES = [
    ("gpl", " gnu general public licen", "gnu general public licen[cs]e"),
    ("gpl", " gnu gpl ", "gnu gpl"),
    ("gpl", " gpl", "gpl(?:v[123])?"),
    ("lgpl", " gnu lesser general public licen", "gnu lesser general public licen[cs]e"),
    ("lgpl", " lgpl", "lgpl(?:v[23])?"),
    ("agpl", " gnu affero general public licen", "gnu affero general public licen[cs]e"),
    ("agpl", " agpl", "agpl(?:v3)?"),
    ("gfdl", " gnu free documentation licen", "gnu free documentation licen[cs]e"),
    ("apache", " apache licen", "apache licen[cs]e"),
    ("apache", " apache software licen", "apache software licen[cs]e"),
    ("mit", " mit licen", "mit licen[cs]e"),
    ("mit", " mit x11 licen", "mit x11 licen[cs]e"),
    ("mit", " expat licen", "expat licen[cs]e"),
    ("bsd", " bsd licen", "(?:[0234] clause )?bsd licen[cs]e"),
    ("bsd", " clause licen", "(?:[0234] clause )?bsd [0234] clause licen[cs]e"),
    ("mpl", " mozilla public licen", "mozilla public licen[cs]e"),
    ("epl", " eclipse public licen", "eclipse public licen[cs]e"),
    ("cddl", " common development and distribution licen", "common development and distribution licen[cs]e"),
    ("cpl", " common public licen", "common public licen[cs]e"),
    ("eupl", " european union public licen", "european union public licen[cs]e"),
    ("artistic", " artistic licen", "artistic licen[cs]e"),
    ("isc", " isc licen", "isc licen[cs]e"),
    ("zlib", " zlib licen", "zlib licen[cs]e"),
    ("zlib", " zlib libpng licen", "zlib libpng licen[cs]e"),
    ("boost", " boost software licen", "boost software licen[cs]e"),
    ("ofl", " open font licen", "(?:sil )?open font licen[cs]e"),
    ("psf", " python licen", "python licen[cs]e"),
    ("psf", " python software foundation licen", "python software foundation licen[cs]e"),
    ("postgresql", " postgresql licen", "postgresql licen[cs]e"),
    ("php", " php licen", "php licen[cs]e"),
    ("openssl", " openssl licen", "openssl licen[cs]e"),
    ("ms-pl", " microsoft public licen", "microsoft public licen[cs]e"),
    ("sspl", " server side public licen", "server side public licen[cs]e"),
    ("busl", " business source licen", "business source licen[cs]e"),
    ("elastic", " elastic licen", "elastic licen[cs]e"),
    ("odbl", " open database licen", "open database licen[cs]e"),
    ("unlicense", " unlicense ", "(?:the )?unlicense"),
    ("cc0", " cc0 ", "cc0"),
    ("cc-by", " cc by ", "cc by"),
    ("cc-by-sa", " cc by sa ", "cc by sa"),
    ("cc-by-nc", " cc by nc ", "cc by nc"),
    ("cc-by", " creative commons attribution ", "creative commons attribution"),
    ("cc-by-sa", " creative commons attribution share", "creative commons attribution share ?alike"),
    ("cc-by-nc", " creative commons attribution non", "creative commons attribution non ?commercial"),
]
# Priority and form of each way to state a license called NAME.
STATEMENTS = [
    (3, "(?:licensed|released|distributed|published|available|covered)(?: by| under)(?: the)?(?: terms of)?(?: the)? NAME"),
    (3, "spdx license identifier NAME"),
    (3, "(?:subject to|governed by|in accordance with)(?: the)?(?: terms of)?(?: the)? NAME"),
    (2, "NAME(?: version| v) ?[0-9]+(?: [0-9]+)*"),
    (2, "(?:licen[cs]e|copying|copyright)(?: is)?(?: the)? NAME"),
    (1, "NAME"),
]
# Label, priority, keyword, and a telling sentence of the license's own text or notice, as a pattern over lower-case
# words.  Where licenses share an opening, the longer one has the higher priority.
WORDINGS = [
    ("mit", 2, " permission is hereby granted free of charge", "permission is hereby granted free of charge(?: to any person obtaining a copy)?"),
    ("mit", 3, " obtaining a copy of this software and ", "to any person obtaining a copy of this software and associated documentation"),
    ("mit", 3, " this permission notice shall be included ", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("boost", 3, " any person or organization obtaining a copy ", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl", 3, " obtaining a copy of the font software ", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl", 3, " nor any of its individual components ", "neither the font software nor any of its individual components"),
    ("ofl", 3, " development of collaborative font projects ", "to stimulate worldwide development of collaborative font projects"),
    ("bsd", 3, " use in source and binary forms ", "redistributions? and use in source and binary forms"),
    ("bsd", 3, " redistributions of source code must retain ", "redistributions of source code must retain the(?: above)? copyright notice"),
    ("bsd", 3, " redistributions in binary form must reproduce ", "redistributions in binary form must reproduce the(?: above)? copyright notice"),
    ("bsd", 3, " contributors may be used to endorse or promote ", "nor the names of(?: its| any| the)? contributors may be used to endorse or promote products"),
    ("bsd", 3, " all advertising materials mentioning features ", "all advertising materials mentioning features or use of this software must display"),
    ("isc", 3, " for any purpose with or without fee is hereby granted ", "distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", 3, " distribute this software and its documentation for any purpose ", "distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted"),
    ("postgresql", 3, " without fee and without a written agreement ", "for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", 3, " origin of this software must not be misrepresented ", "the origin of this software must not be misrepresented"),
    ("zlib", 3, " altered source versions must be plainly marked ", "altered source versions must be plainly marked as such"),
    ("unlicense", 3, " free and unencumbered software ", "this is free and unencumbered software released into the public domain"),
    ("unlicense", 3, " anyone is free to copy modify publish use compile ", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", 3, " you just do what the fuck you want to ", "you just do what the fuck you want to"),
    ("beerware", 3, " you can do whatever you want with this stuff ", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("apache", 3, " software distributed under the license is distributed ", "agreed to in writing software distributed under the license is distributed on an"),
    ("apache", 3, " no charge royalty free irrevocable copyright license ", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache", 3, " modified files to carry prominent notices ", "you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("apache", 3, " software developed by the apache software foundation ", "this product includes software developed by the apache software foundation"),
    ("gpl", 3, " designed to take away your freedom ", "for most software(?: and other practical works)? are designed to take away your freedom to share and change"),
    ("gpl", 3, " verbatim copies of the program ", "you may (?:convey|copy and distribute) verbatim copies of the program"),
    ("gpl", 3, " new program and you want it to be of the greatest ", "if you develop a new program and you want it to be of the greatest possible use to the public"),
    ("lgpl", 3, " verbatim copies of the library ", "you may copy and distribute verbatim copies of the library"),
    ("lgpl", 3, " linking an application with the library ", "a combined work is a work produced by combining or linking an application with the library"),
    ("agpl", 3, " interacting with it remotely through a computer network ", "offer all users interacting with it remotely through a computer network"),
    ("gfdl", 3, " functional and useful document free ", "to make a manual textbook or other functional and useful document free"),
    ("gfdl", 3, " no invariant sections ", "with no invariant sections(?: with)? no front cover texts and(?: with)? no back cover texts"),
    ("mpl", 3, " hereby grants you a world wide royalty free ", "each contributor hereby grants you a world wide royalty free non exclusive license"),
    ("mpl", 3, " incompatible with secondary licenses ", "this source code form is incompatible with secondary licenses"),
    ("epl", 3, " the eclipse foundation is the initial agreement steward ", "the eclipse foundation is the initial agreement steward"),
    ("cpl", 3, " ibm is the initial agreement steward ", "ibm is the initial agreement steward"),
    ("cddl", 3, " conditioned upon your compliance with section 3 1 ", "conditioned upon your compliance with section 3 1 below"),
    ("eupl", 3, " hereby grants you a worldwide royalty free ", "the licensor hereby grants you a worldwide royalty free non exclusive sub ?licensable licen[cs]e"),
    ("artistic", 3, " conditions under which a package may be copied ", "to state the conditions under which a package may be copied"),
    ("artistic", 3, " a given free software package may be copied ", "the terms under which a given free software package may be copied"),
    ("psf", 3, " psf hereby grants licensee ", "psf hereby grants licensee a non ?exclusive royalty free world wide license"),
    ("php", 3, " this software may not be called php ", "products derived from this software may not be called php"),
    ("openssl", 3, " this software may not be called openssl ", "products derived from this software may not be called openssl"),
    ("openssl", 3, " software developed by the openssl project ", "this product includes software developed by the openssl project"),
    ("ms-pl", 3, " governs use of the accompanying software ", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("sspl", 3, " available to third parties as a service ", "functionality of the program or a modified version available to third parties as a service"),
    ("busl", 3, " make non production use of the licensed work ", "redistribute and make non production use of the licensed work"),
    ("elastic", 3, " third parties as a hosted or managed service ", "you may not provide the software to third parties as a hosted or managed service"),
    ("odbl", 3, " to freely share modify and use this database ", "intended to allow users to freely share modify and use this database"),
    ("cc0", 3, " associated a work with this deed ", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", 3, " irrevocably and unconditionally waives ", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc-by", 3, " appropriate credit provide a link to the license ", "give appropriate credit provide a link to the license and indicate if changes were made"),
    ("cc-by-sa", 3, " contributions under the same license as the original ", "you must distribute your contributions under the same license as the original"),
    ("cc-by-nc", 3, " use the material for commercial purposes ", "you may not use the material for commercial purposes"),
    ("cc-by-nd", 3, " may not distribute the modified material ", "build upon the material you may not distribute the modified material"),
]
KEYWORDS = sorted({rule[-2] for rule in [*LICENSES, *WORDINGS]})
# Few strings of which every keyword holds one: texts without any are not searched.
STEMS = ["licen", "gpl", " cc", " creative commons ", " software ", " permission ", " redistributions ", " the material "]
TELLING = sorted({next((stem for stem in STEMS if stem in keyword), keyword) for keyword in KEYWORDS})


def signatures() -> list[tuple[str, str, int, str]]:
    """Every (keyword, label, priority, pattern)."""
    named = [
        (keyword, label, priority, f"(?<= ){form.replace('NAME', f'(?:{name})')}(?= )")
        for priority, form in STATEMENTS
        for label, keyword, name in LICENSES
    ]
    return named + [(keyword, label, priority, f"(?<= ){wording}(?= )") for label, priority, keyword, wording in WORDINGS]


def _words(text: Column) -> Column:
    """The text's words in lower case, one space around each; a single space if there is none."""
    words = F.btrim(F.regexp_replace(F.lower(text), BETWEEN_WORDS, " "))
    return bind(words, lambda w: F.when(w == "", " ").otherwise(F.concat(F.lit(" "), w, F.lit(" "))))


def _count_words(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _phrase_facts(words: Column) -> Column:
    """Number of words, and where the base phrases stand, counted in words from 0."""
    places, firsts, lasts, labels = F.lit(0), [], [], []
    total = _count_words(words)
    for phrase, label in PHRASES.items():
        there = words.contains(f" {phrase} ")
        before = F.substr(words, F.lit(1), F.instr(words, f" {phrase} "))
        after = F.concat(F.lit(" "), F.substring_index(words, f" {phrase} ", -1))
        places = places + F.when(there, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0)
        firsts.append(F.when(there, _count_words(before)))
        lasts.append(F.when(there, total - _count_words(after) - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    return F.struct(
        total.cast("long").alias("n_words"),
        places.cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"),
        F.when(_any(words.contains(part) for part in TELLING), words).alias("search"),
    )


def detections(rows: DataFrame) -> DataFrame:
    """``(place, label, priority)`` for each detection that no better one contains.

    ``rows`` has a unique ``place`` and the words to ``search``.
    """
    spark = rows.sparkSession
    rules = spark.createDataFrame(signatures(), "keyword string, label string, priority int, pattern string")
    keywords = F.array(*(F.lit(k) for k in KEYWORDS))
    held = F.explode(F.filter(keywords, lambda k: F.contains(F.col("search"), k))).alias("keyword")
    hits = rows.where("search is not null").select("place", "search", held).join(F.broadcast(rules), "keyword")
    hits = hits.where(F.regexp_like("search", F.col("pattern")))
    spans = hits.select("place", "label", "priority", F.explode(found(F.col("search"), F.col("pattern"))).alias("x"))
    spans = spans.select("place", "label", "priority", "x.start", "x.end")
    order = Window.partitionBy("place").orderBy("start", F.desc("end"), F.desc("priority"), "label")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    for p in (1, 2, 3):
        spans = spans.withColumn(f"reach_{p}", F.max(F.when(F.col("priority") >= p, F.col("end"))).over(earlier))
    reach = F.element_at(F.array("reach_1", "reach_2", "reach_3"), F.col("priority"))
    return spans.where(reach.isNull() | (reach < F.col("end"))).select("place", "label", "priority")


def scanned(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with the license statements found in the text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` of the base phrases; ``base_labels``
    and ``labels`` (base and detected), sorted arrays; ``score``, 0 without any label, else a
    third per level of the strongest statement.  A null text has no words.
    """
    facts = bind(_words(F.coalesce(F.col(text), F.lit(""))), _phrase_facts)
    rows = packed(docs, facts.alias("facts"), F.monotonically_increasing_id().alias("place"), keep=keep)
    rows = saved(rows.select("row", "place", "facts.*"), "licenses")
    detected = detections(rows).groupBy("place").agg(F.collect_set("label").alias("more"), F.max("priority").alias("best"))
    rows = rows.join(detected, "place", "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    level = F.greatest(F.coalesce("best", F.lit(0)), (F.col("n_base") > 0).cast("int"))
    same = {n: F.col(n) for n in ("n_words", "n_base", "first_word", "last_word", "base_labels")}
    return unpacked(rows, **same, labels=labels, score=level / 3)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases, labels and score for every document."""
    found_in = scanned(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
    joined = {n: F.array_join(n, ",") for n in ("base_labels", "labels")}
    return found_in.withColumns(joined)
