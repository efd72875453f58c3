"""Personal data in texts: fixed patterns, and a classifier for what they cannot describe.

Email and IP addresses, card and phone numbers are found by pattern and check.  Keys, passwords
and identity numbers have no fixed form: candidate strings are voted on by labelling rules
(shape, lists of telling words, context), expectation-maximisation learns how far to trust each
rule, and a classifier trained on the result decides.  Nothing is labelled by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import packed, saved, unpacked
from starmart.llm.spans import found
from starmart.llm.voting import classified, learn_reliabilities, probability, train_classifier

# Each base pattern starts at the first character of its run, or where the last match ended, and
# never gives characters back; its matches are those of the plain pattern, in linear time.
LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = ["email", "ip", "card", "phone"]
ADDED = ["secret", "identity"]

# Strings that may be keys or identity numbers: long runs, groups of digits, and what is assigned to a telling word.
TOLD = (
    "password|passwort|passwd|passcode|pwd|pin|secret|token|key|login|credentials?|passport|passport no|passport no[.]|passport number|ssn|iban"
    "|tax id|account|account no|account no[.]|account number|phone|tel|mobile|fax|cell"
)
ASSIGNED = r"(?<=[:=#][\x20\"']{0,2})"
CANDIDATE = (
    r"(?:(?<![A-Za-z0-9_+/.-])(?:[A-Za-z0-9_+/-]{16,}+=*+|[0-9]{2,}+(?:[\x20./-][0-9A-Z]{2,}+)++)"
    rf"|(?<![^\x20:=#\"']){ASSIGNED}(?<=(?i:{TOLD})\x20{{0,2}}[:=#][\x20\"']{{0,2}})[^\s\"',;]{{4,}}[^\s\"',;.:)])"
)
# The string itself, looked up: how issued keys begin and the most used passwords, and values that say nothing.
KNOWN_STRINGS = r"^(?:AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|sk_live_|rk_live_|xox[abp]-|AIza|eyJ|hf_|npm_)|^(?i:123456\d*|password\d*|qwerty\d*|letmein|iloveyou|abc123|admin123)$"
EMPTY_STRINGS = r"^(?i:required|optional|unknown|example|default|hidden|string|values?|false|undefined|disabled|enabled|forgotten|changed|reset|expired|invalid|missing|wrong)$|^[*x.•_-]+$"
SECRET_WORDS = r"(?i)(?:key|secret|token|passw|passcode|pin[\x20:=]|pwd|credential|auth|bearer|private)"
IDENTITY_WORDS = r"(?i)(?:ssn|social|passport|iban|account|konto|cuenta|compte|tel|phone|mobile|fax|tax id|licen[cs]e no)"
HARMLESS_WORDS = r"(?i)(?:version|isbn|issn|page|vol|figure|chapter|section|sha|commit|checksum|http|www|release)"


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _parts_in_range(text: Column) -> Column:
    number = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.forall(F.split(text, r"\."), lambda p: (F.length(number(p)) < 4) & (F.lpad(number(p), 3, "0") <= "255"))


def base_spans(text: Column) -> Column:
    """Checked matches of the four base patterns as structs ``kind``, ``start``, ``end``."""
    count = lambda x: F.length(_digits(x["text"]))
    kinds = [
        ("email", EMAIL, "@", None),
        ("ip", IP, ".", lambda x: _parts_in_range(x["text"])),
        ("card", CARD, "", lambda x: F.when(count(x).between(16, 19), _luhn(_digits(x["text"]))).otherwise(False)),
        ("phone", PHONE, "+", lambda x: count(x).between(8, 15)),
    ]
    spans = []
    for kind, pattern, sign, check in kinds:
        matches = found(text, pattern)
        matches = F.filter(matches, check) if check else matches
        named = F.transform(matches, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
        spans.append(F.when(text.contains(sign), named).otherwise(F.array()))
    return F.concat(*spans)


def _candidates(text: Column) -> Column:
    """Strings that may be personal, each with the 24 characters before it."""
    return found(text, CANDIDATE, before=24)


def _votes(x: Column) -> dict[str, Column]:
    """What each labelling rule says of a candidate: 1 personal, -1 harmless, 0 cannot tell."""
    text, before = x["text"], x["before"]
    rule = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]") & (F.length(text) >= 20)
    return {
        "shape": rule(mixed | text.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), ~text.rlike("[0-9]")),
        "words": rule(before.rlike(SECRET_WORDS) | before.rlike(IDENTITY_WORDS), before.rlike(HARMLESS_WORDS)),
        "assigned": rule(before.rlike(r"[=:][\x20\"']*$"), before.rlike(r"[A-Za-z,][\x20]$")),
        "listed": rule(text.rlike(KNOWN_STRINGS), text.rlike(EMPTY_STRINGS)),
        "variety": rule(
            F.size(F.array_distinct(F.split(text, ""))) >= 11, F.size(F.array_distinct(F.split(text, ""))) < 6
        ),
    }


def _features(x: Column) -> dict[str, Column]:
    """What the final classifier sees of a candidate."""
    text, before = x["text"], x["before"]
    marks = {
        "long": F.length(text) >= 20,
        "digits": text.rlike("[0-9]"),
        "letters": text.rlike("[A-Za-z]"),
        "path": text.rlike("[/_+].*[/_+]"),
        "assigned": before.rlike(r"[=:][\x20\"']*$"),
        "quoted": before.rlike("[\"']$"),
        "told": before.rlike(SECRET_WORDS) | before.rlike(IDENTITY_WORDS),
        "harmless": before.rlike(HARMLESS_WORDS),
        "known": text.rlike(KNOWN_STRINGS),
        "empty": text.rlike(EMPTY_STRINGS),
    }
    return {name: value.cast("int") for name, value in marks.items()}


# Chances of the votes (-1, 0, 1) on harmless and on personal strings that a rule starts from.
START = ((0.4, 0.5, 0.1), (0.05, 0.35, 0.6))


def personal_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, or all, with ``base`` and ``added`` arrays of spans.

    A span is a struct ``kind``, ``start``, ``end`` in code points, the end exclusive.  ``base`` is
    ordered by kind, then start.  ``added`` spans come from the classifier and never overlap a base
    span.  A null text is empty and has none.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    some = value.rlike("[0-9@]")  # no base span lacks both
    spans = "array<struct<kind:string,start:int,end:int>>"
    strings = "array<struct<start:int,end:int,text:string,before:string>>"
    rows = packed(
        docs,
        F.when(some, base_spans(value)).otherwise(F.array()).cast(spans).alias("base"),
        _candidates(value).cast(strings).alias("open"),
        keep=keep,
    )
    rows = saved(rows, "personal-data")
    free = F.filter("open", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (b["end"] > x["start"])))
    rows = rows.withColumn("open", free)
    each = rows.select(F.explode("open").alias("x"))
    votes, features = _votes(F.col("x")), _features(F.col("x"))
    cast = saved(each.select(*(v.alias(f"v_{n}") for n, v in votes.items()), *(v.alias(f"f_{n}") for n, v in features.items())), "votes")
    trust = learn_reliabilities(cast, {f"v_{n}": START for n in votes}, share=0.3)
    belief = probability(trust, {f"v_{n}": F.col(f"v_{n}") for n in votes})
    weights = train_classifier(cast.withColumn("belief", belief), [f"f_{n}" for n in features])
    chosen = F.filter("open", lambda x: classified(weights, list(_features(x).values())) >= 0.5)
    kind = lambda x: F.when(x["text"].rlike("[a-z]"), "secret").otherwise("identity")
    added = F.transform(chosen, lambda x: F.struct(kind(x).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return unpacked(rows, base=F.col("base"), added=added)


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each personal span of the text replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the first one's name stands for all.  Null texts stay null.
    """
    names = docs.columns
    rows = personal_spans(packed(docs, F.col(text).alias("text")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    whole = F.col("text")

    def step(seen: Column, x: Column) -> Column:
        gap = F.substr(whole, seen["at"] + 1, x["start"] - seen["at"])
        text = F.concat(seen["out"], gap, F.lit("["), F.upper(x["kind"]), F.lit("]"))
        inside = F.struct(seen["out"].alias("out"), F.greatest(seen["at"], x["end"]).alias("at"))
        return F.when(x["start"] < seen["at"], inside).otherwise(F.struct(text.alias("out"), x["end"].alias("at")))

    order = F.array_sort(
        F.transform(F.concat("base", "added"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    )
    clean = F.aggregate(order, start, step, lambda seen: F.concat(seen["out"], F.substr(whole, seen["at"] + 1)))
    clean = F.when(F.size(order) > 0, clean).otherwise(whole)
    return unpacked(rows, **{text: clean}).select(*names)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = personal_spans(docs, keep=["doc_id"])
    of_kind = lambda spans, kind: F.filter(spans, lambda x: x["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    added = [of_kind("added", kind) for kind in ADDED]
    return rows.select(
        "doc_id",
        *(F.size(of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", *added)).alias("spans"),
    )
