"""Main text of web pages by templates deduced from pages of the same host.

Tokens are a page's block elements, told apart by the elements around them, and its runs of text.  Tokens
that occur equally often on every page of a host form an equivalence class: they come from one piece of its
template.  The class of the whole page is the template's frame.  Its text is the host's own, such as notices
repeated in every article, as far as it stands in the frame's order; what lies between is slots.  The slot
that holds the article is chosen per host, and parts of it that are named as something else are left out.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import packed, saved, unpacked
from starmart.llm.url_verdicts import host_and_path

# Elements without an end tag, and elements inside a line.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Elements that a start tag ends if they are open, and those that keep it from looking further up.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Elements that are never part of an article, and nouns in class, id or role that name such parts.
ASIDE = set("nav footer aside form menu dialog button select label fieldset head".split())
NOUNS = (
    "ads?|adverts?|advertisements?|advertising|banner|sponsors?|sponsored|promos?|promotions?|nav|navbar|navigation|menu|menubar|breadcrumbs?|header"
    "|footer|sidebar|aside|widgets?|cookies?|consent|notices?|alerts?|popup|modal|newsletter|subscribe|subscription|share|sharing|social|related"
    "|comments?|respond|disqus|replies|complementary|contentinfo|search"
)
PLACES = "wrap|wrapper|container|box|area|section|list|inner|block|bar|links|buttons?|thread|form|unit|slot"
# The noun ends the name, but for words of place and numbers; states (has-sidebar) and an article's own parts don't count.
ASIDE_NAME = re.compile(
    rf"(?!(?:has|no|with|without|is|article|post|entry|story|main|content)[_-](?!.*comments?\b))(?:.*[_-])?(?:{NOUNS})(?:[_-]?(?:{PLACES}|[0-9]+))*", re.I
)
MAIN_NAMES = {"main", "article"}
FRAME = {"nav", "footer", "article", "main", "h1"}  # a form around any of these holds the whole page
CONTAINERS = [*MAIN_NAMES, "html", "body", "div", "section", "center"]
ATTRIBUTES = r"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+)*+"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg|math|iframe|object|canvas)\b{ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<[!?][^>]*>|</?([a-zA-Z][^\s/>]*)({ATTRIBUTES})>",
    re.S | re.I,
)
NAMED = re.compile(r"(?<![^\s/\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MIN_PAGES = 3  # a template's tokens occur on this many pages
MIN_SHARE = 0.9  # of a host's text, that its article slot holds


def _hashed(*parts: object) -> int:
    return xxhash.xxh64_intdigest(repr(parts)) - (1 << 63)


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the runs of text in them."""

    names: list[str] = field(default_factory=lambda: [""])
    slots: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    asides: list[bool] = field(default_factory=lambda: [False])
    runs: list[tuple[int, str]] = field(default_factory=list)

    def within(self, chosen: list[bool]) -> list[bool]:
        """Whether each element is, or lies in, a chosen one."""
        inside = chosen[:]
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parents[i]]
        return inside


def parsed(html: str) -> Page:
    """The block structure of a page.  A run of text ends where a block element starts or ends.

    Elements whose end tag may be left out end as in browsers, and end tags close what they name,
    however many unclosed elements lie within."""
    page, stack, counts = Page(), [0], Counter()
    pieces: list[str] = []
    at = 0

    def close_run() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            page.runs.append((stack[-1], text))

    def end(names: set[str], barrier: set[str] = frozenset()) -> None:
        if not any(counts[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            name = page.names[stack[i]]
            if name in names:
                counts.subtract(page.names[x] for x in stack[i:])
                del stack[i:]
                return
            if name in barrier:
                return

    for tag in MARKUP.finditer(html):
        pieces.append(entities.unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in INLINE:
            pieces.append(" " if name == "br" else "")
            continue
        close_run()
        if html.startswith("</", tag.start()):
            end({name})
            continue
        if page.names[stack[-1]] == "p":
            end({"p"})
        if name in ENDS:
            end(*ENDS[name])
        marks = " ".join("".join(m) for m in NAMED.findall(tag[3] or "")).split()
        aside = name in ASIDE or any(map(ASIDE_NAME.fullmatch, marks)) or name == "header" and not (counts["article"] or counts["main"])
        aside = aside and name not in ("html", "body", "main") and not MAIN_NAMES.intersection(marks)
        aside = aside and (name != "article" or counts["article"] > 0)  # articles in an article are comments, if named so
        parent = stack[-1]
        page.names.append(name)
        page.slots.append(_hashed(page.slots[parent], name, [re.sub(r"\d+", "", mark) for mark in marks]))
        page.parents.append(parent)
        page.depths.append(page.depths[parent] + 1)
        page.asides.append(aside)
        if name not in VOID:
            stack.append(len(page.names) - 1)
            counts[name] += 1
    pieces.append(entities.unescape(html[at:]))
    close_run()
    _mark_asides(page)
    return page


def _mark_asides(page: Page) -> None:
    """Leave out what lies in asides.  A form around the page's frame is none."""
    framed = [name in FRAME for name in page.names]
    for i in range(len(framed) - 1, 0, -1):
        if framed[i]:
            framed[page.parents[i]] = True
    marked = [aside and not (name == "form" and frame) for aside, name, frame in zip(page.asides, page.names, framed)]
    page.asides = page.within(marked)


def _text_token(page: Page, run: tuple[int, str]) -> int:
    return _hashed(page.slots[run[0]], run[1])


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each token of each page: a mark of how often it occurs, where, and how much article text it holds."""
    for batch in batches:
        rows = []
        for place, host, html in zip(batch["place"], batch["host"], batch["html"]):
            page = parsed(html)
            held = [0] * len(page.names)
            for i, text in page.runs:
                held[i] += 0 if page.asides[i] else len(text)
            for i in range(len(held) - 1, 0, -1):
                held[page.parents[i]] += held[i]
            tokens: dict[int, list] = {}
            for i, slot in enumerate(page.slots):
                token = tokens.setdefault(slot, [0, page.names[i], page.depths[i], 0, 0])
                token[0] += 1
                token[3] += held[i]
            for at, run in enumerate(page.runs, 1):
                if not page.asides[run[0]]:
                    tokens.setdefault(_text_token(page, run), [0, "#text", 0, 0, at])[0] += 1
            rows += [(host, slot, xxhash.xxh64_intdigest(f"{place}:{n}") >> 28, *rest) for slot, (n, *rest) in tokens.items()]
        yield pd.DataFrame(rows, columns=["host", "slot", "mark", "name", "depth", "held", "at"])


def templates(pages: DataFrame) -> DataFrame:
    """``(host, article, texts)``: the slot that holds the articles, and the frame's own text tokens in order.

    ``pages`` has ``place`` (unique), ``host`` and ``html``.  The sum of a token's marks stands for its
    occurrence vector, so classes form by aggregation and no host's pages ever meet in a task.
    """
    kinds = "host string, slot bigint, mark bigint, name string, depth int, held bigint, at int"
    tokens = pages.mapInPandas(_tokens, kinds).groupBy("host", "slot").agg(
        F.sum(F.col("mark").cast("decimal(38,0)")).alias("vector"), F.count("*").alias("pages"), F.sum("held").alias("held"),
        F.any_value("name").alias("name"), F.any_value("depth").alias("depth"), F.avg("at").alias("at"),
    )
    tokens = saved(tokens.where(F.col("pages") >= MIN_PAGES), "page-tokens")
    frame = tokens.where("slot = 0").select("host", F.col("vector").alias("frame"), F.col("held").alias("whole"))
    tokens = tokens.join(frame, "host")
    rank = F.struct(F.col("name").isin(*MAIN_NAMES).alias("named"), "depth", "held", "slot")
    fits = F.col("name").isin(CONTAINERS) & (F.col("held") > 0) & (F.col("held") >= MIN_SHARE * F.col("whole"))
    own = (F.col("name") == "#text") & (F.col("vector") == F.col("frame"))
    return tokens.where(fits | own).groupBy("host").agg(
        F.max(F.when(fits, rank))["slot"].alias("article"),
        F.sort_array(F.collect_list(F.when(own, F.struct("at", "slot"))))["slot"].alias("texts"),
    )


def _in_order(places: list[int]) -> set[int]:
    """Indexes of a longest rising part of ``places``."""
    ends: list[int] = []
    last: list[int] = []
    before = []
    for i, place in enumerate(places):
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
        last[at : at + 1] = [i]
        before.append(last[at - 1] if at else -1)
    found, i = set(), last[-1] if last else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


def main_text(html: str, article: int | None = None, texts: list[int] | None = None) -> str:
    """The blocks of the article, one a line.

    A page without the host's article slot is taken by its own elements: those named as an article
    if there are any, else all of it.  ``texts`` are the template's own, left out where they stand in order,
    unless nothing else is left: then the host's pages are copies of one another.
    """
    page = parsed(html)
    runs = [run for run in page.runs if not page.asides[run[0]]]
    if texts:
        order = {token: i for i, token in enumerate(texts)}
        framed = [(i, order[token]) for i, token in enumerate(_text_token(page, run) for run in runs) if token in order]
        kept = _in_order([place for _, place in framed])
        gone = {framed[k][0] for k in kept}
        runs = [run for i, run in enumerate(runs) if i not in gone] or runs
    for chosen in ([slot == article for slot in page.slots], [name in MAIN_NAMES for name in page.names]):
        inside = page.within(chosen)
        if any(inside[i] for i, _ in runs):
            runs = [run for run in runs if inside[run[0]]]
            break
    return "\n".join(text for _, text in runs)


def extracted(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages``, or all but ``html``, with the page's main ``text``.

    Null and empty pages have an empty text.  Pages with a null URL form a host of their own.
    """
    keep = keep or [name for name in pages.columns if name != html]
    rows = packed(pages, host_and_path(F.col(url))[0].alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"), keep=keep)
    found = saved(templates(rows.select("host", "html", F.xxhash64("row", "html").alias("place"))), "page-templates")
    rows = rows.join(found, "host", "left").select("row", "html", "article", "texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(*(batch.column(i) for i in (1, 2, 3)))
            texts = pa.array([main_text(*(x.as_py() for x in values)) for values in inputs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["row", "text"])

    schema = rows.select("row", F.lit("").alias("text")).schema
    return unpacked(rows.mapInArrow(run, schema), text=F.col("text"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = extracted(spark.read.parquet(f"{root}/pages.parquet"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
