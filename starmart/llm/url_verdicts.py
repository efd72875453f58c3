"""URL filter: host and path rules, spread over redirects and canonical links.

Pages that redirect to each other, or name the same canonical address, are one page under several
names.  They are found as connected components, and what a rule says of one name holds for the
names no rule covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import ascii_lower, packed, saved, unpacked
from starmart.operators.graph import connected_components

# (verdict, host, path): holds for the host and its subdomains where the path starts so.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def linked_address(html: Column, url: Column) -> Column:
    """The absolute addresses that a page redirects to or names as canonical, as an array."""
    link = F.regexp_extract(html, r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(
        html, r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh)[^>]*\burl\s*=\s*['\"]?([^\"'\s>]+)", 1
    )
    scheme = F.regexp_extract(url, r"^[^/?#:]*://", 0)
    site = F.regexp_extract(url, r"^[^/?#:]*://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"^[^/?#:]*://[^/?#]*((?:/[^/?#]*)*/)?", 1)
    folder = F.when(folder == "", "/").otherwise(folder)

    def absolute(x: Column) -> Column:
        return (
            F.when(x.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), x)
            .when(x.startswith("//"), F.concat(F.regexp_replace(scheme, "//$", ""), x))
            .when(x.startswith("/"), F.concat(site, x))
            .otherwise(F.concat(site, folder, x))
        )

    return F.transform(F.filter(F.array(link, refresh), lambda x: x != ""), absolute)


def usual_address(url: Column) -> Column:
    """The address without scheme, ``www.`` or ``m.``, fragment, feed marks and closing slash."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    marks = r"(^|&)(?:utm_[^&=]*|ref|fbclid|gclid)=[^&]*"
    query = F.regexp_replace(F.regexp_replace(query, marks, "$1"), "^&+|&+$", "")
    return F.concat(
        F.regexp_replace(host, r"^(?:www|m)\.", ""), F.regexp_replace(path, r"/+$", ""), F.lit("?"), query
    )


def judged_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, url: str = "url", html: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``pages``, or all, with ``host``, ``path``, ``rule`` and ``verdict``.

    A page that a rule fits gets that rule's verdict.  Any other page is allowed if a rule allows
    one of its aliases, else blocked if a rule blocks one, else allowed.  Null and unparsable URLs
    have an empty host and path and no aliases, and are allowed.
    """
    address = F.col("url")
    host, path = host_and_path(address)
    rows = packed(pages, F.col(url).alias("url"), F.col(html).alias("html"), keep=keep)
    rows = rows.select("row", "url", host.alias("host"), path.alias("path"), linked_address(F.col("html"), address).alias("to"))
    rows = rows.withColumn("own", rule_for(F.col("host"), F.col("path"), rules))
    node = F.when(F.col("host") != "", F.xxhash64("url"))
    rows = saved(rows.select("row", "host", "path", "own", "to", node.alias("node"), F.xxhash64(usual_address(address)).alias("usual")), "urls")
    named = rows.where("node is not null")
    targets = named.select("node", F.explode("to").alias("target"))
    edges = named.select(F.col("node").alias("a"), F.col("usual").alias("b")).union(
        targets.select("node", F.xxhash64("target"))
    ).union(targets.select(F.xxhash64("target"), F.xxhash64(usual_address(F.col("target")))))
    groups = connected_components(edges.distinct())
    said = rule_for(*host_and_path(F.col("target")), rules)
    known = named.select("node", F.col("own.verdict").alias("verdict")).union(
        targets.select(F.xxhash64("target"), said["verdict"])
    )
    known = known.where("verdict is not null").distinct()
    spread = F.min("verdict").alias("spread")  # "allow" sorts before "block"
    spread = known.join(groups, "node").groupBy("component").agg(spread)
    open_nodes = groups.join(spread, "component").select("node", "spread")
    judged = rows.join(open_nodes, "node", "left")
    verdict = F.coalesce(F.col("own.verdict"), F.col("spread"), F.lit("allow"))
    return unpacked(judged, host=F.col("host"), path=F.col("path"), rule=F.col("own.name"), verdict=verdict)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict for every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judged_urls(pages, keep=["page_id"]).select("page_id", "host", "path", "rule", "verdict")
