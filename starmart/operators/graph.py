"""Graph and similarity operators: weighted PageRank by power iteration, connected components,
and similarity or overlap of audiences by exact set joins on the rarest members.

PageRank numbers the nodes and lays their out-edges and ranks out by node once, so that an
iteration moves nothing but the sums per target; the rank of nodes without out-edges is spread
evenly.  Only two numbers per iteration reach Spark's driver (dangling mass and the change), and
each iteration's ranks are written until the next ones are, so that plans stay short.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_ids
from starmart.operators.topk import top_k_per_group
from starmart.session import checkpoint_root, written, written_meanwhile

HUBS = 64  # items with the most members, compared with all others first
WORDS = 4  # 64-bit words of the parity sketch of a member set


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 200) -> DataFrame:
    """Ranks of ``nodes`` (column ``id``) over weighted ``edges`` (src, dst, weight), summing
    to 1; nodes without out-edges spread their rank over all nodes."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = written(with_dense_ids(nodes.select("id").distinct(), "node"), "rank-nodes")
    n = names.count()
    if n == 0:
        return names.select("id", F.lit(0.0).alias("rank"))
    numbered = edges.join(names.toDF("src", "from"), "src").join(names.toDF("dst", "to"), "dst")
    out = numbered.groupBy(F.col("from").alias("node")).agg(
        F.sum("weight").alias("_out"), F.collect_list(F.struct("to", "weight")).alias("_to")
    )
    graph = names.select("node").join(out, "node", "left").repartition(parts, "node").persist(StorageLevel.DISK_ONLY)
    sink = F.col("_out").isNull()
    start = F.lit(1.0 / n)
    ranks = graph.select("node", start.alias("rank"), sink.alias("_sink"))
    dangling = graph.where(sink).count() / n
    base = (1.0 - damping) / n
    with ExitStack() as files:
        for _ in range(max_iter):
            spread = graph.where(~sink).join(ranks.select("node", "rank"), "node")
            share = spread.select((F.col("rank") / F.col("_out")).alias("_share"), F.explode("_to").alias("_e"))
            contrib = share.groupBy(F.col("_e.to").alias("node")).agg(F.sum(F.col("_share") * F.col("_e.weight")).alias("_c"))
            rank = F.lit(base) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.lit(dangling / n))
            new = ranks.join(contrib, "node", "left").select("node", rank.alias("rank"), F.col("rank").alias("_old"), "_sink")
            earlier, before = files.pop_all(), ranks
            ranks = files.enter_context(written_meanwhile(new, "ranks")).repartition(parts, "node").persist()
            change, dangling = ranks.agg(
                F.sum(F.abs(F.col("rank") - F.col("_old"))), F.coalesce(F.sum(F.when(F.col("_sink"), F.col("rank"))), F.lit(0.0))
            ).first()
            before.unpersist()
            earlier.close()
            if change < tol:
                break
        result = written(names.join(ranks, "node").select("id", "rank"), "ranks") if change < tol else None
        ranks.unpersist()
        graph.unpersist()
    if result is None:
        raise ValueError(f"ranks still change by {change} after {max_iter} steps")
    return result


def _parities(member: str) -> list[Column]:
    """Aggregates that sketch a set: each member flips one bit.  Two sketches differ in at most as many
    bits as there are members in only one of the sets."""
    bit = F.pmod(F.xxhash64(member), F.lit(64 * WORDS)).cast("int")
    flip = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    return [F.bit_xor(F.when(F.floor(bit / 64) == w, flip).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in range(WORDS)]


def similar_pairs(members: DataFrame, item: str, member: str, min_members: int, threshold: float) -> DataFrame:
    """Every pair of items (ia < ib) whose member sets have a Jaccard similarity of at least
    ``threshold``, among items with at least ``min_members`` members.

    Members are ordered from rare to frequent.  Two sets as similar as that must share a member
    among the first n - ceil(threshold * n) + 1 of each, so only those select candidates, and very
    active members seldom do.  Pairs whose sizes, or whose sketches of the sets, rule the similarity
    out are skipped as soon as they meet, and the rest are compared exactly."""
    pairs = members.select(F.col(item).alias("i"), F.col(member).alias("m")).dropna().distinct()
    sizes = pairs.groupBy("i").agg(F.count(F.lit(1)).alias("size"), *_parities("m")).where(F.col("size") >= min_members)
    checkpoint_root(members.sparkSession)
    sizes = sizes.checkpoint()
    words = [f"w{w}" for w in range(WORDS)]
    kept = pairs.join(sizes.select("i", "size"), "i").checkpoint()
    often = kept.groupBy("m").agg(F.count(F.lit(1)).alias("often"))
    order = Window.partitionBy("i").orderBy("often", "m")
    first = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - 1e-9) + 1
    prefix = kept.join(often, "m").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= first)
    prefix = prefix.select("i", "m", "size", (F.col("size") - F.col("nth") + 1).alias("left")).join(sizes.select("i", *words), "i")
    a = prefix.select("m", F.col("i").alias("ia"), F.col("size").alias("sa"), F.col("left").alias("la"), *(F.col(w).alias(f"{w}a") for w in words))
    b = prefix.select("m", F.col("i").alias("ib"), F.col("size").alias("sb"), F.col("left").alias("lb"), *(F.col(w).alias(f"{w}b") for w in words))
    alike = F.least("sa", "sb") >= F.lit(threshold) * F.greatest("sa", "sb") - 1e-9
    apart = sum((F.bit_count(F.col(f"{w}a").bitwiseXOR(F.col(f"{w}b"))) for w in words), F.lit(0))
    alike = alike & (apart <= (F.col("sa") + F.col("sb")) * F.lit((1 - threshold) / (1 + threshold)) + 1e-6)
    # the first member that two sets share leaves room for no more common ones than still follow in either
    alike = alike & (F.least("la", "lb") >= (F.col("sa") + F.col("sb")) * F.lit(threshold / (1 + threshold)) - 1e-6)
    candidates = a.join(b, "m").where((F.col("ia") < F.col("ib")) & alike).select("ia", "ib", "sa", "sb").distinct()
    sets = kept.groupBy("i").agg(F.collect_list("m").alias("members"))
    both = candidates.join(sets.toDF("ia", "ma"), "ia").join(sets.toDF("ib", "mb"), "ib")
    inter = both.select("ia", "ib", "sa", "sb", F.size(F.array_intersect("ma", "mb")).alias("inter"))
    jaccard = F.col("inter") / (F.col("sa") + F.col("sb") - F.col("inter"))
    return inter.select("ia", "ib", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node with an edge to another node.

    ``edges`` has two columns ``a`` and ``b`` of one sortable type.  ``component`` is the smallest node
    reachable.  Each step links every node's larger neighbours, then its smaller ones, to the
    smallest node in sight, which turns each component into a star in about log(n) steps.  A step
    is two joins on the node, so a node with very many neighbours is split like any skewed join.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    seen = _digest(links)
    while seen[0]:
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("hi"), F.col("least").alias("lo"))
            .distinct()
            .checkpoint()
        )
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = larger.join(least, "hi").where("lo != least")
        links = (
            moved.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .union(least.select("hi", "least"))
            .distinct()
            .checkpoint()
        )
        before, seen = seen, _digest(links)
        if before == seen:
            break
    return links.toDF("node", "component")


def _digest(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to tell when a step changed nothing."""
    sums = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), sums).first())


def overlap_components(members: DataFrame, item: str, member: str, shared: int, hubs: int = HUBS) -> DataFrame:
    """``(item, component)``: items are linked when at least ``shared`` distinct members belong to both.

    ``component`` is the smallest item reachable.  Null members do not count; an item without links
    is its own component.

    Every item is first compared with the few largest ones, which joins most items into one large
    component.  Links within it cannot change the result, so only items outside it are compared with
    the rest: two items that share enough members also share one besides the ``shared - 1`` most
    frequent members of either, so only the others select candidates, and these are counted exactly.
    """
    checkpoint_root(members.sparkSession)
    rows = members.select(F.col(item).alias("i"), F.col(member).alias("m")).distinct().checkpoint()
    pairs = rows.dropna()
    sizes = pairs.groupBy("i").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= shared)
    pairs = pairs.join(sizes.select("i"), "i", "left_semi").checkpoint()
    largest = sizes.orderBy(F.desc("size"), "i").limit(hubs).select("i")
    centres = pairs.join(F.broadcast(largest), "i", "left_semi").select("m", F.col("i").alias("hub"))
    near = pairs.join(centres, "m").where("i != hub").groupBy("i", "hub").count().where(F.col("count") >= shared)
    near = near.select(F.col("i").alias("a"), F.col("hub").alias("b")).checkpoint()
    groups = connected_components(near)

    main = groups.groupBy("component").count().orderBy(F.desc("count"), "component").limit(1)
    inside = groups.join(F.broadcast(main.select("component")), "component", "left_semi")
    outside = pairs.join(inside.withColumnRenamed("node", "i"), "i", "left_anti")
    often = pairs.groupBy("m").agg(F.count(F.lit(1)).alias("often"))
    ranked = outside.join(often, "m")
    common = top_k_per_group(ranked, ["i"], [F.desc("often"), F.desc("m")], ["m"], shared - 1).select("i", "m")
    rare = outside.join(common, ["i", "m"], "left_anti")
    of_item = groups.select(F.col("node").alias("other"), "component")
    candidates = (
        rare.join(pairs.select("m", F.col("i").alias("other")), "m").where("i != other").select("i", "other").distinct()
        .join(of_item, "other", "left").withColumnRenamed("component", "there")
        .join(of_item.withColumnRenamed("other", "i"), "i", "left")
        .where(~F.coalesce(F.col("there") == F.col("component"), F.lit(False))).select("i", "other")
    )
    both = candidates.join(outside, "i").join(pairs.withColumnRenamed("i", "other"), ["other", "m"])
    far = both.groupBy("i", "other").count().where(F.col("count") >= shared)
    groups = connected_components(near.union(far.select("i", "other")))
    items = rows.select("i").distinct().join(groups.withColumnRenamed("node", "i"), "i", "left")
    return items.select(F.col("i").alias(item), F.coalesce("component", "i").alias("component"))
