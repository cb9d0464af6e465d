"""Host trust and distrust scores from personalised PageRank over the link graph, in pure Spark SQL.

Trust propagates forward from trusted seeds, since good hosts seldom link to bad ones (Gyöngyi et al., VLDB 2004).
Distrust propagates backward from blocked seeds, since hosts control their outgoing links (Krishnan and Raj, 2006).
"""

from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import keep

# Checkpoint interval. A larger value means fewer writes, but more recomputation when an executor is lost.
_STEPS_PER_CHECKPOINT = 5


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.02,
    max_steps: int | None = None,
    links_per_task: int = 100_000,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reached from a seed before the scores converge.

    ``links`` has ``host`` and ``linked_host``; ``seeds`` has ``host`` and ``is_trusted``. Duplicate rows, rows with
    nulls and self-links are dropped. In each step, a host distributes ``damping`` times its score evenly over its
    links, and each seed receives a restart score of ``1 - damping``. Every seed thus contributes a mass of 1, so scores
    are comparable across graph sizes. Dangling hosts propagate nothing.

    The scores have converged when, over five steps, none increases by more than ``tolerance`` times the larger of its
    value and the restart score. This is checked per host, so a small link farm is not missed even in a large graph.

    Both scores share one table, with one join and one partial aggregation per step. Hosts with more than
    ``links_per_task`` links are salted to spread their links across tasks.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "scores settle only with a damping from 0 to below 1 and a positive tolerance"
        )
    pairs = (
        links.select("host", "linked_host")
        .filter(F.col("host") != F.col("linked_host"))
        .distinct()
    )
    both_directions = F.array(
        _make_edge(True, "host", "linked_host"),
        _make_edge(False, "linked_host", "host"),
    )
    edges = keep(pairs.select(F.inline(both_directions)))
    keys = ["is_trusted", "host"]
    degrees = edges.groupBy(*keys).agg(F.count("*").alias("degree"))
    restart_scores = (
        seeds.select(*keys).dropna().distinct().withColumn("score", F.lit(1 - damping))
    )
    base_scores = keep(
        _totals(degrees.unionByName(restart_scores, allowMissingColumns=True))
    )

    n_salts = 8 * links.sparkSession.sparkContext.defaultParallelism
    is_hub = _is_hub(base_scores, links_per_task)
    salted_edges = edges.withColumn(
        "lane", F.when(is_hub, F.pmod(F.hash("receiver"), F.lit(n_salts))).otherwise(0)
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hub, n_salts - 1).otherwise(0))
    )

    exceeds_tolerance = F.col("score") - F.zeroifnull(
        "before"
    ) > tolerance * F.greatest("score", F.lit(1 - damping))
    scores = checkpoint = base_scores
    for step in islice(count(1), max_steps):
        outgoing = (
            scores.filter(F.col("score") > 0)
            .withColumn("lane", all_salts)
            .join(salted_edges, [*keys, "lane"])
        )
        contribution = damping * F.col("score") / F.col("degree")
        incoming = outgoing.select(
            "is_trusted", F.col("receiver").alias("host"), contribution.alias("score")
        )
        partials = incoming.unionByName(base_scores, allowMissingColumns=True)
        if step % _STEPS_PER_CHECKPOINT:
            scores = _totals(partials)
            continue
        partials = partials.unionByName(
            checkpoint.select(*keys, F.col("score").alias("before")),
            allowMissingColumns=True,
        )
        scores = checkpoint = keep(_totals(partials, F.max("before").alias("before")))
        if checkpoint.filter(exceeds_tolerance).isEmpty():
            break

    def sum_scores(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("score"))))

    by_host = scores.filter(F.col("score") > 0).groupBy("host")
    return by_host.agg(
        sum_scores(F.col("is_trusted")).alias("trust"),
        sum_scores(~F.col("is_trusted")).alias("distrust"),
    )


def _make_edge(is_trusted: bool, src_col: str, dst_col: str) -> Column:
    endpoints = F.col(src_col).alias("host"), F.col(dst_col).alias("receiver")
    return F.struct(F.lit(is_trusted).alias("is_trusted"), *endpoints)


def _totals(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    by_host = partials.groupBy("is_trusted", "host")
    return by_host.agg(
        F.sum("score").alias("score"), F.max("degree").alias("degree"), *extra_aggs
    )


def _is_hub(degrees: DataFrame, min_degree: int, max_hubs: int = 1000) -> Column:
    """Check whether ``host`` is a high-degree hub. Hosts outside the top 1000 have under 0.1% of links and need no salt."""
    hubs = (
        degrees.filter(F.col("degree") > min_degree)
        .orderBy(F.desc("degree"))
        .select("host")
        .take(max_hubs)
    )
    return F.col("host").isin([hub.host for hub in hubs])
