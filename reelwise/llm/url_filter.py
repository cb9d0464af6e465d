"""Allowing or blocking pages by their address, in Spark SQL alone.

Written rules decide the pages that they fit, and provide the seeds from which trust and distrust spread over the links
between hosts. Every other page gets the verdict of its host.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.columns import ascii_lower
from reelwise.llm.frames import keep, lookup, unused_column_name, with_fields
from reelwise.llm.link_rank import propagate_trust

# Words that mark a host as gambling, adult or spam when they stand between the dots and hyphens of its name.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""
)


class UrlRule(NamedTuple):
    """A verdict for the pages of a host and of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """The rules, and the threshold for hosts.

    A host is blocked if it is a blocked seed, or if its distrust reaches both ``min_distrust`` and ``distrust_ratio``
    times its trust. A trusted seed is allowed, and so is a host that no seed reaches.
    """

    rules: Sequence[UrlRule]
    blocked_words: Sequence[str] = BLOCKED_WORDS
    min_distrust: float = 0.05
    distrust_ratio: float = 4.0


def judge_pages(
    pages: DataFrame,
    policy: UrlPolicy,
    links: DataFrame | None = None,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` to rows with a ``url``.

    The links are those in the pages' ``html`` unless others are given. ``listed`` holds any number of further seeds
    as ``host`` and ``is_trusted``. A url that is null or lacks ``://`` has an empty host and path, and is allowed.
    Repeated pages stay repeated and weigh no more than one.

    ``host`` and ``rule`` describe the url as it is written. Where no rule fits that, the verdict is that of the same
    path on the ``bare_host``, so that a port or a user name does not get a page past the filter.
    """
    site = normalize_host(F.col("host"))
    by_rule = F.coalesce(
        "verdict", _longest_matching_rule(site, F.col("path"), policy.rules)["verdict"]
    )
    ruled = with_rules(pages, policy.rules).withColumn("verdict", by_rule)
    seeds = seed_hosts(ruled.withColumn("host", site), policy)
    if listed is not None:
        seeds = seeds.union(listed.select(ascii_lower(F.col("host")), "is_trusted"))
    hosts = judge_hosts(host_links(pages) if links is None else links, seeds, policy)
    table = hosts.select(
        F.col("host").alias("key"),
        F.struct("trust", "distrust", "verdict").alias("value"),
    )
    name = unused_column_name(ruled, "of_host")
    of_host = F.col(name)
    verdict = F.coalesce("verdict", of_host["verdict"], F.lit("allow")).alias("verdict")
    added = F.struct(
        verdict,
        *(F.zeroifnull(of_host[score]).alias(score) for score in ("trust", "distrust")),
    )
    deal_by = F.hash("url", F.spark_partition_id())
    return with_fields(lookup(ruled, site, table, name, deal_by), added).drop(name)


def with_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path``, and the longest ``rule`` that fits with its ``verdict``, or nulls if none does."""
    path = F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, 2)
    located = pages.withColumns({"host": extract_host(F.col("url")), "path": path})
    return with_fields(
        located, _longest_matching_rule(F.col("host"), F.col("path"), rules)
    )


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def normalize_host(host: Column) -> Column:
    """The host without a user name, a port or a final dot, none of which makes it another site."""
    return F.regexp_replace(
        F.substring_index(host, "@", -1), r"(?:\.?:[0-9]*+|\.)\z", ""
    )


def host_links(pages: DataFrame) -> DataFrame:
    """``host`` and ``linked_host`` for the anchors in each page's ``html``. Relative links and null pages give none."""
    named = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)))
    found = pages.select(
        extract_host(F.col("url")).alias("host"), F.explode(named).alias("linked_host")
    )
    return found.filter(F.col("host") != "").withColumn(
        "linked_host", ascii_lower(F.col("linked_host"))
    )


def seed_hosts(ruled: DataFrame, policy: UrlPolicy) -> DataFrame:
    """The seeds among the crawled hosts: those blocked by name, and as trusted any other with an allowed page."""
    hosts = ruled.groupBy("host").agg(
        F.bool_or(F.col("verdict") == "allow").alias("has_allowed_page")
    )
    named = hosts.withColumn("is_trusted", ~_is_blocked_by_name(policy))
    return named.filter(F.col("has_allowed_page") | ~F.col("is_trusted")).select(
        "host", "is_trusted"
    )


def judge_hosts(links: DataFrame, seeds: DataFrame, policy: UrlPolicy) -> DataFrame:
    """``trust``, ``distrust`` and ``verdict`` for every seed and every ``host`` that a seed reaches.

    Linked hosts that are blocked by name are seeds too, even if none of their pages was crawled. A host that is
    given as both kinds of seed counts as blocked. Every name stands for its ``bare_host``.
    """
    host, linked_host = (
        normalize_host(F.col(name)).alias(name) for name in ("host", "linked_host")
    )
    links = keep(links.select(host, linked_host).distinct())
    linked = links.select(
        F.col("linked_host").alias("host"), F.lit(False).alias("is_trusted")
    )
    all_seeds = seeds.select(host, "is_trusted").union(
        linked.filter(_is_blocked_by_name(policy))
    )
    seeds = keep(
        all_seeds.dropna()
        .groupBy("host")
        .agg(F.bool_and("is_trusted").alias("is_trusted"))
    )
    limit = F.greatest(
        F.lit(policy.min_distrust), policy.distrust_ratio * F.col("trust")
    )
    verdict = F.when(
        F.coalesce("is_trusted", F.col("distrust") < limit), "allow"
    ).otherwise("block")
    scores = propagate_trust(links, seeds).withColumns(
        {name: F.round(name, 9) for name in ("trust", "distrust")}
    )
    return scores.join(seeds, "host", "left").select(
        "host", "trust", "distrust", verdict.alias("verdict")
    )


def _is_blocked_by_name(policy: UrlPolicy) -> Column:
    """Whether a rule blocks the front page of ``host``, or its name holds a blocked word."""
    by_rule = _longest_matching_rule(F.col("host"), F.lit("/"), policy.rules)[
        "verdict"
    ].eqNullSafe("block")
    if not policy.blocked_words:
        return by_rule
    return by_rule | F.col("host").rlike(
        rf"(?<![^.-])(?:{'|'.join(map(re.escape, policy.blocked_words))})(?![^.-])"
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """The fitting rule with the most characters in host and path; of two as long, the one that blocks."""

    def if_fitting(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return F.when(
            fits,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
        reverse=True,
    )
    return F.coalesce(
        *map(if_fitting, ordered),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
