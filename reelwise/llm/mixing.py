"""Mix sources to target weights using Pareto order sampling (Rosén, 1997), in pure Spark SQL.

If a source's target is 1.3 times its size, every document is included once. The remaining 0.3 is a sample in which
each document has its own inclusion probability p. Given a uniform hash u, documents are ranked by

    (u / (1 - u)) / (p / (1 - p)),

and the lowest ranks are selected until the sample reaches a predetermined size. Unlike Bernoulli sampling, this
closely matches the target even for a small source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.columns import sanitize_text, words
from reelwise.llm.frames import (
    keep,
    lookup,
    unused_column_name,
    with_fields,
    with_prefix_sums,
)

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
type Weigh = Callable[[DataFrame], DataFrame]


def weight_by_name(weights: Mapping[str | None, float], default: float = 0.0) -> Weigh:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> Weigh:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        numbered = with_prefix_sums(flagged, [], ["is_null", "source"], turn=F.lit(1))
        weight = F.lit([float(weight) for weight in weights])[
            F.col("turn") % len(weights)
        ]
        return numbered.withColumn("weight", weight).drop("is_null", "turn")

    return add_weights


def prefer_full_texts(size: Column) -> Column:
    """Return a preference score that is near 0 for fragments, 0.5 at 100 words and near 1 for full articles."""
    return size / (size + 100)


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources.

    A budget of ``volume`` times the total word count is split across sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed. ``prefer`` maps a document's size, or any of its
    columns, to a score from 0 to 1 (0.5 if null) that biases the inclusion probabilities within a source. ``fixed`` is
    the unit of the sample size: ``documents`` uses the rounded sum of the probabilities and meets the target in
    expectation, while ``words`` meets it to within half a document.
    """

    weigh: Weigh
    volume: float = 1.0
    max_copies: int = 2
    prefer: Callable[[Column], Column] = prefer_full_texts
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0


def with_copies(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and the number of ``copies`` to include.

    Null is treated as a regular source. Texts without words have size 0 and are never selected. The random draw is a
    hash of id and text, so reruns are deterministic and duplicates of both get the same result. Only sizes and draws are
    shuffled: the texts are read a second time and compared with their source's rank cutoff.
    """
    unit_col = unused_column_name(docs, "unit")
    plan_col = unused_column_name(docs, "plan")
    with_size = docs.withColumn(unit_col, F.size(words(sanitize_text())).cast("bigint"))
    with_unit = with_size.withColumn(
        unit_col, _sampling_unit(F.col(unit_col), settings)
    )
    units = keep(with_unit.groupBy("source", F.col(unit_col).alias("unit")).count())
    plans = _with_rank_cutoff(
        units, keep(_source_plans(units, settings)), settings.fixed
    )

    with_plan = lookup(
        with_unit, F.col("source"), plans, plan_col, deal_by=F.col("doc_id")
    )
    unit, plan = F.col(unit_col), F.col(plan_col)
    is_sampled = F.coalesce(
        _sampling_rank(unit, plan) <= plan["last_rank"], F.lit(False)
    )
    copies = F.when(
        unit["size"] > 0, plan["certain"] + is_sampled.cast("int")
    ).otherwise(0)
    new_fields = F.struct(
        unit["size"].alias("size"),
        *(plan[name].alias(name) for name in ("source_size", "target")),
    )
    return with_fields(with_plan, new_fields.withField("copies", copies)).drop(
        unit_col, plan_col
    )


def repeat_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return docs.withColumn(
        "copy",
        F.explode(
            F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
        ),
    )


def _sampling_unit(size: Column, settings: MixSettings) -> Column:
    """Build a struct of a document's sampling inputs: size, preference and uniform random draw."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), F.col("doc_id").cast("bigint"), "text"), 12
    )
    preference = F.least(
        F.greatest(F.coalesce(settings.prefer(size), F.lit(0.5)), F.lit(0.0)),
        F.lit(1.0),
    )
    # Decimal sums do not depend on the order of addition, which keeps reruns deterministic.
    decimal_preference = preference.cast("decimal(7, 6)")
    return F.struct(
        size.alias("size"),
        decimal_preference.alias("preference"),
        ((bits + 0.5) / 2.0**52).alias("draw"),
    )


def _sample_contribution(size_measure: str) -> Column:
    """Return how much a sampling unit's rows add to the sample size, in words or documents."""
    size = F.col("unit.size")
    return F.col("count") * (
        size if size_measure == "words" else F.least(size, F.lit(1))
    )


def _source_plans(units: DataFrame, settings: MixSettings) -> DataFrame:
    """Split each source's target into ``certain`` full copies and a ``fraction`` to sample, and compute the sample size."""

    def mean_preference(amount: Column) -> Column:
        return F.try_divide(
            F.sum(amount * F.col("unit.preference")).cast("double"), F.sum(amount)
        )

    n_words = _sample_contribution("words")
    amount = _sample_contribution(settings.fixed)
    sources = units.groupBy("source").agg(
        F.sum(n_words).alias("source_size"),
        mean_preference(n_words).alias("mean_preference"),
        F.struct(
            F.sum(amount).alias("amount"), mean_preference(amount).alias("preference")
        ).alias("whole"),
    )
    weighted = keep(
        settings.weigh(keep(sources)).withColumn(
            "most", F.col("source_size") * settings.max_copies
        )
    )
    target = F.least(
        F.col("most"),
        F.greatest(F.col("weight"), F.lit(0.0))
        * _compute_words_per_weight(weighted, settings.volume),
    )
    rate = F.zeroifnull(F.try_divide(target, F.col("source_size")))
    fields = (
        target.alias("target"),
        F.floor(rate).cast("int").alias("certain"),
        (rate % 1).alias("fraction"),
    )
    plan = F.struct("source_size", "mean_preference", *fields)
    sample_size = F.col("whole.amount") * _inclusion_probability(F.col("whole"), plan)
    return weighted.select(
        F.col("source").alias("key"),
        plan.withField("sample_size", sample_size).alias("value"),
    )


def _compute_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Compute the word budget per unit of weight after redistributing the excess from capped sources.

    Sources reach their caps in order of maximum words per weight. Excluding them in that order raises the rate for the
    rest as long as the excluded source really is capped, and lowers it afterwards, so the maximum rate is the solution.
    """
    max_words, weight = F.col("most"), F.col("weight")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, weight))
    ).first()
    if not total_weight:
        return 0.0
    active_sources = sources.filter(weight > 0).withColumn("dry_at", max_words / weight)
    cumulative = with_prefix_sums(
        active_sources,
        [],
        ["dry_at", "source"],
        words_aside=max_words,
        weight_aside=weight,
    )
    words_per_weight = F.try_divide(
        volume * total_words - F.col("words_aside"),
        total_weight - F.col("weight_aside"),
    )
    return cumulative.agg(F.max(words_per_weight)).first()[0]


def _with_rank_cutoff(
    units: DataFrame, plans: DataFrame, size_measure: str
) -> DataFrame:
    """Add the highest sampled rank to each plan as ``last_rank``, or null if the sample is empty."""
    unit, plan = F.col("unit"), F.col("plan")
    with_plan = lookup(
        units.filter(unit["size"] > 0),
        F.col("source"),
        plans,
        "plan",
        deal_by=unit["draw"],
    )
    ranked = with_plan.filter(plan["fraction"] > 0).select(
        "source",
        _sampling_rank(unit, plan).alias("rank"),
        _sample_contribution(size_measure).alias("amount"),
        "plan.sample_size",
    )
    cumulative = with_prefix_sums(ranked, ["source"], ["rank"], before=F.col("amount"))
    sampled = cumulative.filter(
        F.col("before") + F.col("amount") / 2 <= F.col("sample_size")
    )
    cutoffs = sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))
    joined = plans.join(cutoffs, F.col("key").eqNullSafe(F.col("source")), "left")
    return joined.select(
        "key", F.col("value").withField("last_rank", F.col("last_rank")).alias("value")
    )


def _inclusion_probability(unit: Column, plan: Column) -> Column:
    """Return a probability that increases with preference and whose word-weighted mean is the source's ``fraction``."""
    fraction = plan["fraction"]
    return fraction + F.least(fraction, 1 - fraction) * (
        unit["preference"] - plan["mean_preference"]
    )


def _sampling_rank(unit: Column, plan: Column) -> Column:
    draw = unit["draw"]
    probability = _inclusion_probability(unit, plan)
    return F.try_divide(draw * (1 - probability), (1 - draw) * probability)
