"""Test that Pareto sampling yields a fixed sample size and respects unequal inclusion probabilities."""

import pytest
from pyspark.sql import functions as F

from reelwise.llm.mixing import MixSettings, repeat_copies, weight_by_name, with_copies
from reelwise.llm.queries import TRAINING_MIX
from tests.comparing import assert_tables_equal
from tests.llm.samples import CLASHING_COLUMNS


def test_takes_full_copies_then_samples_remainder_by_preference(spark):
    docs = spark.range(12_000).selectExpr(
        "id as doc_id",
        "'two words' as text",
        "array('up', 'down', 'off')[id % 3] as source",
        "id % 2 as is_good",
    )
    settings = MixSettings(
        weight_by_name({"up": 7, "down": 2}),
        volume=0.6,
        prefer=lambda _: F.col("is_good"),
        fixed="documents",
    )
    sampled = repeat_copies(with_copies(docs, settings)).toPandas()
    assert sampled.groupby(["source", "copy"]).size().to_dict() == {
        ("down", 0): 1600,
        ("up", 0): 4000,
        ("up", 1): 1600,
    }
    rates = (sampled.groupby(["source", "is_good"]).size() / 2000).to_dict()
    assert rates == pytest.approx(
        {("down", 0): 0.2, ("down", 1): 0.6, ("up", 0): 1.2, ("up", 1): 1.6}, abs=0.03
    )


def test_mix_is_deterministic_across_partitionings_and_preserves_extra_columns(
    odd_docs, configure
):
    baseline = with_copies(odd_docs, TRAINING_MIX).toArrow()
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 5)
    assert_tables_equal(with_copies(odd_docs.repartition(3), TRAINING_MIX), baseline)
    assert {
        value
        for name in CLASHING_COLUMNS
        if name != "size"
        for value in baseline[name].to_pylist()
    } == {"extra"}
