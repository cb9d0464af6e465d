"""Tests for gradient-boosted trees and the quality classifier built on them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.boosting import BoostingSettings, Forest, fit_forest
from reelwise.llm.quality_classifier import (
    FEATURE_NAMES,
    extract_features,
    fit_classifier,
    with_quality_score,
)
from tests.llm.samples import make_junk_text, make_prose


@pytest.fixture(scope="module")
def chessboard():
    """Return the held-out features and labels of an XOR dataset, and a forest trained on the other half."""
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(float)
    return (
        features[2000:],
        labels[2000:],
        fit_forest(features[:2000], labels[:2000], BoostingSettings(feature_share=1)),
    )


def test_forest_learns_feature_interaction_and_round_trips_through_json(chessboard):
    features, labels, forest = chessboard
    assert np.mean((forest.margins(features) > 0) == labels) > 0.97
    assert (
        Forest.from_json(forest.to_json()).margins(features).tolist()
        == forest.margins(features).tolist()
    )


def test_numpy_and_sql_margins_match_recursive_tree_traversal(chessboard, table):
    features, _, forest = chessboard

    def traverse(row, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + (row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    expected = [
        forest.bias + sum(traverse(row, tree) for tree in range(len(forest.leaves)))
        for row in features[:50]
    ]
    sql_margins = table("row array<double>", zip(features[:50].tolist())).select(
        forest.margin_column(F.col("row"))
    )
    assert forest.margins(features[:50]) == pytest.approx(expected)
    assert [margin for (margin,) in sql_margins.collect()] == pytest.approx(expected)


def test_extracts_features_from_empty_and_short_text():
    features = extract_features(pa.array(["", "Ab ab!\nAb ab!\n🎬🎬🎬 1"]))
    empty_features, short_features = (
        dict(zip(FEATURE_NAMES, row, strict=True)) for row in features
    )
    assert set(empty_features.values()) == {0}
    expected = {
        "upper_share": 2 / 19,
        "symbol_share": 3 / 19,
        "top_word_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: short_features[name] for name in expected} == pytest.approx(expected)


def test_classifier_generalizes_from_capped_sample_using_only_text(table):
    rows = [
        (seed, make_junk_text(seed, 80) if seed % 4 == 0 else make_prose(seed, 80))
        for seed in range(400)
    ]
    docs = table("doc_id bigint, text string", rows)
    labels = docs.filter("doc_id < 300").selectExpr(
        "doc_id", "int(doc_id % 4 != 0) as quality"
    )
    forest = fit_classifier(docs, labels, max_rows=150)
    scores = [
        row.score
        for row in with_quality_score(
            docs.withColumn("doc_id", F.lit(None)), forest
        ).collect()
    ]
    assert [score >= 0.3 for score in scores[300:]] == [
        seed % 4 != 0 for seed in range(300, 400)
    ]


def test_held_out_labels_do_not_leak_into_training(spark, odd_docs, corpora, tmp_path):
    labels = spark.read.parquet(f"{corpora['odd']}/labels.parquet")
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model, flipped_model = (
        queries.train_quality_classifier(spark, odd_docs, path)
        for path in (corpora["odd"], str(tmp_path))
    )
    assert baseline_model.to_json() == flipped_model.to_json()
