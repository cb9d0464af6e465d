"""Tests for quantile sketches and adaptive per-group quality thresholds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.llm import quality_rules, quantile_sketch
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.samples import CLASHING_COLUMNS, DOCUMENT_SCHEMA, make_prose


def test_merged_sketches_match_single_sketch_and_meet_error_bound(table):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 2700).tolist()
    df = table(
        "key int, day int, value double",
        [(1, i % 7, value) for i, value in enumerate([*values, None])],
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["key", "day"], F.col("value")), ["key"]
    )
    assert_tables_equal(
        merged, quantile_sketch.build_sketches(df, ["key"], F.col("value"))
    )
    quantiles = {"zero": 0.05, "quartile": 0.25, "median": 0.5, "top": 1.0}
    _, n_values, *estimates = quantile_sketch.quantiles(
        merged, ["key"], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert (n_values, estimates) == (
        3000,
        pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR),
    )


def test_thresholds_are_per_group_with_language_and_corpus_fallbacks(table):
    def make_tabular_text(seed):
        return make_prose(seed, 60).replace(" ", " | ")

    rows = [(seed, make_prose(seed, 60), "en", "news") for seed in range(400)]
    rows += [
        (seed, make_tabular_text(seed), "en", "tables") for seed in range(400, 510)
    ]
    rows += [
        (-1, make_tabular_text(0), "en", "news"),
        (-2, make_tabular_text(0), "en", "tables"),
        (-3, make_tabular_text(0), "en", "tiny"),
    ]
    rows += [(-4, make_tabular_text(0), None, None)]
    evaluated = quality_rules.apply_rules(table(DOCUMENT_SCHEMA, rows))
    assert collect_sorted_rows(evaluated.filter("not kept"), "doc_id") == [
        (-4,),
        (-3,),
        (-1,),
    ]
    threshold_levels = (
        quality_rules.limits(quality_rules.sketch_measures(evaluated))
        .select("source", "basis")
        .distinct()
    )
    assert collect_sorted_rows(threshold_levels) == [
        (None, "corpus"),
        ("news", "group"),
        ("tables", "group"),
        ("tiny", "language"),
    ]


def test_heavy_duplication_does_not_tighten_thresholds(table):
    rows = [
        (seed, make_prose(seed if seed < 100 else 0, 80), "en", "hot")
        for seed in range(600)
    ]
    assert (
        quality_rules.apply_rules(table(DOCUMENT_SCHEMA, rows))
        .filter("not kept")
        .isEmpty()
    )


def test_quality_metrics_preserve_other_columns(odd_docs):
    assert {
        row[name]
        for row in quality_rules.with_quality_metrics(odd_docs).collect()
        for name in CLASHING_COLUMNS
    } == {"extra"}


def test_filter_with_precomputed_thresholds_matches_apply_rules_and_preserves_columns(
    odd_docs,
):
    evaluated = quality_rules.apply_rules(odd_docs)
    filtered = quality_rules.filter_by_quality_rules(
        odd_docs, quality_rules.limits(quality_rules.sketch_measures(evaluated))
    )
    assert filtered.columns == odd_docs.columns
    assert collect_sorted_rows(filtered, "doc_id") == collect_sorted_rows(
        evaluated.filter("kept"), "doc_id"
    )


def test_rejects_text_with_every_word_doubled_even_without_repeated_ngrams(table):
    # Synthetic texts: one deliberately corrupted, and one with a legitimately doubled word.
    doubled_text = " ".join(f"{word} {word}" for word in make_prose(0, 30).split())
    texts = [
        doubled_text,
        f"{make_prose(1, 12)} had had",
        *(make_prose(seed, 60) for seed in range(2, 200)),
    ]
    evaluated = quality_rules.apply_rules(
        table(
            DOCUMENT_SCHEMA,
            [(doc_id, text, "en", "news") for doc_id, text in enumerate(texts)],
        )
    )
    rejected = evaluated.filter("not kept").select(
        "doc_id", "base_failed", "n_doubled_words", "failed_rules"
    )
    assert [tuple(row) for row in rejected.collect()] == [
        (0, False, 30, ["doubled_words"])
    ]


def test_counts_match_reference_when_ngrams_differ_only_in_last_word(table):
    texts = [
        " ".join(random.Random(seed).choices(["a", "É#", "漢1"], k=seed % 40))
        for seed in range(400)
    ]
    for row in quality_rules.with_quality_metrics(
        table("text string", zip(texts))
    ).collect():
        words = row.text.split()
        ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
        repeated_positions = {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for k in range(5)
        }
        assert (row.n_repeat_words, row.n_letters) == (
            len(repeated_positions),
            len(words),
        )
        assert row.n_capitals == row.n_symbols == words.count("É#")
