"""Tests that a refresh avoids unnecessary shuffles of ratings and recommendations and keeps ratings sorted by key."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_in_train_split
from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.model.settings import AlsSettings
from reelwise.operators import keyed
from reelwise.plans import nightly, training
from reelwise.plans.promotion import train_and_evaluate_challenger
from reelwise.sources import tables as keyed_tables
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import MOVIES, RATINGS
from tests.comparing import collect_sorted_rows


def capture_plans(monkeypatch, module, name):
    """Patch a function to record the physical plan of its first argument on each call, and return the list of plans."""
    plans, original_func = [], getattr(module, name)

    def record_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_func(df, *args)

    monkeypatch.setattr(module, name, record_plan)
    return plans


def assert_files_hold_separate_ranges(ratings):
    key = F.struct(*RATINGS.key)
    ranges = sorted(
        row[1:]
        for row in ratings.groupBy(F.input_file_name())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    assert len(ranges) > 1 and all(
        prev_max < next_min for (_, prev_max), (next_min, _) in pairwise(ranges)
    )


@pytest.fixture
def model(table):
    return FactorModel(
        table(VECTOR_SCHEMA, [(0, [2.0])]),
        table(VECTOR_SCHEMA, [(0, [1.0]), (1, [2.0])]),
        rank=1,
    )


@pytest.fixture
def ratings(spark):
    return spark.range(200).selectExpr(
        "id div 2 user_id", "id % 2 movie_id", "3F rating", "timestamp(0) rated_at"
    )


def test_recommendation_source_is_added_without_shuffle(
    spark, table, tables, model, configure, monkeypatch, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables.table(RATINGS).create(
        table(RATINGS.schema, [(0, 0, 3.0, None), (1, 1, None, None)])
    )
    tables.table(MOVIES).create(table(MOVIES.schema, [(0, "A", None), (1, "B", None)]))
    store = ModelStore(spark, str(tmp_path / "model"))
    store.save(model)
    # Patched by name: the string must match the name under which keyed_tables imports write_searchable.
    plans = capture_plans(monkeypatch, keyed_tables, "write_searchable")
    nightly.refresh(
        table("user_id string, movie_id string, rating string, epoch_s string", []),
        tables,
        store,
    )
    recommendations = tables.table(nightly.NIGHTLY_RECOMMENDATIONS).read()
    assert collect_sorted_rows(recommendations) == [
        (0, 1, 1, "B", 4.0, "model"),
        (1, 1, 0, "A", 2.0, "average"),
    ]
    assert "MapInArrow" in plans[-1] and "hashpartitioning(user_id" not in plans[-1]


def test_fold_in_finds_new_users_without_shuffling_ratings(
    model, ratings, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = capture_plans(monkeypatch, training, "fit_vectors")
    _, new_users = training.fold_in(model, ratings)
    expected = ratings.filter("user_id > 0").groupBy("user_id").count()
    assert collect_sorted_rows(
        new_users, "user_id", "n_ratings"
    ) == collect_sorted_rows(expected)
    assert "hashpartitioning" not in plans[0]


def test_large_upsert_keeps_table_sorted_by_key(
    tables, ratings, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(keyed_tables, "MAX_BROADCAST_KEYS", 0)
    ratings_table = tables.table(RATINGS)
    ratings_table.create(ratings.filter("user_id < 70"))
    ratings_table.upsert(ratings.filter("user_id >= 50"))
    ratings_table.compact()
    assert collect_sorted_rows(ratings_table.read()) == collect_sorted_rows(ratings)
    assert_files_hold_separate_ranges(ratings_table.read())


def test_challenger_evaluation_keeps_ratings_sorted_by_key(
    spark, model, ratings, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    is_changed = F.col("user_id") < 50
    with ScratchFolder(spark, "contest") as scratch:
        flagged = train_and_evaluate_challenger(
            model, ratings, ratings.filter(is_changed), AlsSettings(1, 1), scratch
        ).ratings
        assert collect_sorted_rows(flagged) == collect_sorted_rows(
            ratings.select(*RATINGS.key, "rating", is_changed & ~is_in_train_split())
        )
        assert_files_hold_separate_ranges(flagged)


@pytest.mark.parametrize("max_broadcast_ids", [0, 1000], ids=["shuffled", "broadcast"])
def test_unmatched_rows_equal_anti_join_for_duplicate_and_null_ids(
    spark, table, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_IDS", max_broadcast_ids)
    df = table("user_id bigint", [(1,), (2,), (2,), (None,)])
    known_ids = table("id bigint", [(1,), (1,), (None,)])
    with ScratchFolder(spark, "unknown") as scratch:
        unmatched = keyed.find_unmatched_rows(df, "user_id", known_ids, scratch)
        assert dict(unmatched.groupBy("user_id").count().collect()) == {2: 2, None: 1}


def test_flag_matches_preserves_duplicates_and_never_matches_null(table):
    df = table("id bigint", [(1,), (1,), (2,), (None,)])
    keys = table("id bigint", [(1,), (1,), (3,), (None,)])
    counts = keyed.flag_matches(df, keys, "is_met").groupBy("id", "is_met").count()
    assert set(map(tuple, counts.collect())) == {
        (1, True, 2),
        (2, False, 1),
        (None, False, 1),
    }
