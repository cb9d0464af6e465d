"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from reelwise.model import factors
from reelwise.model.factors import FactorModel
from reelwise.operators import keyed
from reelwise.plans import activity, evaluation, scoring
from reelwise.plans.recommending import top_movies, top_movies_by_method
from reelwise.queries import recommending
from reelwise.session import RECOMMENDED_SETTINGS, cached
from reelwise.sources.tables import RATINGS
from tests.comparing import assert_tables_equal


def largest_share(rows):
    partition_sizes = [
        n for _, n in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_final_plan(rows):
        rows.collect()
        capsys.readouterr()
        rows.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def as_if_large(configure):
    """Apply the recommended settings and lower the size thresholds so Spark treats a few thousand rows as large."""
    for name, value in RECOMMENDED_SETTINGS.items():
        configure(name, value)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 32)


@pytest.fixture
def skewed(spark):
    """Return skewed ratings where one user accounts for a third of the rows and one movie for another third."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as user_id",
        "if(id % 3 = 1, 0, id) as movie_id",
        "float(id % 5 + 1) as rating",
        "timestamp_seconds(id) as rated_at",
    )


@pytest.mark.usefixtures("as_if_large")
def test_scoring_uses_skew_joins_for_hot_user_and_hot_movie(spark, skewed, plan_of):
    vectors = (
        spark.range(30_000).selectExpr("id", "array(1F, 2F) as features").repartition(3)
    )
    model = FactorModel(vectors, vectors, rank=2)
    for result in (
        scoring.score_with_status(skewed, model),
        evaluation.error_per_activity_band(model, skewed),
    ):
        assert plan_of(result).count("skew=true") == 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("cold_start", ["drop", "keep"])
def test_salting_balances_partitions_and_preserves_scores(
    spark, skewed, configure, monkeypatch, cold_start
):
    configure("spark.sql.adaptive.enabled", "false")
    vectors = spark.range(20_000).selectExpr("id", "array(float(id), 2F) as features")
    model = FactorModel(vectors, vectors, rank=2)
    duplicates = spark.range(0, 16_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 7, null) as user_id", "7 as movie_id"
    )
    pairs = skewed.select(duplicates.columns).union(duplicates)
    unsalted = model.score(pairs, cold_start)
    monkeypatch.setattr(factors, "SMALL_VECTOR_BYTES", 0)
    salted = model.score(pairs, cold_start)
    assert_tables_equal(salted, unsalted)
    assert largest_share(salted) < 0.1 < 0.25 < largest_share(unsalted)


@pytest.mark.usefixtures("as_if_large")
def test_batch_scoring_does_not_shuffle_cached_vectors(
    spark, skewed, plan_of, monkeypatch
):
    monkeypatch.setattr(factors, "SMALL_VECTOR_BYTES", 0)
    vectors = spark.range(30_000).selectExpr("id", "array(1F, 2F) as features")
    model = FactorModel(vectors, vectors, rank=2).arranged()
    with cached(model.users):
        model.users.count()
        plan_above_scan, scan_node, _ = plan_of(
            model.for_batch(skewed).users
        ).partition("InMemoryTableScan")
        assert (
            scan_node
            and "Join" in plan_above_scan
            and not re.search("Exchange|Sort ", plan_above_scan)
        )
        assert model.for_batch(skewed).score(skewed).count() == 30_000


@pytest.mark.usefixtures("as_if_large")
def test_explain_unscored_salts_hot_user_and_skips_join_for_malformed_messages(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(factors, "SMALL_VECTOR_BYTES", 0)
    payload = "if(id % 3 = 0, 'unreadable', to_json(named_struct('user_id', if(id % 3 = 1, 7, id), 'movie_id', id)))"
    messages = spark.range(0, 30_000, 1, 8).selectExpr(
        "id as msg_offset", f"{payload} as msg_value"
    )
    vectors = spark.range(100, 30_000).selectExpr("id", "array(1F) as features")
    movies = spark.range(30_000).selectExpr(
        "id as movie_id", "'T' as title", "array('A') as genres"
    )
    joined_dfs = []
    original_join = factors.salted_join
    monkeypatch.setattr(
        factors,
        "salted_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    unscored = scoring.explain_unscored(
        messages, FactorModel(vectors, vectors, rank=1), movies
    )
    assert dict(unscored.groupBy("reason").count().collect()) == {
        "malformed": 10_000,
        "cold_user": 10_033,
    }
    assert (
        joined_dfs[0].count() == 20_000
        and max(map(largest_share, [*joined_dfs, unscored])) < 0.1
    )


@pytest.mark.usefixtures("as_if_large")
def test_rating_documents_uses_skew_join_for_hot_user_movie_pair(
    spark, skewed, plan_of
):
    tags = skewed.selectExpr(
        "user_id",
        "if(user_id = 0, 0, movie_id) as movie_id",
        "md5(string(rated_at)) as tag_text",
    )
    movies = spark.range(30_000).selectExpr(
        "id as movie_id", "'T' as title", "array('A') as genres"
    )
    assert re.search(
        r"skew=true\) \[user_id#\w+, movie_id",
        plan_of(activity.rating_documents(skewed, tags, movies)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_uses_skew_join_for_hot_user(skewed, tables, plan_of):
    tables.table(RATINGS).create(skewed)
    assert "skew=true" in plan_of(
        tables.table(RATINGS).lookup(skewed.select("user_id"))
    )


def test_top_movies_by_method_matches_per_model_results_in_single_pass(spark, plan_of):
    def make_vectors(n_ids, rank):
        values = (
            F.pmod(F.xxhash64("id", F.lit(rank), F.lit(n_ids + dim)), F.lit(9)) - 4
            for dim in range(rank)
        )
        return spark.range(n_ids).select(
            "id", F.array(*values).cast("array<float>").alias("features")
        )

    models = {
        str(rank): FactorModel(
            make_vectors(20 + rank, rank), make_vectors(9 + rank, rank), rank
        )
        for rank in (3, 1, 2)
    }
    seen = spark.range(5, 30).selectExpr("id as user_id", "id % 7 as movie_id")
    recommendations = top_movies_by_method(models, users=seen, k=4, seen=seen)
    assert plan_of(recommendations).count("MapInArrow") == 1
    for method, model in models.items():
        expected = top_movies(model, 4, users=seen.filter("user_id <= 20"), seen=seen)
        assert_tables_equal(
            recommendations.filter(F.col("method") == method).drop("method"), expected
        )


def test_small_lookup_in_large_table_uses_predicate_pushdown(
    skewed, table, tables, plan_of, monkeypatch
):
    monkeypatch.setattr(keyed, "LARGE_TABLE_BYTES", 0)
    ratings = tables.table(RATINGS)
    ratings.create(skewed)
    small_df = ratings.lookup(table("user_id bigint", zip(range(1, 31))))
    large_df = ratings.lookup(skewed.select("user_id"))
    assert "In(user_id" in plan_of(small_df) and "In(user_id" not in plan_of(large_df)
    assert (small_df.count(), large_df.count()) == (20, 30_000)


def test_unchanged_rows_are_read_without_shuffle(skewed, tables, plan_of):
    ratings = tables.table(RATINGS)
    ratings.create(skewed)
    ratings.upsert(skewed.filter("user_id = 5"))
    plan_prefix, anti_join, _ = plan_of(ratings.read()).partition("LeftAnti")
    assert (
        anti_join
        and "BroadcastHashJoin" in plan_prefix
        and "Exchange" not in plan_prefix
    )


def test_single_user_filter_is_pushed_down_to_both_scans(spark, snapshots, plan_of):
    plan = plan_of(recommending.recommend_one_user(spark, snapshots["odd"]))
    assert "EqualTo(user_id,3)" in plan and "EqualTo(id,3)" in plan
