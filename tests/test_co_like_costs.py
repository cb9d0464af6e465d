"""Co-like recommendations are aggregated after the shuffle, with task size independent of the rating count."""

import re

import pytest
from pyspark.sql import functions as F

from reelwise.operators.cooccurrence import count_cooccurrences
from reelwise.plans import recommending
from reelwise.sources import tables as keyed_tables
from reelwise.sources.tables import MOVIES
from tests.comparing import collect_sorted_rows
from tests.test_refresh_costs import capture_plans


@pytest.fixture(params=[10_000, -1], ids=["broadcast", "shuffled"])
def either_join(request, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(recommending, "MAX_BROADCAST_NEIGHBOURS", request.param)


@pytest.fixture
def movies(spark):
    return spark.range(300).selectExpr("id as movie_id", "'T' as title")


def make_six_likes_per_user(spark, n_users):
    return spark.range(6 * n_users).selectExpr(
        "id div 6 user_id", "(id div 6 + id % 6) % 300 movie_id", "5F rating"
    )


def test_ratings_are_shuffled_once_and_candidates_are_not_shuffled(
    spark, movies, tables, monkeypatch
):
    plans = capture_plans(monkeypatch, keyed_tables, "write_searchable")
    recommending.publish_co_like_lists(
        make_six_likes_per_user(spark, 50), movies, tables
    )
    [_, below_shuffle] = plans[0].split("Exchange hashpartitioning(user_id")
    assert "Inner" not in below_shuffle


@pytest.mark.parametrize("max_block", [4096, 2], ids=["one block", "many blocks"])
def test_cooccurrence_blocks_are_shuffled_without_partial_aggregation(spark, max_block):
    cooccurrences = count_cooccurrences(
        make_six_likes_per_user(spark, 50).drop("rating"), 2, max_block
    )
    plan = cooccurrences._jdf.queryExecution().executedPlan().toString()
    operators_above_udf = re.findall(
        "Exchange|Aggregate", plan.partition("FlatMapGroupsInArrow")[0]
    )
    assert operators_above_udf[-1] == "Exchange"


@pytest.mark.usefixtures("either_join")
def test_candidate_partitions_stay_small_when_one_user_likes_every_movie(
    spark, movies, tables, monkeypatch
):
    partition_sizes = []
    top_per_group = recommending.top_per_group

    def record_partition_sizes(df, group_cols, *args):
        if group_cols == ["user_id"]:
            partition_sizes.extend(
                n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return top_per_group(df, group_cols, *args)

    monkeypatch.setattr(recommending, "top_per_group", record_partition_sizes)
    monkeypatch.setattr(recommending, "REACHED_PER_TASK", 4000)
    ratings = make_six_likes_per_user(spark, 3000).union(
        movies.selectExpr("-1L", "movie_id", "5F")
    )
    recommending.publish_co_like_lists(ratings, movies, tables)
    assert max(partition_sizes) < 0.06 * sum(partition_sizes)


@pytest.mark.usefixtures("either_join")
def test_null_and_duplicate_ratings_follow_standard_join_semantics(table, tables):
    def publish_and_collect(ratings):
        movies = table(MOVIES.schema, [(1, "A", None), (2, None, None)])
        recommending.publish_co_like_lists(
            table("user_id long, movie_id long, rating float", ratings), movies, tables
        )
        return collect_sorted_rows(
            tables.table(recommending.CO_LIKE_RECOMMENDATIONS).read()
        )

    all_movies_liked = [(user, movie, 5.0) for user in (1, 2) for movie in (1, 2, 3)]
    null_ratings = [(3, 1, 4.0), (3, 2, None), (3, 2, None)]
    duplicate_likes = [(4, 1, 4.0), (4, 1, 4.0), (4, None, 5.0)]
    null_users = [(None, 1, 5.0), (None, 2, 1.0)]
    uncatalogued_likes = [(5, 3, 5.0), (5, 1, 2.0)]
    assert publish_and_collect(
        all_movies_liked
        + null_ratings
        + duplicate_likes
        + null_users
        + uncatalogued_likes
    ) == [
        (None, 1, 2, None, 1 / 3, 1),
        (4, 1, 2, None, 2 / 3, 2),
        (5, 1, 2, None, 2 / 3, 1),
    ]
    assert publish_and_collect([]) == []
