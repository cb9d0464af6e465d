"""Building search documents scans ratings and tags once, unless a user-movie pair has too many tags for one task."""

import pytest

from reelwise.plans import activity
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    "skew_threshold", ["256m", "1k"], ids=["few tags", "many tags"]
)
def test_join_scans_ratings_and_tags_once(spark, configure, skew_threshold):
    configure(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", skew_threshold
    )
    ratings = spark.range(30_000).selectExpr(
        "id % 3 user_id", "id movie_id", "3F rating", "timestamp(0) rated_at"
    )
    tags = spark.range(20_000).selectExpr(
        "id % 3 user_id", "id movie_id", "string(id) tag_text"
    )
    movies = spark.range(40_000).selectExpr(
        "id movie_id", "'T' title", "array('A') genres"
    )
    documents = activity.rating_documents(ratings, tags, movies)
    plan = documents._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Range (0, 30000"), plan.count("Range (0, 20000")) == (1, 1)
    assert tuple(documents.selectExpr("count(*)", "count(tag)").first()) == (
        30_000,
        20_000,
    )


@pytest.mark.parametrize("is_hot", [False, True], ids=["one join", "split"])
def test_skew_splitting_preserves_null_and_duplicate_handling(
    table, monkeypatch, is_hot
):
    monkeypatch.setattr(activity, "needs_splitting", lambda *_: is_hot)
    ratings = table(
        "user_id long, movie_id long, rating float",
        [(1, 1, 4.0), (2, 1, None)] * 2
        + [(3, 1, 2.0), (None, 1, 1.0), (4, None, 1.0), (4, 9, 1.0)],
    ).selectExpr("*", "timestamp(null) as rated_at")
    tags = table(
        "user_id long, movie_id long, tag_text string",
        [
            (1, 1, " A"),
            (1, 1, None),
            (3, 1, ""),
            (3, 1, ""),
            (None, 1, "b"),
            (4, None, "c"),
            (5, 1, "unrated"),
        ],
    )
    movies = table(
        "movie_id long, title string, genres array<string>", [(1, None, None)]
    )

    def collect_documents(ratings, tags):
        return collect_sorted_rows(
            activity.rating_documents(ratings, tags, movies), "user_id", "rate", "tag"
        )

    distinct_rows = [(1, 4.0, None), (1, 4.0, " A"), (2, None, None), (3, 2.0, "")]
    assert collect_documents(ratings, tags) == [
        row for row in distinct_rows for _ in range(2)
    ]
    assert collect_documents(ratings, tags.limit(0)) == [(1, 4.0, None)] * 2 + [
        (2, None, None)
    ] * 2 + [(3, 2.0, None)]
    assert collect_documents(ratings.limit(0), tags) == []
