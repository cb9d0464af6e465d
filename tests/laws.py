"""Property checks for queries with no SQL equivalent, computed by brute force in NumPy and DuckDB.

Each check takes a query's result and its input snapshot. Accuracy thresholds apply only when the
snapshot has enough ratings to train on.
"""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reelwise.queries import (
    evaluation,
    expand_parts,
    live,
    recommending,
    scoring,
    training,
)
from tests.comparing import run_sql

SPLIT_BUCKET_SQL = (
    "('0x' || md5('42|' || user_id || '|' || movie_id)[:8])::BIGINT % 100"
)
PAIR_KEY = ["user_id", "movie_id"]
MIN_RATINGS_FOR_QUALITY_CHECK = 30_000

PROPERTY_CHECKS = {}


def register_property_check(query):
    def register(check):
        PROPERTY_CHECKS[query] = check
        return check

    return register


def sql_to_pandas(sql, snapshot):
    return run_sql(expand_parts(sql), snapshot).to_pandas()


def usable_ratings(snapshot):
    return sql_to_pandas(
        "SELECT *, " + SPLIT_BUCKET_SQL + " AS bucket FROM {{usable_ratings}}", snapshot
    )


def as_vectors(df, id_column="id"):
    """Return the feature matrix, indexed by id in ascending order."""
    matrix = np.array(df.features.tolist(), dtype=float).reshape(-1, 10)
    return pd.DataFrame(matrix, index=df[id_column].to_numpy()).sort_index()


def saved_vectors(snapshot):
    return [
        as_vectors(sql_to_pandas(f"SELECT * FROM {side}_factors", snapshot))
        for side in ("user", "movie")
    ]


def scores(pairs, users, movies):
    return (
        users.loc[pairs.user_id].to_numpy() * movies.loc[pairs.movie_id].to_numpy()
    ).sum(axis=1)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors))) if len(errors) else np.nan


def to_multiset(df, columns):
    return Counter(df[columns].itertuples(index=False, name=None))


def counted(ids):
    """Return a multiset of (id, count) pairs, comparable with the output of ``to_multiset``."""
    return Counter(Counter(ids).items())


def drop_cold_start_rows(df, train):
    return df[df.user_id.isin(train.user_id) & df.movie_id.isin(train.movie_id)]


def solve_ridge(ratings, id_column, fixed_id_column, fixed_factors, regularisation):
    """Fit each id's factor vector separately, solving ridge regression as an augmented least-squares problem."""
    features = fixed_factors.loc[ratings[fixed_id_column]].to_numpy()
    targets = ratings.rating.to_numpy()
    factors = {}
    for entity_id, indices in ratings.groupby(id_column).indices.items():
        design = np.vstack(
            [features[indices], np.sqrt(regularisation * len(indices)) * np.eye(10)]
        )
        factors[entity_id] = np.linalg.lstsq(
            design, np.append(targets[indices], np.zeros(10))
        )[0]
    return pd.DataFrame(
        np.reshape(list(factors.values()), (-1, 10)), index=list(factors)
    ).sort_index()


def popular_lists(train, popularity):
    """Return each user's ten most popular movies unseen in training, as a multiset of (user, movie) pairs."""
    ranking = [
        movie
        for movie, _ in sorted(popularity.items(), key=lambda item: (-item[1], item[0]))
    ]
    seen = train.groupby("user_id").movie_id.agg(set)
    unseen = {
        user: [
            movie for movie in ranking[: 10 + len(seen_ids)] if movie not in seen_ids
        ]
        for user, seen_ids in seen.items()
    }
    return Counter(
        (user, movie) for user, movies in unseen.items() for movie in movies[:10]
    )


def check_fitted(result, ratings, regularisation):
    """Assert that all users and movies have factors, and that user factors are optimal given the movie factors."""
    for side in ("user", "movie"):
        assert to_multiset(result[result.side == side], ["id", "n_ratings"]) == counted(
            ratings[f"{side}_id"]
        )
    users = as_vectors(result[result.side == "user"])
    movies = as_vectors(result[result.side == "movie"])
    np.testing.assert_allclose(
        users,
        solve_ridge(ratings, "user_id", "movie_id", movies, regularisation),
        atol=1e-5,
    )
    return users, movies


def check_lists(result, key_column, item_column, lengths):
    """Assert that each key has the expected number of distinct items, ranked consecutively from 1."""
    assert not result.duplicated([key_column, item_column]).any()
    assert to_multiset(result, [key_column, "rank"]) == Counter(
        (key, rank + 1) for key, n in lengths.items() for rank in range(n)
    )


def check_beats_mean_baseline(predictions, train):
    if len(train) >= MIN_RATINGS_FOR_QUALITY_CHECK:
        assert rmse(predictions.prediction - predictions.rating) <= 0.85 * rmse(
            train.rating.mean() - predictions.rating
        )


def check_reported_error(row, train, holdout):
    scorable = drop_cold_start_rows(holdout, train)
    assert row.n_scored == len(scorable)
    assert row.baseline_rmse == pytest.approx(
        rmse(train.rating.mean() - scorable.rating), nan_ok=True
    )
    assert np.isnan(row.rmse) == scorable.empty


def check_prediction_log(result, pairs_sql, snapshot):
    expected = sql_to_pandas(
        "SELECT user_id, movie_id, list_dot_product(user_vector, movie_vector)::FLOAT AS prediction, title, genres "
        f"FROM (SELECT user_id, movie_id FROM {pairs_sql}) "
        "JOIN {{user_vectors}} USING (user_id) JOIN {{movie_vectors}} USING (movie_id) JOIN movies USING (movie_id)",
        snapshot,
    )
    for df in (result, expected):
        df["genres"] = [
            None if genres is None else tuple(genres) for genres in df.genres
        ]
    assert to_multiset(result, list(expected.columns)) == to_multiset(
        expected, list(expected.columns)
    )
    for row in result.to_dict("records"):
        user_id, movie_id, prediction = row.pop("msg_key").split("|")
        message = json.loads(row.pop("msg_value"))
        assert (int(user_id), int(movie_id), float(prediction)) == tuple(
            message.values()
        )[:3]
        message["prediction"] = np.float32(message["prediction"])
        fields = [
            (name, tuple(value) if name == "genres" else value)
            for name, value in message.items()
        ]
        assert fields == [
            (name, value) for name, value in row.items() if value is not None
        ]


@register_property_check(scoring.publish_batch_predictions)
def every_scorable_request_has_its_message(result, snapshot):
    check_prediction_log(result, "score_requests", snapshot)


@register_property_check(live.predict_stream)
def every_scorable_event_has_its_message(result, snapshot):
    check_prediction_log(result, "{{identified_events}}", snapshot)


@register_property_check(live.stream_deduplicate_activity)
def each_text_appears_once_under_one_of_its_offsets(result, snapshot):
    messages = sql_to_pandas(
        "SELECT msg_value, msg_offset FROM activity_topic WHERE msg_value IS NOT NULL",
        snapshot,
    )
    assert sorted(result.msg_value) == sorted(set(messages.msg_value))
    assert to_multiset(result, list(messages.columns)) <= to_multiset(
        messages, list(messages.columns)
    )


@register_property_check(training.train_and_evaluate)
def vectors_lists_and_error_agree(result, snapshot):
    ratings = usable_ratings(snapshot)
    train = ratings[ratings.bucket < 80]
    users, movies = check_fitted(result, train, 0.01)
    holdout = drop_cold_start_rows(ratings[ratings.bucket >= 80], train)
    np.testing.assert_allclose(
        result.rmse, rmse(scores(holdout, users, movies) - holdout.rating), rtol=1e-9
    )
    for row in result.itertuples():
        candidates = movies if row.side == "user" else users
        all_scores = candidates.to_numpy() @ row.features
        assert len(set(row.top_ids)) == len(row.top_ids)
        top_scores = all_scores[candidates.index.get_indexer(row.top_ids)]
        assert np.allclose(
            top_scores, np.sort(all_scores)[::-1][:10], rtol=0, atol=1e-5
        )


@register_property_check(training.train_factors)
def the_model_fits_its_ratings(result, snapshot):
    ratings = usable_ratings(snapshot)
    users, movies = check_fitted(result, ratings, 0.1)
    if len(ratings):
        assert rmse(
            scores(ratings, users, movies) - ratings.rating
        ) <= 0.6 * ratings.rating.std(ddof=0)


@register_property_check(training.refit_and_score_pairs)
def exactly_the_warm_requests_are_scored(result, snapshot):
    requests = sql_to_pandas(
        "SELECT * FROM score_requests WHERE user_id IS NOT NULL AND movie_id IS NOT NULL",
        snapshot,
    )
    assert to_multiset(result, PAIR_KEY) == to_multiset(
        drop_cold_start_rows(requests, usable_ratings(snapshot).query("bucket < 80")),
        PAIR_KEY,
    )
    assert np.isfinite(result.prediction).all()
    assert (result.groupby(PAIR_KEY).prediction.nunique() == 1).all()


@register_property_check(training.holdout_predictions)
def held_out_ratings_are_predicted_well(result, snapshot):
    ratings = usable_ratings(snapshot)
    train = ratings[ratings.bucket < 80]
    assert to_multiset(result, [*PAIR_KEY, "rating"]) == to_multiset(
        drop_cold_start_rows(ratings[ratings.bucket >= 80], train),
        [*PAIR_KEY, "rating"],
    )
    assert np.isfinite(result.prediction).all()
    check_beats_mean_baseline(result, train)


@register_property_check(training.backtest_by_time)
def later_ratings_are_predicted_well(result, snapshot):
    ratings = usable_ratings(snapshot)
    train = ratings[ratings.rated_at < "2024-01-01"]
    holdout = ratings[ratings.rated_at >= "2024-01-01"]
    result["rated_at"] = result.rated_at.dt.tz_convert(None)
    assert to_multiset(result, [*PAIR_KEY, "rating", "rated_at"]) == to_multiset(
        holdout, [*PAIR_KEY, "rating", "rated_at"]
    )
    assert to_multiset(result[~result.is_cold], PAIR_KEY) == to_multiset(
        drop_cold_start_rows(holdout, train), PAIR_KEY
    )
    assert (np.isfinite(result.prediction) != result.is_cold).all()
    check_beats_mean_baseline(result[~result.is_cold], train)


@register_property_check(training.tune_factor_model)
def the_lowest_error_wins(result, snapshot):
    ratings = usable_ratings(snapshot)
    result = result.sort_values("setting")
    train = ratings[ratings.bucket < 80]
    assert result.setting.tolist() == [1, 2, 3, 4, 5, 6]
    assert result.model_rank.tolist() == [5, 5, 5, 10, 10, 10]
    assert result.regularisation.tolist() == [0.01, 0.1, 0.3] * 2
    for row in result.itertuples():
        check_reported_error(row, train, ratings[ratings.bucket >= 80])
    best = result.sort_values(["rmse", "setting"]).iloc[0]
    assert result.setting[result.is_best].tolist() == [best.setting]
    assert (
        len(train) < MIN_RATINGS_FOR_QUALITY_CHECK
        or best.rmse <= 0.85 * best.baseline_rmse
    )


@register_property_check(training.cross_validate_model)
def every_fold_beats_the_mean(result, snapshot):
    ratings = usable_ratings(snapshot)
    assert sorted(result.fold) == [0, 1, 2, 3, 4]
    for row in result.itertuples():
        in_fold = ratings.bucket // 20 == row.fold
        assert (row.n_train, row.n_test) == ((~in_fold).sum(), in_fold.sum())
        check_reported_error(row, ratings[~in_fold], ratings[in_fold])
        assert (
            row.n_train < MIN_RATINGS_FOR_QUALITY_CHECK
            or row.rmse <= 0.85 * row.baseline_rmse
        )


@register_property_check(training.warm_start_factors)
def errors_equal_those_of_plain_alternation(result, snapshot):
    (users, movies), ratings = saved_vectors(snapshot), usable_ratings(snapshot)
    ratings = ratings[
        ratings.user_id.isin(users.index) & ratings.movie_id.isin(movies.index)
    ]
    expected = [rmse(scores(ratings, users, movies) - ratings.rating)]
    for _ in range(5):
        movies = solve_ridge(ratings, "movie_id", "user_id", users, 0.01)
        users = solve_ridge(ratings, "user_id", "movie_id", movies, 0.01)
        expected.append(rmse(scores(ratings, users, movies) - ratings.rating))
    assert to_multiset(result, ["round_no", "n_ratings"]) == Counter(
        (iteration, len(ratings)) for iteration in range(6)
    )
    np.testing.assert_allclose(result.sort_values("round_no").rmse, expected, rtol=1e-8)


def check_least_squares(
    result, ratings, id_column, fixed_id_column, fixed_factors, regularisation
):
    assert to_multiset(result, [id_column, "n_ratings"]) == counted(ratings[id_column])
    np.testing.assert_allclose(
        as_vectors(result, id_column),
        solve_ridge(ratings, id_column, fixed_id_column, fixed_factors, regularisation),
        atol=1e-9,
    )


@register_property_check(training.fold_in_new_users)
def new_users_get_their_least_squares_vectors(result, snapshot):
    (users, movies), ratings = saved_vectors(snapshot), usable_ratings(snapshot)
    ratings = ratings[
        ~ratings.user_id.isin(users.index) & ratings.movie_id.isin(movies.index)
    ]
    check_least_squares(result, ratings, "user_id", "movie_id", movies, 0.01)


@register_property_check(training.fold_in_new_movies)
def new_movies_get_their_least_squares_vectors(result, snapshot):
    (users, movies), ratings = saved_vectors(snapshot), usable_ratings(snapshot)
    ratings = ratings[
        ratings.user_id.isin(users.index) & ~ratings.movie_id.isin(movies.index)
    ]
    check_least_squares(result, ratings, "movie_id", "user_id", users, 0.01)


@register_property_check(live.stream_fold_in_users)
def live_raters_get_vectors_of_their_current_ratings(result, snapshot):
    latest_ratings = sql_to_pandas(
        """
        SELECT * FROM (
            SELECT user_id, movie_id, stars::FLOAT AS rating, event_time AS rated_at, 1 AS live FROM {{live_ratings}}
            UNION ALL
            SELECT *, 0 FROM {{usable_ratings}} SEMI JOIN {{live_ratings}} USING (user_id)
        )
        SEMI JOIN {{movie_vectors}} USING (movie_id)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, live DESC, rating DESC
        )
        """,
        snapshot,
    )
    check_least_squares(
        result, latest_ratings, "user_id", "movie_id", saved_vectors(snapshot)[1], 0.1
    )


@register_property_check(evaluation.holdout_ranking_metrics)
def all_methods_are_measured_on_the_same_likes(result, snapshot):
    ratings = usable_ratings(snapshot)
    result = result.set_index("method")
    train = ratings[ratings.bucket < 80]
    likes = ratings[
        (ratings.bucket >= 80)
        & (ratings.rating >= 4)
        & ratings.user_id.isin(train.user_id)
    ]
    assert sorted(result.index) == ["engagement", "popularity", "stars"]
    assert (result.n_users == likes.user_id.nunique()).all()
    baseline_recs = popular_lists(
        train, (train.rating >= 4).groupby(train.movie_id).sum()
    )
    assert result.n_hits["popularity"] == len(
        baseline_recs & to_multiset(likes, PAIR_KEY)
    )
    assert (
        len(train) < MIN_RATINGS_FOR_QUALITY_CHECK
        or result.n_hits["engagement"] >= 0.6 * result.n_hits["popularity"]
    )
    np.testing.assert_allclose(
        result.precision_at_10, result.n_hits / (10 * result.n_users)
    )
    if len(likes):
        # Each hit adds between 1 / (10 * max_likes) and 1 to a user's recall and NDCG, depending on their like count.
        max_likes = likes.user_id.value_counts().max()
        mean_metrics = result[["recall_at_10", "ndcg_at_10"]]
        assert mean_metrics.le(10 * result.precision_at_10 + 1e-12, axis=0).all(
            axis=None
        )
        assert mean_metrics.ge(result.precision_at_10 / max_likes, axis=0).all(
            axis=None
        )
        assert result.n_hits["stars"] > 0


@register_property_check(evaluation.recommendation_churn)
def every_listed_user_is_counted_once(result, snapshot):
    users, movies = saved_vectors(snapshot)
    assert result.n_users.sum() == (len(users) if len(movies) else 0)
    assert result.n_kept.is_unique and result.n_kept.between(0, 10).all()
    assert (result.n_same_first <= result.n_users * (result.n_kept > 0)).all()


@register_property_check(training.fit_bias_baseline)
def biases_equal_those_of_plain_alternation(result, snapshot):
    ratings = usable_ratings(snapshot).assign(user=0.0, movie=0.0)
    global_mean = ratings.rating.mean()
    for side, fixed_side in [("movie", "user"), ("user", "movie")] * 10:
        residuals = (ratings.rating - global_mean - ratings[fixed_side]).groupby(
            ratings[f"{side}_id"]
        )
        ratings[side] = residuals.transform("sum") / (residuals.transform("size") + 10)
    for side in ("user", "movie"):
        actual = result[result.side == side].sort_values("id")
        expected = ratings.groupby(f"{side}_id")[side]
        assert list(zip(actual.id, actual.n_ratings)) == list(expected.size().items())
        np.testing.assert_allclose(
            actual.adjusted_mean, global_mean + expected.first(), atol=1e-10
        )


@register_property_check(training.train_implicit_recommender)
def lists_are_new_accurate_and_varied(result, snapshot):
    interactions_sql = "SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM movie_tags"
    pairs = sql_to_pandas(
        f"SELECT *, {SPLIT_BUCKET_SQL} AS bucket FROM ({interactions_sql})", snapshot
    )
    train = pairs[pairs.bucket < 80]
    holdout = to_multiset(pairs[pairs.bucket >= 80], PAIR_KEY)
    baseline_recs = popular_lists(train, Counter(train.movie_id))
    check_lists(
        result, "user_id", "movie_id", Counter(user for user, _ in baseline_recs)
    )
    assert not to_multiset(result, PAIR_KEY) & to_multiset(train, PAIR_KEY)
    if len(train) >= MIN_RATINGS_FOR_QUALITY_CHECK:
        assert len(to_multiset(result, PAIR_KEY) & holdout) >= 0.6 * len(
            baseline_recs & holdout
        )
        assert result.movie_id.nunique() >= 2 * len(
            {movie for _, movie in baseline_recs}
        )


@register_property_check(training.cluster_user_tastes)
def segments_are_tight_and_complete(result, snapshot):
    users = saved_vectors(snapshot)[0]
    result = result.sort_values("user_id")
    assert result.user_id.tolist() == users.index.tolist()
    assert set(result.segment) <= set(range(8))
    assert result.segment.nunique() == min(8, len(users.drop_duplicates()))
    assert len(
        users.assign(segment=result.segment.to_numpy()).drop_duplicates()
    ) == len(users.drop_duplicates())
    if len(users):
        centroids = users.groupby(result.segment.to_numpy()).mean()
        assigned_dist = np.linalg.norm(
            users.to_numpy() - centroids.loc[result.segment].to_numpy(), axis=1
        )
        nearest_dist = np.linalg.norm(
            users.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).min(axis=1)
        np.testing.assert_allclose(result.distance, assigned_dist, atol=1e-9)
        assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
        assert (
            np.square(assigned_dist).sum()
            <= 0.62 * np.square(users - users.mean()).to_numpy().sum()
        )


@register_property_check(training.retrain_and_publish_lists)
def everyone_gets_unseen_titled_movies(result, snapshot):
    rated = sql_to_pandas(
        "SELECT DISTINCT user_id, movie_id FROM (FROM ratings UNION FROM {{delivered_ratings}})",
        snapshot,
    )
    (users, movies), seen = (
        saved_vectors(snapshot),
        rated.groupby("user_id").movie_id.agg(set).to_dict(),
    )
    # Whichever model is selected, its candidates include the saved model's movies that are in the catalogue.
    candidates = set(movies.index) & set(
        sql_to_pandas("SELECT movie_id FROM movies", snapshot).movie_id
    ) | set(result.movie_id)
    all_user_ids = {*seen, *users.index}
    by_score = result.sort_values(
        ["user_id", "score", "movie_id"], ascending=[True, False, True]
    )
    assert by_score.index.equals(result.sort_values(["user_id", "rank"]).index)
    assert not set(result.user_id[result.source != "model"]) & set(users.index)
    lengths = {
        user: min(10, len(candidates - seen.get(user, set()))) for user in all_user_ids
    }
    check_lists(result, "user_id", "movie_id", lengths)
    assert not to_multiset(result, PAIR_KEY) & to_multiset(rated, PAIR_KEY)
    titles = to_multiset(
        sql_to_pandas("SELECT * FROM movies", snapshot), ["movie_id", "title"]
    )
    assert set(to_multiset(result, ["movie_id", "title"])) <= set(titles)
    assert (result.promoted == (result.new_rmse < result.saved_rmse)).all()
    assert (result.model_version == 1 + result.promoted).all()


@register_property_check(live.publish_partitioned_predictions)
def every_pair_stays_in_one_partition_and_in_order(result, snapshot):
    fields = ["msg_offset", "msg_key", "msg_value"]
    assert to_multiset(result, fields) == to_multiset(
        sql_to_pandas("SELECT * FROM prediction_topic", snapshot), fields
    )
    assert result.partition_no.between(0, 7).all()
    for _, records in result.sort_values("msg_offset").groupby("partition_no"):
        assert records.send_position.tolist() == list(range(1, len(records) + 1))
    pairs_sql = "SELECT msg_offset, user_id || '|' || movie_id AS pair FROM {{prediction_messages}} WHERE pair IS NOT NULL"
    pairs = result.merge(sql_to_pandas(pairs_sql, snapshot)).drop_duplicates(
        ["pair", "partition_no"]
    )
    assert pairs.pair.is_unique
    assert len(pairs) < 3000 or pairs.partition_no.value_counts().max() <= 0.2 * len(
        pairs
    )


@register_property_check(recommending.approx_top_movies)
def most_entries_are_among_the_true_best(result, snapshot):
    users, movies = saved_vectors(snapshot)
    check_lists(
        result, "user_id", "movie_id", dict.fromkeys(users.index, min(10, len(movies)))
    )
    np.testing.assert_allclose(result.score, scores(result, users, movies), rtol=1e-6)
    by_score = result.sort_values(
        ["user_id", "score", "movie_id"], ascending=[True, False, True]
    )
    assert by_score.index.equals(result.sort_values(["user_id", "rank"]).index)
    if len(result):
        top_k_cutoff = pd.Series(
            [np.sort(movies.to_numpy() @ user)[-10:][0] for user in users.to_numpy()],
            users.index,
        )
        assert (
            np.mean(
                result.score.to_numpy()
                >= top_k_cutoff[result.user_id].to_numpy() - 1e-5
            )
            >= 0.9
        )


@register_property_check(recommending.approx_similar_users)
def most_neighbours_are_among_the_true_nearest(result, snapshot):
    users = saved_vectors(snapshot)[0]
    users = users[users.any(axis=1)]
    unit_vectors = users.div(np.linalg.norm(users, axis=1), axis=0)
    check_lists(
        result,
        "user_id",
        "similar_user_id",
        dict.fromkeys(unit_vectors.index, min(5, len(unit_vectors) - 1)),
    )
    assert (result.user_id != result.similar_user_id).all()
    cosines = scores(
        result.assign(movie_id=result.similar_user_id), unit_vectors, unit_vectors
    )
    np.testing.assert_allclose(result.similarity, cosines, atol=1e-12)
    assert (
        result.sort_values("rank").groupby("user_id").similarity.diff().dropna() <= 0
    ).all()
    if len(result):
        top_k_cutoff = pd.Series(
            [
                np.sort(unit_vectors.to_numpy() @ vector)[-6:][0]
                for vector in unit_vectors.to_numpy()
            ],
            unit_vectors.index,
        )
        assert (
            np.mean(
                result.similarity.to_numpy()
                >= top_k_cutoff[result.user_id].to_numpy() - 1e-6
            )
            >= 0.8
        )
