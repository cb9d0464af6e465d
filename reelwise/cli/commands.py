"""Map CLI commands to jobs. Each job's docstring is used as the command's help text."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelwise.model.biases import fit_biases
from reelwise.model.factors import FactorModel
from reelwise.model.segments import taste_segments
from reelwise.plans import (
    activity,
    evaluation,
    experiments,
    loading,
    nightly,
    prediction_reports,
    rating_reports,
    recommending,
    release,
    scoring,
    training,
    upkeep,
)
from reelwise.queries.catalogue import QUERIES
from reelwise.session import inline_table
from reelwise.streaming import (
    backlog,
    dashboards,
    ingest,
    learning,
    predicting,
    predictions,
)
from reelwise.system import run_from_files


class Group(NamedTuple):
    """A group of related subcommands and its description."""

    about: str
    commands: Mapping[str, Callable]


def movies_for_users(
    spark: SparkSession,
    model: FactorModel,
    user_ids: Sequence[int],
    k: int = recommending.LIST_LENGTH,
) -> DataFrame:
    """Recommend the top k movies for each given user, skipping users unknown to the model."""
    return recommending.top_movies(
        model, k, users=inline_table(spark, zip(user_ids), "user_id bigint")
    )


def users_for_movies(
    spark: SparkSession,
    model: FactorModel,
    movie_ids: Sequence[int],
    k: int = recommending.LIST_LENGTH,
) -> DataFrame:
    """Recommend the top k users for each given movie, skipping movies unknown to the model."""
    return recommending.top_users(
        model, k, movies=inline_table(spark, zip(movie_ids), "movie_id bigint")
    )


def score_movies(
    spark: SparkSession, model: FactorModel, user_id: int, movie_ids: Sequence[int]
) -> DataFrame:
    """Predict one user's rating for each of the given movies."""
    pairs_df = inline_table(
        spark,
        [(user_id, movie_id) for movie_id in movie_ids],
        "user_id bigint, movie_id bigint",
    )
    return scoring.score_with_status(pairs_df, model)


COMMANDS = {
    "run-all": run_from_files,
    "nightly": nightly.refresh,
    "data": Group(
        "Load, check, move and tidy the tables and the activity log.",
        {
            "load": loading.load_delivery,
            "check": loading.check_delivery,
            "preview": loading.preview_rating_load,
            "audit": loading.audit_movie_ids,
            "backfill": activity.backfill,
            "documents": activity.rating_documents,
            "show": upkeep.read_table,
            "import": upkeep.import_table,
            "export": upkeep.export_table,
            "release": release.release_dataset,
            "compact": upkeep.compact_table,
        },
    ),
    "model": Group(
        "Train, extend and import models.",
        {
            "train": training.train_and_report,
            "train-on-all": training.train_for_serving,
            "tune": experiments.tune,
            "continue": training.continue_training,
            "fold-in": training.extend_model,
            "biases": fit_biases,
            "segments": taste_segments,
            "import": upkeep.import_mllib_model,
        },
    ),
    "evaluate": Group(
        "Measure a saved model, or a way of training one.",
        {
            "error": evaluation.model_error,
            "by-genre": evaluation.error_per_genre,
            "by-activity": evaluation.error_per_activity_band,
            "calibration": evaluation.calibration,
            "lists": evaluation.list_quality,
            "exposure": recommending.exposure,
            "churn": evaluation.list_churn,
            "drift": evaluation.drift,
            "baselines": evaluation.mean_baselines,
            "split": training.label_split,
            "hold-out": experiments.predict_held_out,
            "backtest": experiments.backtest,
            "folds": experiments.cross_validate,
            "methods": experiments.compare_recommenders,
        },
    ),
    "recommend": Group(
        "Make ranked lists.",
        {
            "user": recommending.top_movies_for_user,
            "users": movies_for_users,
            "all-users": recommending.top_movies,
            "movies": users_for_movies,
            "all-movies": recommending.top_users,
            "publish": recommending.publish_lists,
            "with-fallback": recommending.top_movies_or_popular,
            "with-links": recommending.best_linked_movie,
            "with-reason": recommending.best_with_reason,
            "per-genre": recommending.best_per_genre,
            "approximate": recommending.near_top_movies,
            "implicit": training.recommend_from_interactions,
            "similar-movies": recommending.nearest_movies,
            "similar-users": recommending.near_users,
            "liked-together": recommending.liked_together,
            "from-co-likes": recommending.publish_co_like_lists,
        },
    ),
    "score": Group(
        "Predict the ratings of given pairs.",
        {
            "movies": score_movies,
            "requests": scoring.score_with_status,
            "publish": scoring.publish_predictions,
            "explain": scoring.explain_unscored,
        },
    ),
    "report": Group(
        "Compute dashboard data.",
        {
            "genre-ratings": rating_reports.genre_rating_by_period,
            "genre-moving-average": rating_reports.genre_moving_average,
            "genre-charts": rating_reports.genre_charts,
            "genre-audience": rating_reports.genre_audience,
            "decades": rating_reports.release_decades,
            "movie-trend": rating_reports.movie_trend,
            "movie-summary": rating_reports.movie_summary,
            "user-profiles": rating_reports.user_profiles,
            "tag-clouds": rating_reports.tag_clouds,
            "frequent-tags": rating_reports.frequent_tags,
            "lateness": activity.lateness,
            "revisions": activity.rating_revisions,
            "rating-shifts": activity.rating_shifts,
            "best-predictions": prediction_reports.best_per_user,
            "daily-summary": prediction_reports.daily_summary,
            "daily-charts": prediction_reports.daily_charts,
            "daily-percentiles": prediction_reports.daily_percentiles,
            "histogram": prediction_reports.genre_histogram,
        },
    ),
    "stream": Group(
        "Run a streaming job.",
        {
            "predict": predicting.predict,
            "drain": backlog.drain,
            "serve": predicting.score_with_latest_model,
            "serve-and-retrain": learning.serve_and_retrain,
            "user-vectors": learning.track_user_vectors,
            "lists": predicting.refresh_lists,
            "publish-files": ingest.publish_new_files,
            "store-activity": ingest.store_activity,
            "index-activity": ingest.index_activity,
            "deduplicate": ingest.drop_redeliveries,
            "archive": predictions.archive_messages,
            "forward": predictions.forward_messages,
            "partition": predictions.publish_partitioned,
            "store-predictions": predictions.store_latest,
            "top-movies": predictions.track_top_movies,
            "feedback": predictions.match_feedback,
            "genre-windows": dashboards.track_genre_windows,
            "trending": dashboards.track_trending,
            "model-error": dashboards.track_model_error,
            "movie-ratings": dashboards.track_movie_ratings,
            "sessions": dashboards.track_sessions,
        },
    ),
    "query": Group(
        "Run a ready-made query on a snapshot, which is left unchanged.", QUERIES
    ),
}
