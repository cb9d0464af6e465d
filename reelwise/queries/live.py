"""Queries that run each streaming job over the snapshot's logs, from the earliest offset until caught up."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans.scoring import read_predictions
from reelwise.queries.workspace import Workspace
from reelwise.sources.partitioned import PartitionedLog
from reelwise.sources.snapshot import Snapshot
from reelwise.sources.tables import MOVIES, RATINGS, TAGS
from reelwise.streaming import (
    backlog,
    dashboards,
    ingest,
    learning,
    predicting,
    predictions,
)


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all activity events and return the prediction log, enriched with titles and genres."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    predicting.predict(
        snapshot.activity,
        snapshot.model,
        snapshot.movies,
        workspace.topic,
        workspace.tables,
        workspace.run,
    ).wait()
    return read_predictions(workspace.topic)


def archive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all prediction messages, with one index per arrival date."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    archive = predictions.prediction_archive(spark, workspace.path("archive"))
    predictions.archive_messages(snapshot.predictions, archive, workspace.run).wait()
    return archive.read().drop("msg_value", "arrived_at")


def stream_topic_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the activity stream into the ratings and tags tables and return their union."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    workspace.start_with({RATINGS: snapshot.ratings, TAGS: snapshot.tags})
    ingest.store_activity(snapshot.activity, workspace.tables, workspace.run).wait()
    ratings = workspace.read(RATINGS).selectExpr(
        "'ratings' as target",
        "user_id",
        "movie_id",
        "'' as tag_text",
        "rating",
        "rated_at as event_time",
    )
    tags = workspace.read(TAGS).selectExpr(
        "'tags' as target", "user_id", "movie_id", "tag_text", "tagged_at as event_time"
    )
    return ratings.unionByName(tags, allowMissingColumns=True)


def stream_index_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily search index of streamed ratings and tags, enriched with movie names and genres."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    index = ingest.activity_index(spark, workspace.path("index"))
    ingest.index_activity(
        snapshot.activity, snapshot.movies, index, workspace.run
    ).wait()
    return index.read()


def stream_deduplicate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the activity log, returning each distinct message with the offset of one of its copies."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    log = ingest.message_log(spark, workspace.path("log"))
    ingest.drop_redeliveries(snapshot.activity, log, workspace.run).wait()
    return log.read().select("msg_value", "msg_offset")


def stream_store_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of the latest published prediction for each user-movie pair."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    predictions.store_latest(
        snapshot.predictions, workspace.tables, workspace.run
    ).wait()
    return workspace.read(predictions.LATEST_PREDICTIONS)


def stream_top_movie_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's highest-scoring movie as predictions are published and updated."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    run_config = replace(
        workspace.run, expected_rows=snapshot.predictions.read().count()
    )
    predictions.track_top_movies(
        snapshot.predictions, workspace.tables, run_config
    ).wait()
    return workspace.read(predictions.TOP_PREDICTIONS)


def stream_prediction_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed ratings to the predictions served for them in the preceding 24 hours."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    predictions.match_feedback(
        snapshot.activity, snapshot.predictions, workspace.tables, workspace.run
    ).wait()
    return workspace.read(predictions.FEEDBACK)


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each active user's top 10 recommendations, excluding movies they have already seen."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    predicting.refresh_lists(
        snapshot.activity,
        snapshot.model,
        snapshot.ratings,
        workspace.tables,
        workspace.run,
    ).wait()
    return workspace.read(predicting.LIVE_RECOMMENDATIONS)


def stream_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the factor vectors of new and existing users as their ratings arrive, without retraining."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    learning.track_user_vectors(
        snapshot.activity,
        snapshot.model,
        snapshot.ratings,
        workspace.tables,
        workspace.run,
    ).wait()
    return workspace.read(learning.LIVE_VECTORS)


def stream_genre_rating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average streamed rating per genre in hourly event-time windows."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    dashboards.track_genre_windows(
        snapshot.activity, snapshot.movies, workspace.tables, workspace.run
    ).wait()
    return workspace.read(dashboards.GENRE_WINDOWS)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most rated movies per sliding 24-hour window, dropping ratings that arrive over a day late."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    dashboards.track_trending(snapshot.activity, workspace.tables, workspace.run).wait()
    return workspace.read(dashboards.TRENDING)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily coverage and error on streamed ratings."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    dashboards.track_model_error(
        snapshot.activity, snapshot.model, workspace.tables, workspace.run
    ).wait()
    return workspace.read(dashboards.DAILY_ERROR).drop(
        "squared_error", "absolute_error"
    )


def stream_current_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each movie's rating count and mean as ratings are added and updated."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    dashboards.track_movie_ratings(
        snapshot.activity, snapshot.ratings, workspace.tables, workspace.run
    ).wait()
    return workspace.read(dashboards.MOVIE_RATINGS).drop("stars")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the activity stream into sessions that end after more than 30 minutes of inactivity."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    run_config = replace(workspace.run, expected_rows=snapshot.activity.read().count())
    dashboards.track_sessions(snapshot.activity, workspace.tables, run_config).wait()
    return workspace.read(dashboards.SESSIONS)


def publish_partitioned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the prediction log to eight partitions, preserving message order per user-movie pair."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    log = PartitionedLog(spark, workspace.path("partitioned"), n_partitions=8)
    predictions.publish_partitioned(snapshot.predictions, log, workspace.run).wait()
    return log.read()


def stream_drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full activity backlog in ten batches and return the batch ledger."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    batch_size = max(1, math.ceil(snapshot.activity.read().count() / 10))
    backlog.drain(
        snapshot.activity,
        snapshot.model,
        snapshot.outside(MOVIES),
        workspace.topic,
        workspace.tables,
        workspace.run,
        batch_size,
    ).wait()
    return workspace.read(backlog.LEDGER).drop("wave")
