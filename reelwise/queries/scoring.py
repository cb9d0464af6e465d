"""Queries that score user-movie pairs with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import scoring
from reelwise.queries.workspace import Workspace
from reelwise.sources.snapshot import Snapshot


def score_pairs_keep_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every requested pair with its prediction or the reason it could not be scored."""
    snapshot = Snapshot(spark, data_dir)
    return scoring.score_with_status(snapshot.requests, snapshot.model)


def publish_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return prediction messages, with title and genres, for the requested pairs that can be scored."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    scoring.publish_predictions(
        snapshot.requests, snapshot.model, snapshot.movies, workspace.topic
    )
    return scoring.read_predictions(workspace.topic)


def unscored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity messages for which the scoring stream emits no prediction, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    return scoring.explain_unscored(
        snapshot.activity.read_spread(), snapshot.model, snapshot.movies
    )
