"""Batch views of user activity."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions import messages
from reelwise.plans import activity
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.snapshot import Snapshot


def decode_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every activity message into typed columns, with nulls for values that cannot be parsed."""
    decoded = messages.decode_activity(Snapshot(spark, data_dir).activity.read_spread())
    return decoded.drop("msg_key", "msg_value", "arrived_at")


def activity_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival delay per day, which indicates the watermark delay that streaming windows need."""
    return activity.lateness(Snapshot(spark, data_dir).activity.read_spread())


def rating_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each rating's version history from the activity log, as the ratings table overwrites old versions."""
    return activity.rating_revisions(Snapshot(spark, data_dir).activity.read_spread())


def rating_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a movie's live ratings deviate from its stored mean by three or more standard errors."""
    snapshot = Snapshot(spark, data_dir)
    return activity.rating_shifts(snapshot.activity.read_spread(), snapshot.ratings)


def activity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build JSON search documents that join each rating with its user's tags and the movie's title and genres."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = ScratchFolder(spark, "documents").path("json")
    activity.write_documents(
        activity.rating_documents(snapshot.ratings, snapshot.tags, snapshot.movies),
        output_dir,
    )
    return activity.read_documents(spark, output_dir)
