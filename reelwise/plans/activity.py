"""Batch jobs for user activity: backfill the log from files, analyse it and build search documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.messages import (
    RATE,
    TAG_EVENT,
    encode_activity,
    has_ids,
    rating_events,
    timed_events,
)
from reelwise.functions.ratings import is_valid_rating
from reelwise.functions.text import non_empty
from reelwise.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    parse_epoch_seconds,
    format_wire_timestamp,
    utc_day,
)
from reelwise.operators.salting import needs_splitting
from reelwise.operators.versions import to_versions
from reelwise.sources.deliveries import Delivery
from reelwise.sources.topics import Topic

DOCUMENT_SCHEMA = (
    "user_id bigint, movie_id bigint, movie_name string, rate float, tag string, "
    "genres array<string>, timestamp timestamp"
)
_DOCUMENT_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Ratings use half-star steps, so apply this floor to the standard deviation even when all ratings are equal.
_MIN_STDDEV = 0.25


def activity_messages(rating_records: DataFrame, tag_records: DataFrame) -> DataFrame:
    """Convert batch or streaming rating and tag records into activity messages.

    Only headers and blank lines are dropped. The log records the data as delivered, so nothing is validated here.
    """
    ratings = rating_records.withColumnRenamed("rating", "value").withColumn(
        "event_type", F.lit(RATE)
    )
    tags = tag_records.withColumnRenamed("tag_text", "value").withColumn(
        "event_type", F.lit(TAG_EVENT)
    )
    events = (
        ratings.unionByName(tags)
        .filter(
            ~F.col("user_id").eqNullSafe("userId") & ~F.col("misshapen").eqNullSafe("")
        )
        .withColumns(
            {name: non_empty(F.col(name)) for name in ("user_id", "movie_id", "value")}
        )
        .withColumn(
            "timestamp", format_wire_timestamp(parse_epoch_seconds(F.col("epoch_s")))
        )
    )
    return encode_activity(events)


def backfill(delivery: Delivery, activity: Topic, token: str | None = None) -> None:
    """Publish all delivered ratings and tags in timestamp order. Reruns with the same ``token`` are idempotent."""
    delivery.require_any("ratings", "tags")
    messages = activity_messages(delivery.records("ratings"), delivery.records("tags"))
    # Salt the sort key with the file position so that a heavily duplicated message is spread across tasks.
    activity.publish(
        messages.orderBy("timestamp", "msg_value", F.xxhash64("position")), token
    )


def lateness(activity_log: DataFrame) -> DataFrame:
    """Count events per arrival day and delay band: early, within a minute, an hour or a day, or later."""
    delay = F.unix_seconds("arrived_at") - F.unix_seconds("event_time")
    band = (
        F.when(delay < 0, "ahead")
        .when(delay <= MINUTE, "minute")
        .when(delay <= HOUR, "hour")
        .when(delay <= DAY, "day")
        .otherwise("older")
    )
    grouped = timed_events(activity_log).groupBy(
        utc_day(F.col("arrived_at")).alias("arrival_day"), band.alias("band")
    )
    return grouped.agg(
        F.count("*").alias("n_events"), F.max(delay).alias("max_delay_s")
    )


def rating_revisions(activity_log: DataFrame) -> DataFrame:
    """Return every version of each user's rating of a movie, with its validity interval."""
    ratings = rating_events(activity_log).withColumn(
        "rating", F.col("rating").cast("float")
    )
    return to_versions(ratings, ["user_id", "movie_id"], "event_time", "rating")


def rating_shifts(
    activity_log: DataFrame,
    ratings: DataFrame,
    min_raters: int = 5,
    min_stored: int = 20,
    min_z: float = 3.0,
) -> DataFrame:
    """Find days when a movie's live ratings deviate sharply from its stored ones, e.g. due to coordinated rating.

    Ratings are first averaged per user and day, so repeated ratings from one account cannot trigger an alert.
    ``z_score`` is the shift in standard errors, based on the standard deviation of the movie's stored ratings.
    """
    user_daily_ratings = (
        rating_events(activity_log)
        .groupBy("movie_id", utc_day(F.col("event_time")).alias("event_day"), "user_id")
        .agg(F.avg("rating").alias("rating"))
    )
    daily_stats = user_daily_ratings.groupBy("movie_id", "event_day").agg(
        F.count("*").alias("n_raters"), F.avg("rating").alias("live_avg")
    )
    baseline = (
        ratings.filter(is_valid_rating())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("stored_avg"),
            F.stddev_pop("rating").alias("spread"),
        )
    )
    joined = daily_stats.filter(F.col("n_raters") >= min_raters).join(
        baseline.filter(F.col("n") >= min_stored), "movie_id"
    )
    z_score = F.expr(
        f"(live_avg - stored_avg) * sqrt(n_raters) / greatest(spread, {_MIN_STDDEV})"
    )
    return (
        joined.withColumn("z_score", z_score)
        .filter(F.abs("z_score") >= min_z)
        .drop("n", "spread")
    )


def rating_documents(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build one search document per rating and matching tag for catalogued movies. Untagged ratings get a null tag."""
    join_keys = ["user_id", "movie_id"]
    ratings = ratings.filter(has_ids())
    tags = tags.filter(has_ids()).select(*join_keys, "tag_text")
    if needs_splitting(tags, join_keys):
        # Spark cannot split skewed partitions on the right of a left join, so a hot key's tags would land in one task.
        untagged = ratings.join(
            tags.select(join_keys).distinct(), join_keys, "left_anti"
        )
        joined = ratings.join(tags, join_keys).unionByName(
            untagged, allowMissingColumns=True
        )
    else:
        joined = ratings.join(tags, join_keys, "left")
    return joined.join(movies, "movie_id").selectExpr(
        *join_keys,
        "title as movie_name",
        "rating as rate",
        "tag_text as tag",
        "genres",
        "rated_at as timestamp",
    )


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write documents to a new folder as JSON Lines, for bulk indexing by a search engine."""
    documents.write.options(**_DOCUMENT_FORMAT).json(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents written by ``write_documents``."""
    return spark.read.options(**_DOCUMENT_FORMAT).json(folder, DOCUMENT_SCHEMA)
