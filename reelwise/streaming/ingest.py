"""Streaming ingestion of activity: from files to the activity topic, and from there to tables and the search index."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.messages import (
    RATE,
    TAG_EVENT,
    activity_events,
    decode_activity,
    rating_events,
    decode_error_reason,
)
from reelwise.functions.ratings import is_valid_rating
from reelwise.functions.text import non_empty, to_decimal
from reelwise.functions.times import utc_day
from reelwise.plans.activity import activity_messages
from reelwise.session import run_concurrently
from reelwise.sources.deliveries import Delivery
from reelwise.sources.indexes import StreamIndex
from reelwise.sources.tables import RATINGS, TAGS, Namespace
from reelwise.sources.topics import MESSAGE_SCHEMA, Topic
from reelwise.streaming.memory import (
    assign_state_cell,
    greatest_per_key,
    with_seed_rows,
)
from reelwise.streaming.runner import (
    StreamJob,
    StreamRunConfig,
    for_each_batch,
    start,
    state_on_disk,
)
from reelwise.streaming.sinks import (
    message_quarantine_spec,
    select_with_reject_reason,
    quarantine_rejects,
)

REJECTED_ACTIVITY = message_quarantine_spec("rejected_activity")

# State reducer that keeps the latest valid rating per user-movie pair. Ties prefer live over stored, then the highest.
keep_current_ratings = greatest_per_key(RATINGS.key, ["rated_us", "is_live", "rating"])


def as_ratings(events: DataFrame) -> DataFrame:
    """Filter decoded activity to rating events and convert them to the ratings table schema."""
    rating = to_decimal(F.col("event_value"), "float").alias("rating")
    rated_at = F.col("event_time").alias("rated_at")
    return events.filter(F.col("event_type") == RATE).select(
        "user_id", "movie_id", rating, rated_at
    )


def stored_and_live_ratings(
    activity: Topic, ratings: DataFrame, run: StreamRunConfig, cell_by: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a stream of valid stored and live ratings for ``keep_current_ratings``, and its state cell column."""

    def normalize(df: DataFrame, time_col: str, is_live: bool) -> DataFrame:
        rated_us = F.coalesce(F.unix_micros(time_col), F.lit(-(1 << 63))).alias(
            "rated_us"
        )
        return df.select(
            *RATINGS.key,
            F.col("rating").cast("float"),
            rated_us,
            F.lit(is_live).alias("is_live")
        )

    live = normalize(
        rating_events(activity.subscribe(run.batch_limit)), "event_time", is_live=True
    )
    stored = normalize(ratings.filter(is_valid_rating()), "rated_at", is_live=False)
    return with_seed_rows(live, stored, run), assign_state_cell(
        ratings.sparkSession, run, cell_by, seed=ratings
    )


def as_tags(events: DataFrame) -> DataFrame:
    """Filter decoded activity to tag events and convert them to the tags table schema."""
    tag_events = events.filter(F.col("event_type") == TAG_EVENT)
    return tag_events.selectExpr(
        "user_id", "movie_id", "event_value as tag_text", "event_time as tagged_at"
    )


def publish_new_files(
    delivery: Delivery, activity: Topic, run: StreamRunConfig
) -> StreamJob:
    """Watch a delivery directory and publish each new rating or tag file once, in no particular order."""
    messages = activity_messages(
        delivery.watch("ratings", run.batch_limit),
        delivery.watch("tags", run.batch_limit),
    )
    return for_each_batch(
        messages.select("msg_key", "msg_value"), activity.publish, run
    )


def store_activity(
    activity: Topic, tables: Namespace, run: StreamRunConfig
) -> StreamJob:
    """Upsert rating events into the ratings table and tag events into the tags table; quarantine the rest.

    On equal timestamps, an event overrides earlier batch loads and is overridden by later ones. Ties among events
    between two loads are broken by value, regardless of which micro-batch they arrive in.
    """
    reject_reason = (
        decode_error_reason()
        .when(F.col("event_type") == RATE, None)
        .when(~F.col("event_type").eqNullSafe(TAG_EVENT), "unknown_type")
        .when(non_empty(F.col("event_value")).isNull(), "empty_tag")
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        valid_events = batch.filter(F.col("reason").isNull())
        run_concurrently(
            tables.spark,
            lambda: quarantine_rejects(batch, tables.table(REJECTED_ACTIVITY)),
            lambda: tables.table(RATINGS).upsert(
                as_ratings(valid_events), is_live=True, token=token
            ),
            lambda: tables.table(TAGS).upsert(
                as_tags(valid_events), is_live=True, token=token
            ),
        )

    decoded = decode_activity(activity.subscribe(run.batch_limit))
    event_cols = ["user_id", "movie_id", "event_type", "event_value", "event_time"]
    return for_each_batch(
        select_with_reject_reason(decoded, reject_reason, *event_cols), write_batch, run
    )


def activity_index(spark: SparkSession, index_dir: str) -> StreamIndex:
    """Return the search index for live activity, partitioned by arrival date."""
    schema = (
        "msg_offset bigint, index_day date, user_id bigint, movie_id bigint, movie_name string, "
        "rate float, tag string, genres array<string>, event_time timestamp"
    )
    return StreamIndex(spark, index_dir, schema, partition_by=("index_day",))


def index_activity(
    activity: Topic, movies: DataFrame, index: StreamIndex, run: StreamRunConfig
) -> StreamJob:
    """Append a search document to the index for each rating or tag event whose movie is in the catalogue."""
    event_type = F.col("event_type")
    event_value = F.col("event_value")
    events = activity_events(activity.subscribe(run.batch_limit)).filter(
        event_type.isin(RATE, TAG_EVENT)
    )
    documents = events.join(movies, "movie_id").withColumns(
        {
            "index_day": utc_day(F.col("arrived_at")),
            "movie_name": F.col("title"),
            "rate": F.when(event_type == RATE, to_decimal(event_value, "float")),
            "tag": F.when(event_type == TAG_EVENT, event_value),
        }
    )
    return start(index.writer(documents), run)


def message_log(spark: SparkSession, log_dir: str) -> StreamIndex:
    """Return a message log that preserves source offsets. Other jobs can subscribe to its directory as a file topic."""
    return StreamIndex(spark, log_dir, MESSAGE_SCHEMA)


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["msg_value"].unique(), batch["msg_value"]))


def drop_redeliveries(
    activity: Topic, clean_log: StreamIndex, run: StreamRunConfig
) -> StreamJob:
    """Deduplicate messages by payload and append them to ``clean_log``, however far apart the duplicates arrive.

    Spark's stateful deduplication shuffles every duplicate, so each Arrow batch is first deduplicated
    map-side. This prevents skew when one message is heavily repeated. The state holds one SHA-256 digest
    per distinct message, regardless of payload size.
    """
    messages = activity.subscribe(run.batch_limit).filter(
        F.col("msg_value").isNotNull()
    )
    locally_deduped = messages.mapInArrow(_deduplicate_within_batch, MESSAGE_SCHEMA)
    deduped = locally_deduped.withColumn(
        "digest", F.unhex(F.sha2("msg_value", 256))
    ).dropDuplicates(["digest"])
    with state_on_disk(clean_log.spark):
        return start(clean_log.writer(deduped), run)
