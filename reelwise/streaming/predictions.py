"""Consumers of the prediction log: the archive, the serving tables and the feedback join."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.messages import (
    PREDICTION_FIELDS,
    decode_predictions,
    get_partition_id,
    published_predictions,
    rating_events,
    decode_error_reason,
)
from reelwise.functions.times import DAY, daily_index_name, period_number
from reelwise.operators.keyed import prefer_lowest_id
from reelwise.operators.lookback import max_in_lookback
from reelwise.session import cached
from reelwise.sources.connectors import Connector
from reelwise.sources.indexes import StreamIndex
from reelwise.sources.partitioned import PartitionedLog
from reelwise.sources.tables import Namespace, TableSpec
from reelwise.sources.topics import Topic
from reelwise.streaming.memory import (
    Rows,
    assign_state_cell,
    for_each_state_update,
    greatest_per_key,
    merge_into_state,
)
from reelwise.streaming.runner import StreamJob, StreamRunConfig, for_each_batch, start
from reelwise.streaming.sinks import (
    message_quarantine_spec,
    select_with_reject_reason,
    quarantine_rejects,
)

DOCUMENT_SCHEMA = (
    "msg_offset bigint, index_name string, parsed boolean, user_id bigint, movie_id bigint, prediction float, "
    "title string, genres array<string>, msg_value string, arrived_at timestamp"
)

REJECTED_PREDICTIONS = message_quarantine_spec("rejected_predictions")
LATEST_PREDICTIONS = TableSpec(
    "latest_predictions",
    "user_id bigint, movie_id bigint, prediction float, title string, genres array<string>, "
    "msg_offset bigint, arrived_at timestamp",
    key=("user_id", "movie_id"),
    precedence=("msg_offset",),
)
TOP_PREDICTIONS = TableSpec(
    "top_predictions",
    "user_id bigint, movie_id bigint, prediction float, n_movies bigint",
    key=("user_id",),
)
FEEDBACK = TableSpec(
    "prediction_feedback",
    "rating_offset bigint, prediction_offset bigint, user_id bigint, movie_id bigint, rating float, prediction float",
    key=("rating_offset",),
    precedence=("prediction_offset",),
)
_RECENT_MESSAGES = TableSpec(
    "recent_messages",
    "period bigint, user_id bigint, movie_id bigint, is_rating boolean, msg_offset bigint, "
    "arrived_at timestamp, stars float",
    key=("period", "user_id", "movie_id", "is_rating", "msg_offset"),
)


def prediction_archive(spark: SparkSession, archive_dir: str) -> StreamIndex:
    """Every prediction message as a document with its raw text, in one subfolder per day of arrival."""
    return StreamIndex(
        spark, archive_dir, DOCUMENT_SCHEMA, partition_by=("index_name",)
    )


def _documents(predictions: Topic, run: StreamRunConfig) -> DataFrame:
    decoded = decode_predictions(predictions.subscribe(run.batch_limit)).drop("msg_key")
    return decoded.withColumns(
        {
            "index_name": daily_index_name("predictions", F.col("arrived_at")),
            "prediction": F.col("prediction").cast("float"),
        }
    )


def archive_messages(
    predictions: Topic, archive: StreamIndex, run: StreamRunConfig
) -> StreamJob:
    """Append every prediction message to the daily archive, repeated and unreadable ones included."""
    return start(archive.writer(_documents(predictions, run)), run)


def forward_messages(
    predictions: Topic, connector: Connector, run: StreamRunConfig
) -> StreamJob:
    """Send every prediction message as a document to an outside system, such as a search engine.

    Let the connector route by ``index_name`` for one index per day, and use ``msg_offset`` as the document's
    id so that a replayed batch adds nothing.
    """
    return start(connector.writer(_documents(predictions, run)), run)


def store_latest(
    predictions: Topic, tables: Namespace, run: StreamRunConfig
) -> StreamJob:
    """Keep each pair's last published prediction in a table, and quarantine messages that hold none."""

    def store(batch: DataFrame, _token: str) -> None:
        tables.table(LATEST_PREDICTIONS).upsert(
            quarantine_rejects(batch, tables.table(REJECTED_PREDICTIONS))
        )

    reason = decode_error_reason().when(F.col("prediction").isNull(), "bad_prediction")
    decoded = decode_predictions(predictions.subscribe(run.batch_limit))
    return for_each_batch(
        select_with_reject_reason(decoded, reason, *PREDICTION_FIELDS), store, run
    )


def track_top_movies(
    predictions: Topic, tables: Namespace, run: StreamRunConfig
) -> StreamJob:
    """Keep each user's movie with the highest current prediction.

    A lower new score can unseat the top movie, so each user's current scores are remembered: at most one per movie.
    """

    def of_active_users(before: Rows, after: Rows, arrived: Rows) -> tuple[Rows, Rows]:
        return before[:0], after[np.isin(after["user_id"], arrived["user_id"])]

    def update(scores: DataFrame, _token: str) -> None:
        best = F.max_by(
            "movie_id", F.struct("prediction", prefer_lowest_id("movie_id"))
        )
        tops = scores.groupBy("user_id").agg(
            best.alias("movie_id"),
            F.max("prediction").alias("prediction"),
            F.count("*").alias("n_movies"),
        )
        tables.table(TOP_PREDICTIONS).upsert(tops, is_unique=True)

    pair = ["user_id", "movie_id"]
    published = published_predictions(predictions.subscribe(run.batch_limit)).select(
        *pair, "prediction", "msg_offset"
    )
    cell = assign_state_cell(tables.spark, run, ["user_id"])
    latest = greatest_per_key(pair, ["msg_offset"])
    return for_each_state_update(
        merge_into_state(published, cell, latest, of_active_users), update, run
    )


def publish_partitioned(
    predictions: Topic, partitioned_log: PartitionedLog, run: StreamRunConfig
) -> StreamJob:
    """Pass every prediction message on, unchanged, to a log in which all messages of a pair share a partition.

    Parallel readers, one per partition, thus each meet a pair's latest score last. A batch takes all that has
    arrived, so the order of the log's files does not matter.
    """
    partition = get_partition_id(partitioned_log.n_partitions).alias("partition_no")
    records = predictions.subscribe().select(
        "msg_offset", partition, "msg_key", "msg_value"
    )
    return for_each_batch(records, partitioned_log.append, run)


def _match_ratings(messages: DataFrame, horizon_s: int) -> DataFrame:
    ratings = messages.filter("is_rating")
    offers = messages.filter("not is_rating").withColumn(
        "offer", F.struct("msg_offset", "stars")
    )
    return max_in_lookback(
        ratings, offers, ["user_id", "movie_id"], "arrived_at", "offer", horizon_s
    ).selectExpr(
        "msg_offset as rating_offset",
        "offer.msg_offset as prediction_offset",
        "user_id",
        "movie_id",
        "stars as rating",
        "offer.stars as prediction",
    )


def match_feedback(
    activity: Topic,
    predictions: Topic,
    tables: Namespace,
    run: StreamRunConfig,
    horizon_s: int = DAY,
) -> StreamJob:
    """Match each live rating with the last prediction for its pair that arrived up to ``horizon_s`` before it.

    Either log may lag behind the other by any amount. Both sides are remembered, and each batch is matched
    with what lies next to it in time, so a prediction that is read late still replaces an earlier match.
    """
    recent = run.state_table(tables.spark, _RECENT_MESSAGES)

    def match(batch: DataFrame, _token: str) -> None:
        period = F.col("period")
        first, last = batch.agg(F.min(period), F.max(period)).first()
        periods = F.explode(F.sequence(period - 1, period + 1)).alias("period")
        other_side = batch.select(
            periods, "user_id", "movie_id", (~F.col("is_rating")).alias("is_rating")
        )
        # State files are sorted by period, so the filter lets the scan skip all but the recent past.
        with cached(
            recent.lookup(other_side).filter(period.between(first - 1, last + 1))
        ) as earlier:
            tables.table(FEEDBACK).upsert(
                _match_ratings(batch.unionByName(earlier), horizon_s)
            )
        recent.upsert(batch, is_unique=True)

    shared = ["user_id", "movie_id", "msg_offset", "arrived_at"]
    rated = rating_events(activity.subscribe(run.batch_limit))
    offered = published_predictions(predictions.subscribe(run.batch_limit))
    both = rated.selectExpr(
        *shared, "true as is_rating", "rating as stars"
    ).unionByName(
        offered.selectExpr(*shared, "false as is_rating", "prediction as stars")
    )
    return for_each_batch(
        both.withColumn("period", period_number(F.col("arrived_at"), horizon_s)),
        match,
        run,
    )
