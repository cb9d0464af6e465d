"""Rate-limited processing of an activity backlog, to avoid overloading prediction consumers."""

import math
import time
from dataclasses import replace
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.messages import decode_activity, encode_predictions, has_ids
from reelwise.model.factors import FactorModel
from reelwise.operators.numbering import numbered
from reelwise.operators.sizing import estimated_bytes
from reelwise.plans.scoring import titled_predictions
from reelwise.session import cached, inline_table
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import Namespace, TableSpec
from reelwise.sources.topics import Topic
from reelwise.streaming.runner import StreamJob, StreamRunConfig, for_each_batch

LEDGER = TableSpec(
    "backlog_ledger",
    "batch_no bigint, first_offset bigint, last_offset bigint, n_messages bigint, n_waiting bigint, "
    "n_published bigint, avg_prediction double, wave string",
    key=("batch_no",),
)

# Small batches share a partition directory of staged predictions, so a long backlog does not create many small files.
LEAST_MESSAGES_PER_FOLDER = 5_000

_MESSAGES_PER_TASK = 50_000
_MAX_BROADCAST_BYTES = 10 << 20


def _extents(queue: DataFrame, n_messages: int) -> DataFrame:
    """Compute the offset range, size and remaining backlog per ``batch_no``. ``place`` is the 0-based queue index."""
    return queue.groupBy("batch_no").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("n_messages"),
        (n_messages - 1 - F.max("place")).alias("n_waiting"),
    )


def _prepare_model_for_wave(model: FactorModel, micro_batch: DataFrame) -> FactorModel:
    """Prune the model for a micro-batch. User factors are the hash join's build side, to tolerate user skew."""
    batch_model = model.for_batch(micro_batch.hint("shuffle_hash"))
    return replace(batch_model, users=batch_model.users.hint("shuffle_hash"))


def _scored_in_stretches(
    pairs: DataFrame, n_messages: int, model: FactorModel, movies: DataFrame
) -> DataFrame:
    """Score user-movie pairs and add titles, partitioning by contiguous ranges of the queue index ``place``."""

    def repartition_by_position(df: DataFrame) -> DataFrame:
        partition_id = F.expr(f"int(place div {_MESSAGES_PER_TASK})")
        return df.repartitionById(
            math.ceil(n_messages / _MESSAGES_PER_TASK), partition_id
        )

    if estimated_bytes(movies) <= _MAX_BROADCAST_BYTES:
        return titled_predictions(
            pairs, model, F.broadcast(movies), repartition_by_position
        )
    return repartition_by_position(titled_predictions(pairs, model, movies))


def drain(
    activity: Topic,
    model: FactorModel,
    movies: DataFrame,
    predictions: Topic,
    tables: Namespace,
    run: StreamRunConfig,
    max_messages: int = 20,
) -> StreamJob:
    """Score the backlog and publish it in offset order, in batches of up to ``max_messages`` recorded in a ledger.

    All available messages arrive as one micro-batch (``wave`` in the ledger), which is sorted by offset and split by
    count, so output batches are independent of the source file layout. They are published at the trigger interval, or
    without delay if ``run.until_caught_up`` is set. On restart, the micro-batch replays and resumes from the ledger.

    The model and catalogue are static during a run, so a micro-batch is scored once and staged for its output batches.
    """
    if max_messages < 1:
        raise ValueError("a batch needs room for at least one message")
    spark, ledger, model = tables.spark, tables.table(LEDGER), model.arranged()
    interval_s = 0 if run.until_caught_up else run.interval_seconds(spark)
    batches_per_folder = math.ceil(LEAST_MESSAGES_PER_FOLDER / max_messages)
    stop_event = Event()

    def publish_batch(batch: DataFrame, token: str) -> tuple[int, float | None]:
        with cached(batch):
            predictions.publish(encode_predictions(batch), token)
            return batch.agg(F.count("*"), F.avg("prediction")).first()

    def process_micro_batch(micro_batch: DataFrame, token: str) -> None:
        last_entry = ledger.last_write().orderBy(F.desc("batch_no")).first()
        with ScratchFolder(spark, "backlog") as scratch:
            with numbered(micro_batch.orderBy("msg_offset"), "place", start=0) as (
                numbered_df,
                n_messages,
            ):
                n_processed = (
                    n_messages - last_entry.n_waiting
                    if last_entry and last_entry.wave == token
                    else 0
                )
                batch_no_col = F.expr(f"(place - {n_processed}) div {max_messages}") + (
                    last_entry.batch_no + 1 if last_entry else 1
                )
                queue = numbered_df.filter(F.col("place") >= n_processed).withColumn(
                    "batch_no", batch_no_col
                )
                batch_ranges = scratch.keep(_extents(queue, n_messages))
                pairs = queue.filter(has_ids()).select(
                    "place", "batch_no", "user_id", "movie_id"
                )
                scored_df = _scored_in_stretches(
                    pairs,
                    n_messages,
                    _prepare_model_for_wave(model, micro_batch),
                    movies,
                )
                output_df = scored_df.withColumn(
                    "folder", F.expr(f"batch_no div {batches_per_folder}")
                )
                staged_df = scratch.keep(
                    output_df.sortWithinPartitions("folder", "place").drop("place"),
                    split_by="folder",
                )
            for batch in batch_ranges.orderBy("batch_no").toLocalIterator():
                next_publish_time, batch_no = (
                    time.monotonic() + interval_s,
                    batch.batch_no,
                )
                batch_filter = (F.col("folder") == batch_no // batches_per_folder) & (
                    F.col("batch_no") == batch_no
                )
                publish_stats = publish_batch(
                    staged_df.filter(batch_filter),
                    f"{token.rpartition('.')[0]}.{batch_no}",
                )
                ledger.upsert(
                    inline_table(
                        spark, [(*batch, *publish_stats, token)], LEDGER.schema
                    ),
                    is_unique=True,
                )
                if stop_event.wait(max(0.0, next_publish_time - time.monotonic())):
                    raise InterruptedError(
                        "the job was stopped in the middle of a wave"
                    )

    decoded_df = decode_activity(activity.subscribe()).select(
        "msg_offset", "user_id", "movie_id"
    )
    job = for_each_batch(
        decoded_df, process_micro_batch, run, pinned=[model.users, model.movies, movies]
    )
    return replace(job, stopping=stop_event)
