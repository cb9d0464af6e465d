"""Utilities for starting, awaiting and stopping streaming jobs."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from threading import Event, RLock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwise.session import cached
from reelwise.sources.files import Location
from reelwise.sources.tables import KeyedTable, Namespace, TableSpec

log = logging.getLogger(__name__)

# RocksDB with changelog checkpointing, so only a batch's changes are written to the checkpoint.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SETTINGS_LOCK = RLock()


@dataclass(frozen=True)
class StreamRunConfig:
    """Run configuration for a streaming job. Restarting with the same ``checkpoint`` directory resumes the job.

    ``batch_limit`` caps the batch size in the source's unit: files, or messages for Kafka. With
    ``until_caught_up``, the job processes all available data and then terminates. ``expected_rows``
    estimates the eventual state size for jobs that keep ratings, scores or visits in state.
    """

    checkpoint: str
    trigger_interval: str = "5 seconds"
    batch_limit: int | None = None
    until_caught_up: bool = False
    expected_rows: int | None = None

    @property
    def progress_folder(self) -> str:
        """The checkpoint location where Spark stores the query's offsets and state."""
        return f"{self.checkpoint}/progress"

    def interval_seconds(self, spark: SparkSession) -> float:
        """Return the trigger interval in seconds."""
        epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(
            self.trigger_interval
        ).cast("interval")
        return (
            spark.range(1).select(F.unix_micros(epoch_plus_interval)).first()[0] / 1e6
        )

    def part(self, name: str) -> Self:
        """Return a copy with its own checkpoint subdirectory, since queries cannot share a checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def is_first_start(self, spark: SparkSession) -> bool:
        """Return whether this checkpoint is unused, in which case the source is read from the beginning."""
        return not Location(spark, self.progress_folder).exists()

    def state_table(self, spark: SparkSession, spec: TableSpec) -> KeyedTable:
        """Return a state table that is stored under the job's checkpoint and shares its lifecycle."""
        return Namespace(spark, f"{self.checkpoint}/tables").table(spec)


@dataclass
class StreamJob:
    """Running queries and the cached data they hold until stopped. Long-running batches can poll ``stopping``."""

    queries: list[StreamingQuery]
    resources: ExitStack = field(default_factory=ExitStack)
    stopping: Event = field(default_factory=Event)

    def alongside(self, start_job: Callable[[], "StreamJob"]) -> Self:
        """Start another job and attach it to this one, so both are awaited and stopped together."""
        try:
            other_job = start_job()
        except BaseException:
            self.stop()
            raise
        self.queries += other_job.queries
        self.resources.push(other_job.resources)
        return self

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries immediately. Any in-flight batch is replayed on restart."""
        self.stopping.set()
        with self.resources:
            for query in self.queries:
                query.stop()


def start(writer: DataStreamWriter, run: StreamRunConfig) -> StreamJob:
    """Start a streaming query with the configured checkpoint and trigger."""
    trigger = (
        {"availableNow": True}
        if run.until_caught_up
        else {"processingTime": run.trigger_interval}
    )
    return StreamJob(
        [
            writer.option("checkpointLocation", run.progress_folder)
            .trigger(**trigger)
            .start()
        ]
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run: StreamRunConfig,
    pinned: Sequence[DataFrame] = (),
    output_mode: str = "append",
) -> StreamJob:
    """Call ``handler`` with each non-empty micro-batch and an idempotency token that is stable across replays.

    The batch is cached and counted first, so it is decoded only once and Spark knows its actual size when
    deciding whether to broadcast it in a join. The ``pinned`` DataFrames stay cached while the job runs.
    """
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if n_rows := batch.count():
                handler(batch, f"{query_id.result()}.{batch_id}")
        log.info("%s: batch %d is done, with %d rows", run.checkpoint, batch_id, n_rows)

    with ExitStack() as resources:
        for df in pinned:
            resources.enter_context(cached(df))
        job = start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch), run
        )
        query_id.set_result(job.queries[0].id)
        job.resources.push(resources.pop_all())
    return job


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this block, unless the session sets a provider."""
    with _SETTINGS_LOCK, ExitStack() as cleanup:
        for name, value in _ROCKSDB_STATE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                cleanup.callback(spark.conf.unset, name)
        yield


@contextmanager
def arrow_batches_within(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Cap the Arrow batch size at ``n_rows`` for queries started in this block, keeping any lower session limit."""
    with _SETTINGS_LOCK, ExitStack() as cleanup:
        previous_limit = spark.conf.get(_ARROW_BATCH_ROWS, None)
        if previous_limit is None:
            spark.conf.set(_ARROW_BATCH_ROWS, n_rows)
            cleanup.callback(spark.conf.unset, _ARROW_BATCH_ROWS)
        elif not 0 < int(previous_limit) <= n_rows:
            spark.conf.set(_ARROW_BATCH_ROWS, n_rows)
            cleanup.callback(spark.conf.set, _ARROW_BATCH_ROWS, previous_limit)
        yield


def for_each_update(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run: StreamRunConfig,
    pinned: Sequence[DataFrame] = (),
) -> StreamJob:
    """Run ``for_each_batch`` on a stateful stream with on-disk state. Each batch contains only the updated rows."""
    with state_on_disk(stream.sparkSession):
        return for_each_batch(stream, handler, run, pinned, output_mode="update")
