"""A partitioned log of broker records. Each partition can be read independently and in order."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.numbering import numbered
from reelwise.session import cached, inline_table
from reelwise.sources.commits import CommitLog

RECORD_SCHEMA = "msg_offset bigint, partition_no int, send_position bigint, msg_key string, msg_value string"


class PartitionedLog:
    """A log partitioned by ``partition_no``, where ``send_position`` is a gapless, 1-based sequence per partition.

    Appends are atomic. Files are sorted by partition, so reading one partition can skip the others.
    """

    def __init__(self, spark: SparkSession, log_dir: str, n_partitions: int = 8):
        self.spark = spark
        self.n_partitions = n_partitions
        self._log = CommitLog(spark, log_dir)

    def append(self, records: DataFrame, token: str) -> None:
        """Append records in ``msg_offset`` order, using ``token`` as an idempotency key.

        Raises ``ValueError`` if an offset is not greater than the last one written to its partition, or if the
        partition count has changed. Either would break the ordering that consumers rely on.
        """
        manifest = self._log.manifest()
        if token in manifest.tokens:
            return
        if manifest.notes.get("n_partitions", self.n_partitions) != self.n_partitions:
            raise ValueError(
                f"{self._log.folder.path} has {manifest.notes['n_partitions']} partitions"
            )
        with cached(records):
            stats_df = records.groupBy("partition_no").agg(
                F.count("*"), F.min("msg_offset"), F.max("msg_offset")
            )
            partition_stats = sorted(stats_df.collect())
            metadata, position_shifts = {"n_partitions": self.n_partitions}, [
                0
            ] * self.n_partitions
            cumulative_counts = accumulate(
                (stats[1] for stats in partition_stats), initial=0
            )
            for (partition_no, count, min_offset, max_offset), n_preceding in zip(
                partition_stats, cumulative_counts
            ):
                if min_offset <= manifest.notes.get(
                    f"last_offset_{partition_no}", min_offset - 1
                ):
                    raise ValueError(
                        f"offset {min_offset} comes after a later one of partition {partition_no} was sent"
                    )
                n_sent = manifest.notes.get(f"n_sent_{partition_no}", 0)
                position_shifts[partition_no] = n_sent - n_preceding
                metadata |= {
                    f"n_sent_{partition_no}": n_sent + count,
                    f"last_offset_{partition_no}": max_offset,
                }
            # Only the latest commit stays live, which keeps the manifest small. Reads use the full commit history.
            version = self._log.version() + 1
            with (
                self._log.commit(version, since=1, token=token, **metadata) as path,
                numbered(
                    records.orderBy("partition_no", "msg_offset"), "send_position"
                ) as (numbered_df, _),
            ):
                position = (
                    F.col("send_position")
                    + F.lit(position_shifts)[F.col("partition_no")]
                )
                numbered_df.withColumn("send_position", position).write.parquet(path)

    def read(self) -> DataFrame:
        """Read all records in the log."""
        paths = [commit.path for commit in self._log.history()]
        if not paths:
            return inline_table(self.spark, [], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(*paths)

    def read_partition(self, partition_no: int, after_position: int = 0) -> DataFrame:
        """Read one partition's records in order, starting after ``after_position``."""
        predicate = (F.col("partition_no") == partition_no) & (
            F.col("send_position") > after_position
        )
        return self.read().filter(predicate).orderBy("send_position")
