"""Message topics backed by Parquet files or Kafka. Both expose the same four-column schema."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.messages import get_partition_id
from reelwise.operators.numbering import numbered
from reelwise.operators.sizing import repartition_if_small
from reelwise.session import inline_table
from reelwise.sources.files import Location, NumberedFolder

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_key string, msg_value string, arrived_at timestamp"
)

# Similar messages compress very well, so files are split by record count to let readers decode in parallel.
MESSAGES_PER_FILE = 200_000


class Topic(ABC):
    """An append-only log of messages. ``msg_offset`` identifies a message and increases in log order."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all available messages as a batch."""

    def read_spread(self) -> DataFrame:
        """Read all available messages, repartitioning if needed so decoding uses every core."""
        return repartition_if_small(self.read(), "msg_offset")

    @abstractmethod
    def subscribe(self, batch_limit: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, optionally limiting the size of each micro-batch."""

    @abstractmethod
    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Append ``msg_key`` and ``msg_value``. ``token`` is an idempotency key used to detect retries."""


class FileTopic(Topic):
    """A topic backed by a directory of Parquet files, or by a single read-only file.

    Each write is committed by renaming its directory, and writes with a token are idempotent. This
    requires atomic renames, as on HDFS, and a single writer at a time. ``batch_limit`` counts files, each
    written with at most ``messages_per_file`` messages.

    ``is_complete`` marks a bounded topic, so its current size can be used to decide how to repartition the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        is_complete: bool = False,
        messages_per_file: int = MESSAGES_PER_FILE,
    ):
        self._spark = spark
        self._location = Location(spark, path)
        self._messages_per_file = messages_per_file
        self._is_complete = is_complete

    def read(self) -> DataFrame:
        if not self._is_complete and not self._location.exists():
            return inline_table(self._spark, [], MESSAGE_SCHEMA)
        return self._spark.read.schema(MESSAGE_SCHEMA).parquet(
            self._location.path, recursiveFileLookup=True
        )

    def subscribe(self, batch_limit: int | None = None) -> DataFrame:
        reader = self._spark.readStream.schema(MESSAGE_SCHEMA)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        if self._location.is_file():
            # Spark can stream a single file only if its path is a glob pattern.
            parent, slash, name = self._location.path.rpartition("/")
            stream = reader.parquet(f"{parent}{slash}{{{name}}}")
        else:
            if not self._is_complete:
                self._location.make_folder()
            stream = reader.parquet(self._location.path, recursiveFileLookup=True)
        return (
            repartition_if_small(stream, "msg_offset", n_bytes=self._location.size())
            if self._is_complete
            else stream
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        if token and self._has_published(token):
            return
        segment_no, last_offset, _ = next(self._segments(), None) or (
            0,
            self._last_foreign_offset(),
            "",
        )
        staging_dir = self._location / f"_pending-{uuid4().hex}"
        with numbered(
            messages.select("msg_key", "msg_value"), "msg_offset", last_offset + 1
        ) as (numbered_df, count):
            if count:
                writer = numbered_df.withColumn(
                    "arrived_at", F.current_timestamp()
                ).write
                writer.option("maxRecordsPerFile", self._messages_per_file).parquet(
                    staging_dir.path
                )
                segment_name = (
                    f"{segment_no + 1:010d}-upto-{last_offset + count}-{token or ''}"
                )
                staging_dir.rename(NumberedFolder(self._location).place(segment_name))

    def _segments(self) -> Iterator[tuple[int, int, str]]:
        """Yield the sequence number, last offset and token of each segment, newest first."""
        for name in NumberedFolder(self._location).newest_first():
            if match := re.fullmatch("([0-9]+)-upto-([0-9]+)-(.*)", name):
                yield int(match[1]), int(match[2]), match[3]

    def _has_published(self, token: str) -> bool:
        """Return whether ``token`` has already been published.

        Streaming tokens have the form ``writer.batch``. A stream retries only its latest batch, so the search
        stops at that writer's newest segment.
        """
        writer_id = (
            token.rpartition(".")[0]
            if re.fullmatch(r"[0-9a-f-]{36}\.[0-9]+", token)
            else None
        )
        published_tokens = (segment_token for *_, segment_token in self._segments())
        return token == next(
            (
                t
                for t in published_tokens
                if t == token or t.rpartition(".")[0] == writer_id
            ),
            None,
        )

    def _last_foreign_offset(self) -> int:
        """Return the highest offset in a directory populated by an external writer, with a minimum of 0."""
        if not self._location.names():
            return 0
        return self.read().agg(F.greatest(F.max("msg_offset"), F.lit(0))).first()[0]


class KafkaTopic(Topic):
    """A Kafka topic, accessed through Spark's ``spark-sql-kafka`` connector.

    Idempotency tokens are ignored, so a retried write produces duplicates. ``batch_limit`` counts messages.

    Kafka guarantees order only within a partition, and a message's key changes with its score. Producers therefore
    partition explicitly by user and movie, which requires the topic's ``n_partitions``.
    """

    # The low bits of msg_offset hold the partition ID, making it unique across partitions and ordered within each.
    PARTITION_BITS = 16

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        n_partitions: int | None = None,
    ):
        self._spark = spark
        self._name = name
        self._n_partitions = n_partitions
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def read(self) -> DataFrame:
        return self.as_messages(
            self._spark.read.load(format="kafka", **self.read_options())
        )

    def subscribe(self, batch_limit: int | None = None) -> DataFrame:
        return self.as_messages(
            self._spark.readStream.load(
                format="kafka", **self.read_options(batch_limit)
            )
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        self.as_records(messages).write.save(
            format="kafka", mode="append", topic=self._name, **self._options
        )

    def as_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records with ``partition``, ``key`` and ``value`` columns."""
        if not self._n_partitions:
            raise ValueError(
                f"to publish to {self._name}, add ?partitions=N to its address"
            )
        partition = get_partition_id(self._n_partitions).alias("partition")
        return messages.select(
            partition, F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )

    def read_options(self, batch_limit: int | None = None) -> dict[str, str]:
        """Return the connector options for reading from the earliest offset."""
        limit_options = (
            {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        )
        return {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            **limit_options,
            **self._options,
        }

    @classmethod
    def as_messages(cls, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the topic message schema."""
        return records.select(
            (F.shiftleft("offset", cls.PARTITION_BITS) + F.col("partition")).alias(
                "msg_offset"
            ),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("arrived_at"),
        )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """The topic at ``kafka://host:port,host:port/name?partitions=N&option=value`` or ``path?messages_per_file=N``."""
    if not uri.startswith("kafka://"):
        path, _, messages_per_file = uri.partition("?messages_per_file=")
        return FileTopic(
            spark, path, messages_per_file=int(messages_per_file or MESSAGES_PER_FILE)
        )
    parsed_uri = urlsplit(uri)
    if not parsed_uri.netloc or not parsed_uri.path.strip("/"):
        raise ValueError("expected kafka://servers/topic")
    options = dict(parse_qsl(parsed_uri.query))
    n_partitions = int(options.pop("partitions", 0))
    return KafkaTopic(
        spark, parsed_uri.netloc, parsed_uri.path.strip("/"), options, n_partitions
    )
