"""Append-only Parquet streaming sinks with exactly-once semantics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StreamIndex:
    """A directory written by Spark's file sink. Filters on ``partition_by`` columns use partition pruning."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return an append-mode stream writer. The caller must set a checkpoint location and start it."""
        writer = (
            stream.select(self._columns())
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return writer.partitionBy(*self.partition_by)

    def read(self) -> DataFrame:
        """Read the rows from all committed batches."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self._columns())
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
