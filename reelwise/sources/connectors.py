"""Spark data source connectors for external systems such as databases and search engines."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelwise.sources.tables import TableSpec


def conform_columns(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Cast columns to the schema of ``spec``. Failed casts become null; genres become a sorted set without nulls."""
    cast_columns = {
        column.name: df[column.name].try_cast(column.dataType)
        for column in StructType.fromDDL(spec.schema)
    }
    if "genres" in cast_columns:
        cast_columns["genres"] = F.sort_array(
            F.array_distinct(F.array_compact(cast_columns["genres"]))
        )
    return cast_columns


@dataclass(frozen=True)
class Connector:
    """A data source format and its options. The connector package must be on Spark's classpath."""

    spark: SparkSession
    format: str
    # Options often hold credentials, so keep them out of logs and error messages.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read all rows from the source."""
        return self.spark.read.format(self.format).options(**self.options).load()

    def read_as(
        self, spec: TableSpec, column_mapping: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the source in place with the schema of ``spec``, dropping rows with null keys. Keys must be unique."""
        df = self.read().withColumnsRenamed(dict(column_mapping or {}))
        cast_columns = conform_columns(df, spec)
        return df.select(
            *(column.alias(name) for name, column in cast_columns.items())
        ).dropna(subset=spec.key)

    def write(self, df: DataFrame) -> None:
        """Write rows in append mode, which a store with primary keys treats as an upsert."""
        df.write.format(self.format).options(**self.options).mode("append").save()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return an append-mode stream writer. The caller must set a checkpoint location and start it."""
        return stream.writeStream.format(self.format).options(**self.options)
