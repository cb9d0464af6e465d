"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import os
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.files import TemporaryFolder

# Environment variable for the scratch directory in local mode with no checkpoint directory. Ignored on a cluster.
LOCAL_SCRATCH_VARIABLE = "REELWISE_LOCAL_SCRATCH"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse, which executors share too."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or (is_local and os.environ.get(LOCAL_SCRATCH_VARIABLE))
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/reelwise-scratch"
    )


class ScratchFolder:
    """A private temporary directory, deleted when its ``with`` block exits or otherwise when the application ends."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = TemporaryFolder(spark, shared_root(spark), f"reelwise-{label}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return f"{self._folder.path}/{name}"

    def keep(
        self, df: DataFrame, compression: str | None = None, split_by: str | None = None
    ) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back to truncate its lineage."""
        path = self.path(uuid4().hex)
        df.write.parquet(path, compression=compression, partitionBy=split_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)
