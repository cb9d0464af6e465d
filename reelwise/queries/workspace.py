"""Temporary storage for a single query's output."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwise.model.factors import FactorModel
from reelwise.session import run_concurrently
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import Namespace, TableSpec
from reelwise.sources.topics import FileTopic
from reelwise.streaming.runner import StreamRunConfig


class Workspace(ScratchFolder):
    """An initially empty namespace, model store, topic and stream checkpoint, kept until the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "query")
        self.tables = Namespace(spark, self.path("tables"))
        self.models = ModelStore(spark, self.path("model"))
        self.topic = FileTopic(spark, self.path("topic"))
        self.run = StreamRunConfig(self.path("checkpoint"), until_caught_up=True)

    def start_with(
        self, tables: Mapping[TableSpec, DataFrame], model: FactorModel | None = None
    ) -> None:
        """Seed the workspace with copies of the tables and optional model that a job will modify."""
        copy_jobs = [
            partial(self.tables.table(spec).create, df) for spec, df in tables.items()
        ]
        run_concurrently(
            self.tables.spark,
            *copy_jobs,
            *([partial(self.models.save, model)] if model else [])
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table from the workspace's namespace."""
        return self.tables.table(spec).read()
