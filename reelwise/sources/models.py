"""Versioned storage for factor models."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.session import map_concurrently
from reelwise.sources.commits import CommitLog
from reelwise.sources.files import Location, write_searchable

_SETTINGS = ("rank", "cold_start", "user_column", "movie_column", "training")


def _write_vectors(vectors: DataFrame, path: str) -> None:
    typed_df = vectors.select(
        F.col("id").cast("bigint"), F.col("features").cast("array<float>")
    )
    write_searchable(typed_df, ["id"], path)


class ModelStore:
    """A directory that stores the current model and its previous versions.

    A version can be loaded only after it is committed, and saving does not affect jobs that use an older version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the latest committed model version, or 0 if there is none."""
        return self._log.version()

    def check_writable(self, overwrite: bool) -> None:
        """Raise if the directory exists and ``overwrite`` is false, so a job can fail fast before training."""
        if not overwrite and self._log.folder.exists():
            raise FileExistsError(
                f"{self._log.folder.path} exists; ask to overwrite it or choose another folder"
            )

    def save(self, model: FactorModel, overwrite: bool = False) -> int:
        """Save ``model`` as a new version and return its number. Requires ``overwrite`` if the directory exists."""
        self.check_writable(overwrite)
        version = self.version() + 1
        with self._log.commit(version, since=1) as path:
            factors = {"users": model.users, "movies": model.movies}
            map_concurrently(
                self._spark,
                lambda entity: _write_vectors(factors[entity], f"{path}/{entity}"),
                factors,
            )
            settings = {name: getattr(model, name) for name in _SETTINGS}
            Location(self._spark, f"{path}/settings.json").write_text(
                json.dumps(settings, indent=2)
            )
        return version

    def load(self, version: int | None = None) -> FactorModel:
        """Load the given model version, defaulting to the latest."""
        if (commit := self._log.find(version or self.version())) is None:
            raise FileNotFoundError(
                f"{self._log.folder.path} holds no complete model of that version"
            )
        settings = json.loads(
            Location(self._spark, f"{commit.path}/settings.json").read_text()
        )
        reader = self._spark.read.schema(VECTOR_SCHEMA)
        return FactorModel(
            reader.parquet(f"{commit.path}/users"),
            reader.parquet(f"{commit.path}/movies"),
            **settings,
        )
