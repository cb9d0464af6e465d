"""Versioned storage for fitted classifiers and detectors, so every corpus delivery is scored by the same model."""

from pyspark.sql import SparkSession

from reelwise.llm.boosting import Forest
from reelwise.llm.pii import Detector
from reelwise.sources.commits import CommitLog
from reelwise.sources.files import Location

_FILE_NAMES = {Forest: "forest.json", Detector: "detector.json"}


def save(spark: SparkSession, folder: str, model: Forest | Detector) -> int:
    """Atomically save the model as the latest version and return its number. Earlier versions are retained."""
    log = CommitLog(spark, folder)
    version = log.version() + 1
    with log.commit(version, since=1) as path:
        Location(spark, f"{path}/{_FILE_NAMES[type(model)]}").write_text(
            model.to_json()
        )
    return version


def load[M: (Forest, Detector)](
    spark: SparkSession, folder: str, kind: type[M], version: int | None = None
) -> M:
    """Load the given model version, or the latest by default. The saved model must be of type ``kind``."""
    log = CommitLog(spark, folder)
    commit = log.find(version or log.version())
    if (
        commit is None
        or not (file := Location(spark, f"{commit.path}/{_FILE_NAMES[kind]}")).exists()
    ):
        raise FileNotFoundError(
            f"{folder} holds no {kind.__name__.lower()} of that version"
        )
    return kind.from_json(file.read_text())
