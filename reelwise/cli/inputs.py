"""Factories that build job inputs from CLI flags, looked up by the job's parameter names."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.model.factors import FactorModel
from reelwise.model.settings import AlsSettings
from reelwise.plans.training import distinct_interactions
from reelwise.sources.connectors import Connector
from reelwise.sources.deliveries import Delivery
from reelwise.sources.models import ModelStore
from reelwise.sources.partitioned import PartitionedLog
from reelwise.sources.tables import MOVIES, RATINGS, Namespace, TableSpec
from reelwise.sources.topics import Topic, open_topic
from reelwise.streaming.ingest import activity_index, message_log
from reelwise.streaming.predictions import prediction_archive
from reelwise.streaming.runner import StreamRunConfig


def _create_delivery(
    spark: SparkSession,
    input_dir: str,
    multiline: Sequence[str] = Delivery.multiline,
    crlf_only: bool = False,
) -> Delivery:
    return Delivery(spark, input_dir, tuple(multiline), crlf_only)


def _tables(spark: SparkSession, tables_dir: str) -> Namespace:
    return Namespace(spark, tables_dir)


def _ratings(
    spark: SparkSession,
    tables_dir: str | None = None,
    ratings_source: str | None = None,
    ratings_option: Mapping[str, str] | None = None,
    ratings_rename: Mapping[str, str] | None = None,
) -> DataFrame:
    if ratings_source:
        return Connector(spark, ratings_source, ratings_option or {}).read_as(
            RATINGS, ratings_rename
        )
    return _read_table(spark, tables_dir, RATINGS)


def _movies(
    spark: SparkSession,
    tables_dir: str | None = None,
    movies_source: str | None = None,
    movies_option: Mapping[str, str] | None = None,
    movies_rename: Mapping[str, str] | None = None,
) -> DataFrame:
    if movies_source:
        return Connector(spark, movies_source, movies_option or {}).read_as(
            MOVIES, movies_rename
        )
    return _read_table(spark, tables_dir, MOVIES)


def _read_table(
    spark: SparkSession, tables_dir: str | None, spec: TableSpec
) -> DataFrame:
    if tables_dir is None:
        raise ValueError(f"expected --tables-dir or --{spec.name}-source")
    return Namespace(spark, tables_dir).open(spec.name).read()


def _store(spark: SparkSession, model_dir: str) -> ModelStore:
    return ModelStore(spark, model_dir)


def _open_new_model_store(spark: SparkSession, new_model_dir: str) -> ModelStore:
    return ModelStore(spark, new_model_dir)


def _model(store: ModelStore, model_version: int | None = None) -> FactorModel:
    return store.load(model_version)


def _open_activity_topic(spark: SparkSession, activity_topic: str) -> Topic:
    return open_topic(spark, activity_topic)


def _predictions(spark: SparkSession, prediction_topic: str) -> Topic:
    return open_topic(spark, prediction_topic)


def _requests(spark: SparkSession, requests_dir: str) -> DataFrame:
    return spark.read.parquet(requests_dir)


def _create_connector(
    spark: SparkSession, data_source: str, option: Mapping[str, str] | None = None
) -> Connector:
    return Connector(spark, data_source, option or {})


INPUT_FACTORIES: dict[str, Callable] = {
    "delivery": _create_delivery,
    "rating_records": lambda delivery: delivery.records("ratings"),
    "link_lines": lambda delivery: delivery.lines("links"),
    "tables": _tables,
    "movies": _movies,
    "links": lambda tables: tables.open("links").read(),
    "ratings": _ratings,
    "tags": lambda tables: tables.open("tags").read(),
    "interactions": distinct_interactions,
    "store": _store,
    "model": _model,
    "new_store": _open_new_model_store,
    "new_model": lambda new_store: new_store.load(),
    "settings": AlsSettings,
    "pairs": _requests,
    "users": _requests,
    "activity": _open_activity_topic,
    "activity_log": lambda activity: activity.read_spread(),
    "predictions": _predictions,
    "prediction_log": lambda predictions: predictions.read_spread(),
    "run": StreamRunConfig,
    "archive": prediction_archive,
    "index": activity_index,
    "clean_log": message_log,
    "partitioned_log": PartitionedLog,
    "connector": _create_connector,
}

FLAG_HELP = {
    "input_dir": "the folder of delivered movies*, links*, ratings* and tags* CSV files",
    "multiline": "the kinds of file whose quoted fields may hold line breaks",
    "crlf_only": "only CR LF ends a line of movies or links, so titles may hold other line breaks",
    "tables_dir": "the folder that holds the keyed tables",
    "ratings_source": "a Spark data source to read the ratings from in place, instead of the keyed table",
    "ratings_option": "an option of that data source; may be repeated",
    "ratings_rename": "OLD=NEW for one of its columns; may be repeated",
    "movies_source": "a Spark data source to read the catalogue from in place, instead of the keyed table",
    "movies_option": "an option of that data source; may be repeated",
    "movies_rename": "OLD=NEW for one of its columns; may be repeated",
    "release_dir": "a new folder for the four CSV files",
    "table": "the name of a table in that folder",
    "model_dir": "the folder that holds the saved model",
    "model_version": "an earlier version to use instead of the current one",
    "new_model_dir": "the folder of the new model",
    "overwrite": "save a new version even though the model folder exists",
    "requests_dir": "Parquet files with the requested user_id and movie_id",
    "activity_topic": "FOLDER[?messages_per_file=N], or kafka://host:port/topic[?partitions=N&option=value]",
    "prediction_topic": "FOLDER[?messages_per_file=N], or kafka://host:port/topic[?partitions=N&option=value]",
    "token": "a name for this write, under which a file topic takes it only once",
    "checkpoint": "the job's own folder; starting with it again resumes the job",
    "trigger_interval": "the time between two batches",
    "batch_limit": "the most files, or Kafka messages, in one batch",
    "until_caught_up": "work through what has arrived, then end",
    "expected_rows": "roughly how many ratings, scores or visits a stateful job will come to remember",
    "max_messages": "the messages in one batch",
    "data_source": "the name of a Spark data source, such as json or jdbc",
    "option": "an option of the data source; may be repeated",
    "rename": "OLD=NEW for a column; may be repeated",
    "data_dir": "a snapshot folder with one Parquet table for each input",
    "k": "the length of each list",
}
