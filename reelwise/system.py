"""End-to-end pipeline from a directory of CSV files to the prediction archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_valid_rating
from reelwise.model.als import train
from reelwise.model.settings import QUICK_SETTINGS, AlsSettings
from reelwise.plans.activity import backfill
from reelwise.plans.loading import load_delivery
from reelwise.plans.training import split
from reelwise.sources.deliveries import Delivery
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import MOVIES, RATINGS, Namespace
from reelwise.sources.topics import FileTopic
from reelwise.streaming.predicting import predict
from reelwise.streaming.predictions import archive_messages, prediction_archive
from reelwise.streaming.runner import StreamRunConfig


def run_from_files(
    delivery: Delivery, work_dir: str, settings: AlsSettings = QUICK_SETTINGS
) -> DataFrame:
    """Load, train, publish the activity, score it as a stream and archive the predictions, all under ``work_dir``.

    Every stage is idempotent or skipped once complete, so repeating the call resumes an interrupted run.
    Returns a summary of the archive per user and movie: ``n_documents`` and their ``prediction``, which
    is null if the documents have conflicting values.
    """
    spark = delivery.spark
    tables = Namespace(spark, f"{work_dir}/tables")
    store = ModelStore(spark, f"{work_dir}/model")
    activity = FileTopic(spark, f"{work_dir}/activity")
    predictions = FileTopic(spark, f"{work_dir}/predictions")
    archive = prediction_archive(spark, f"{work_dir}/archive")
    run = StreamRunConfig(f"{work_dir}/checkpoints", until_caught_up=True)

    load_delivery(delivery, tables)
    if not store.version():
        training_ratings = split(
            tables.table(RATINGS).read().filter(is_valid_rating())
        ).training
        with ScratchFolder(spark, "model") as scratch:
            store.save(train(training_ratings, settings, scratch), overwrite=True)
    backfill(delivery, activity, token="backfill")
    predict(
        activity,
        store.load(),
        tables.table(MOVIES).read(),
        predictions,
        tables,
        run.part("predict"),
    ).wait()
    archive_messages(predictions, archive, run.part("archive")).wait()

    by_user_movie = archive.read().groupBy("user_id", "movie_id")
    consistent_prediction = F.when(
        F.min("prediction") == F.max("prediction"), F.max("prediction")
    )
    return by_user_movie.agg(
        F.count("*").alias("n_documents"), consistent_prediction.alias("prediction")
    )
