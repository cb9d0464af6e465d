"""Model evaluation queries over stored ratings and published predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import evaluation, experiments, training
from reelwise.sources.snapshot import Snapshot


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE and count the ratings it cannot score."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.model_error(snapshot.model, snapshot.ratings)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the mean-rating baselines that a trained model should outperform."""
    return evaluation.mean_baselines(Snapshot(spark, data_dir).ratings)


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error and bias per genre."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.error_per_genre(snapshot.model, snapshot.ratings, snapshot.movies)


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's coverage and error by user activity level."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.error_per_activity_band(snapshot.model, snapshot.ratings)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the actual ratings in each predicted score bucket."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.calibration(snapshot.model, snapshot.ratings)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at 10 for the saved model, treating liked movies as relevant."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.list_quality(snapshot.model, snapshot.ratings)


def holdout_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the explicit-feedback, implicit-feedback and popularity recommenders on held-out likes."""
    return experiments.compare_recommenders(Snapshot(spark, data_dir).ratings)


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in users' top 10 movies before and after warm-start retraining on the stored ratings."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.list_churn(
        snapshot.model,
        training.retrain_with_warm_start(snapshot.model, snapshot.ratings),
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-movie drift between the published predictions and the saved model's scores."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.drift(snapshot.model, snapshot.predictions.read_spread())
