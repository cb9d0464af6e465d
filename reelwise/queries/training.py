"""Queries for model training, persistence and experiments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model.biases import fit_biases
from reelwise.model.factors import union_with_side
from reelwise.model.segments import taste_segments
from reelwise.plans import experiments, nightly, training
from reelwise.plans.recommending import nest_recommendations
from reelwise.queries.workspace import Workspace
from reelwise.sources.snapshot import Snapshot
from reelwise.sources.tables import MOVIES, RATINGS, TableSpec

BACKTEST_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically label each rating as ``train`` (80%) or ``test``."""
    return training.label_split(Snapshot(spark, data_dir).ratings)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quick model on the training split; return user and movie factors, top 10 lists and holdout RMSE."""
    workspace = Workspace(spark)
    result = training.train_and_report(
        Snapshot(spark, data_dir).ratings, workspace.models, workspace.tables
    )

    def join_top_ids(
        factors: DataFrame, spec: TableSpec, key_col: str, recommended_col: str
    ) -> DataFrame:
        top_ids = nest_recommendations(workspace.read(spec), key_col).selectExpr(
            f"{key_col} as id", f"recommendations.{recommended_col} as top_ids"
        )
        return factors.join(top_ids, "id")

    users = join_top_ids(result.model.users, training.TOP_MOVIES, "user_id", "movie_id")
    movies = join_top_ids(
        result.model.movies, training.TOP_USERS, "movie_id", "user_id"
    )
    return union_with_side(users, movies).withColumn(
        "rmse", F.lit(result.rmse).cast("double")
    )


def train_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a serving model on all ratings, save it and return its factor vectors."""
    model = training.train_for_serving(
        Snapshot(spark, data_dir).ratings, Workspace(spark).models
    )
    return union_with_side(model.users, model.movies)


def model_save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the snapshot's model, then return its factors and settings."""
    store = Workspace(spark).models
    store.save(Snapshot(spark, data_dir).model)
    model = store.load()
    return union_with_side(model.users, model.movies).withColumns(
        {"model_rank": F.lit(model.rank), "cold_start": F.lit(model.cold_start)}
    )


def refit_and_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new ML pipeline and score the requested pairs, dropping cold-start pairs."""
    snapshot = Snapshot(spark, data_dir)
    return training.fit_pipeline(snapshot.ratings).transform(snapshot.requests)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out ratings with predictions from a well-regularised model trained on the remaining ratings."""
    return experiments.predict_held_out(Snapshot(spark, data_dir).ratings)


def backtest_by_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict ratings from ``cutoff`` onwards with a model trained on earlier ratings."""
    return experiments.backtest(Snapshot(spark, data_dir).ratings, cutoff)


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two ranks and three regularisation strengths, save the best model and return the holdout errors."""
    return experiments.tune(Snapshot(spark, data_dir).ratings, Workspace(spark).models)


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error on each of five cross-validation folds, showing how much a holdout estimate can vary."""
    return experiments.cross_validate(Snapshot(spark, data_dir).ratings)


def warm_start_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start a new model from the saved one and return the training error over five more iterations."""
    snapshot = Snapshot(spark, data_dir)
    return training.continue_training(
        snapshot.model, snapshot.ratings, Workspace(spark).models
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users with ratings but no factors, without retraining; save the model and return their vectors."""
    snapshot = Snapshot(spark, data_dir)
    return training.extend_model(
        snapshot.model, snapshot.ratings, Workspace(spark).models, "user"
    )


def fold_in_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in movies with ratings but no factors, without retraining; save the model and return their vectors."""
    snapshot = Snapshot(spark, data_dir)
    return training.extend_model(
        snapshot.model, snapshot.ratings, Workspace(spark).models, "movie"
    )


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating adjusted for movie bias, and each movie's adjusted for user bias."""
    return fit_biases(Snapshot(spark, data_dir).ratings)


def train_implicit_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 new movies per user, using 80% of the rated or tagged pairs as implicit feedback."""
    snapshot = Snapshot(spark, data_dir)
    train_pairs = training.split(
        training.distinct_interactions(snapshot.ratings, snapshot.tags)
    ).training
    return training.recommend_from_interactions(train_pairs).drop("score")


def cluster_user_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight preference clusters."""
    return taste_segments(Snapshot(spark, data_dir).model)


def retrain_and_publish_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh and return each user's top 10 movies, with titles and the model promotion result."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    workspace.start_with(
        {RATINGS: snapshot.ratings, MOVIES: snapshot.movies}, snapshot.model
    )
    result = nightly.refresh(
        snapshot.rating_records, workspace.tables, workspace.models
    )
    return workspace.read(nightly.NIGHTLY_RECOMMENDATIONS).withColumns(
        {
            "model_version": F.lit(result.model_version),
            "promoted": F.lit(result.promoted),
            "new_rmse": F.lit(result.new_rmse).cast("double"),
            "saved_rmse": F.lit(result.saved_rmse).cast("double"),
        }
    )
