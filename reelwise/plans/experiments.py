"""Offline experiments that train on one split of the ratings and evaluate on another."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_liked, is_valid_rating, split_bucket
from reelwise.model.als import AlsTrainer, train
from reelwise.model.factors import FactorModel
from reelwise.model.settings import (
    IMPLICIT_SETTINGS,
    SERVING_SETTINGS,
    AlsSettings,
    FitSpec,
)
from reelwise.plans.evaluation import errors_of_fits, list_quality_by_method
from reelwise.plans.recommending import LIST_LENGTH
from reelwise.plans.training import materialize_split, mean_rating, usable_ratings
from reelwise.session import inline_table
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder

_ERROR_METRICS_SCHEMA = "n_scored bigint, baseline_rmse double, rmse double"


def predict_held_out(
    ratings: DataFrame, settings: AlsSettings = SERVING_SETTINGS
) -> DataFrame:
    """Fit a model on the training split and return the held-out ratings it can score, with a ``prediction`` column."""
    training, held_out = materialize_split(ratings)
    return train(training, settings).predict(held_out)


def backtest(
    ratings: DataFrame, cutoff: datetime, settings: AlsSettings = SERVING_SETTINGS
) -> DataFrame:
    """Train on ratings before ``cutoff`` and predict those at or after it, flagging cold-start rows as ``is_cold``."""
    valid_ratings = ratings.filter(is_valid_rating())
    model = train(valid_ratings.filter(F.col("rated_at") < cutoff), settings)
    scored = model.predict(valid_ratings.filter(F.col("rated_at") >= cutoff), "keep")
    return scored.selectExpr(
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        "prediction is null as is_cold",
        "prediction",
    )


def tune(
    ratings: DataFrame,
    store: ModelStore,
    ranks: Sequence[int] = (5, 10),
    regularisations: Sequence[float] = (0.01, 0.1, 0.3),
    iterations: int = SERVING_SETTINGS.iterations,
    overwrite: bool = False,
) -> DataFrame:
    """Grid-search rank and regularisation, save the model with the lowest hold-out RMSE and return all results.

    The models share one shuffle of the ratings and, memory permitting, each iteration's scan.
    """
    store.check_writable(overwrite)
    spark = ratings.sparkSession
    grid = [
        AlsSettings(rank, iterations, regularisation)
        for rank in ranks
        for regularisation in regularisations
    ]
    with ScratchFolder(spark, "tuning") as scratch:
        training, held_out = materialize_split(ratings, scratch)
        with AlsTrainer(training, [FitSpec(settings) for settings in grid]) as trainer:
            models = trainer.run(scratch)
        fit_index = F.explode(F.lit(list(range(len(grid))))).alias("fit")
        metrics = errors_of_fits(
            models,
            held_out.select(
                "*", F.lit(mean_rating(training)).alias("constant"), fit_index
            ),
        )
        rmses = [rmse for *_, rmse in metrics]
        best_index = min(
            range(len(grid)), key=lambda i: math.inf if rmses[i] is None else rmses[i]
        )
        store.save(models[best_index].noting(holdout_rmse=rmses[best_index]), overwrite)

    rows = [
        (i + 1, settings.rank, settings.regularisation, *metrics[i], i == best_index)
        for i, settings in enumerate(grid)
    ]
    return inline_table(
        spark,
        rows,
        f"setting int, model_rank int, regularisation double, {_ERROR_METRICS_SCHEMA}, is_best boolean",
    )


def cross_validate(
    ratings: DataFrame, n_folds: int = 5, settings: AlsSettings = SERVING_SETTINGS
) -> DataFrame:
    """Run k-fold cross-validation and return each fold's RMSE alongside that of a training-mean baseline.

    The models share one shuffle of the ratings and, memory permitting, each iteration's scan.
    """
    if not 2 <= n_folds <= 100:
        raise ValueError(f"expected 2 to 100 folds, got {n_folds}")
    spark = ratings.sparkSession
    with ScratchFolder(spark, "folds") as scratch:
        with_folds = scratch.keep(
            usable_ratings(ratings).withColumn(
                "fold", F.floor(split_bucket() * n_folds / 100)
            )
        )
        with AlsTrainer(
            with_folds,
            [FitSpec(settings, without_fold=fold) for fold in range(n_folds)],
        ) as trainer:
            models = trainer.run(scratch)
        n_test, rating_sums = Counter(), Counter()
        for fold, count, total in (
            with_folds.groupBy("fold").agg(F.count("*"), F.sum("rating")).collect()
        ):
            n_test[fold], rating_sums[fold] = count, total
        n_train = [n_test.total() - n_test[fold] for fold in range(n_folds)]
        train_means = F.lit(
            [
                (rating_sums.total() - rating_sums[fold]) / max(n_train[fold], 1)
                for fold in range(n_folds)
            ]
        )
        held_out = with_folds.withColumns(
            {"fit": F.col("fold").cast("int"), "constant": train_means[F.col("fold")]}
        )
        metrics = errors_of_fits(models, held_out)
    rows = [
        (fold, n_train[fold], n_test[fold], *metrics[fold]) for fold in range(n_folds)
    ]
    return inline_table(
        spark, rows, f"fold int, n_train bigint, n_test bigint, {_ERROR_METRICS_SCHEMA}"
    )


def _build_popularity_model(training: DataFrame, users: DataFrame) -> FactorModel:
    """Build a rank-1 model that scores each movie by its number of likes, regardless of the user."""
    like_count = F.array(F.count_if(is_liked()).cast("double")).alias("features")
    movie_factors = training.groupBy(F.col("movie_id").alias("id")).agg(like_count)
    return FactorModel(
        users.select("id", F.array(F.lit(1.0)).alias("features")), movie_factors, rank=1
    )


def compare_recommenders(
    ratings: DataFrame, settings: AlsSettings = SERVING_SETTINGS, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare hold-out ranking metrics for explicit ALS (``stars``), implicit ALS (``engagement``) and ``popularity``.

    Low rating error does not imply good rankings, so use these metrics to choose which ``method`` to serve.
    All three are fitted on the training split and exclude a user's training movies from their recommendations.
    """
    spark = ratings.sparkSession
    training, held_out = materialize_split(ratings)
    implicit_settings = replace(
        IMPLICIT_SETTINGS, rank=settings.rank, iterations=settings.iterations
    )
    with AlsTrainer(
        training, [FitSpec(settings), FitSpec(implicit_settings, ignores_stars=True)]
    ) as trainer:
        explicit_model, implicit_model = trainer.run(ScratchFolder(spark, "models"))
    models = {
        "stars": explicit_model,
        "engagement": implicit_model,
        "popularity": _build_popularity_model(training, explicit_model.users),
    }
    return list_quality_by_method(models, held_out, k, seen=training)
