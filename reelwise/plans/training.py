"""Training jobs. Each takes the ratings table as stored and trains on the ratings within the valid range."""

from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_in_train_split, is_valid_rating
from reelwise.model.als import AlsTrainer, train
from reelwise.model.estimator import Recommender
from reelwise.model.factors import FactorModel
from reelwise.model.settings import (
    IMPLICIT_SETTINGS,
    QUICK_SETTINGS,
    SERVING_SETTINGS,
    UPDATE_SETTINGS,
    AlsSettings,
    FitSpec,
)
from reelwise.operators.keyed import find_unmatched_rows
from reelwise.operators.least_squares import fit_vectors
from reelwise.operators.sizing import repartition_if_small
from reelwise.plans.evaluation import model_error
from reelwise.plans.recommending import LIST_LENGTH, top_movies, top_users
from reelwise.session import inline_table, map_concurrently, run_concurrently
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import Namespace, TableSpec

TOP_MOVIES = TableSpec(
    "top_movies",
    "user_id bigint, rank int, movie_id bigint, score float",
    ("user_id", "rank"),
)
TOP_USERS = TableSpec(
    "top_users",
    "movie_id bigint, rank int, user_id bigint, score float",
    ("movie_id", "rank"),
)
TOP_MOVIES_PREVIEW = replace(TOP_MOVIES, name="top_movies_preview")
TOP_USERS_PREVIEW = replace(TOP_USERS, name="top_users_preview")

FactorSide = Literal["user", "movie"]


class TrainTestSplit(NamedTuple):
    """Disjoint training and held-out rows."""

    training: DataFrame
    held_out: DataFrame


class TrainingRun(NamedTuple):
    """A trained model and its hold-out error."""

    model: FactorModel
    rmse: float | None

    def __str__(self) -> str:
        return f"hold-out RMSE: {self.rmse}"


def split(pairs: DataFrame) -> TrainTestSplit:
    """Split rows 80/20 by a hash of user and movie."""
    return TrainTestSplit(
        pairs.filter(is_in_train_split()), pairs.filter(~is_in_train_split())
    )


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Select the ids and values of valid ratings, in enough partitions to parallelise hashing across all cores."""
    return repartition_if_small(
        ratings.filter(is_valid_rating()).select("user_id", "movie_id", "rating"),
        "user_id",
        "movie_id",
    )


def materialize_split(
    ratings: DataFrame, scratch: ScratchFolder | None = None
) -> TrainTestSplit:
    """Materialize the 80/20 split of the valid ratings, so that repeated scans do not recompute the hash."""
    scratch = scratch or ScratchFolder(ratings.sparkSession, "split")
    labelled = scratch.keep(
        usable_ratings(ratings).withColumn("is_training", is_in_train_split())
    )
    return TrainTestSplit(
        *(
            labelled.filter(F.col("is_training") == flag).drop("is_training")
            for flag in (True, False)
        )
    )


def label_split(ratings: DataFrame) -> DataFrame:
    """Label every rating with its ``subset``, ``train`` or ``test``."""
    subset = F.when(is_in_train_split(), "train").otherwise("test")
    return ratings.select("user_id", "movie_id", "rating", subset.alias("subset"))


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the mean of ``rating``, or None if there are no rows."""
    return ratings.agg(F.avg("rating")).first()[0]


def train_and_report(
    ratings: DataFrame,
    store: ModelStore,
    tables: Namespace,
    settings: AlsSettings = QUICK_SETTINGS,
    overwrite: bool = False,
    n_previews: int = 3,
) -> TrainingRun:
    """Train on 80% of the ratings, evaluate on the rest, save the model and write the top movies and top users.

    The results for the first ``n_previews`` users and movies by id are also written to small preview tables.
    """
    store.check_writable(overwrite)

    def evaluate_and_save() -> float | None:
        rmse = model_error(model, held_out).first().rmse
        store.save(model.noting(holdout_rmse=rmse), overwrite)
        return rmse

    def publish(
        recommendations: DataFrame,
        factors: DataFrame,
        spec: TableSpec,
        preview_spec: TableSpec,
    ) -> None:
        tables.table(spec).replace(recommendations)
        preview_ids = [
            row.id for row in factors.select("id").orderBy("id").take(n_previews)
        ]
        tables.table(preview_spec).replace(
            tables.table(spec).read().filter(F.col(spec.key[0]).isin(preview_ids))
        )

    with ScratchFolder(ratings.sparkSession, "split") as scratch:
        training, held_out = materialize_split(ratings, scratch)
        model = train(training, settings)
        rmse, *_ = run_concurrently(
            ratings.sparkSession,
            evaluate_and_save,
            lambda: publish(
                top_movies(model), model.users, TOP_MOVIES, TOP_MOVIES_PREVIEW
            ),
            lambda: publish(
                top_users(model), model.movies, TOP_USERS, TOP_USERS_PREVIEW
            ),
        )
    return TrainingRun(model, rmse)


def train_for_serving(
    ratings: DataFrame,
    store: ModelStore,
    settings: AlsSettings = SERVING_SETTINGS,
    overwrite: bool = False,
) -> FactorModel:
    """Train on all valid ratings, with no hold-out set, and save the model."""
    store.check_writable(overwrite)
    model = train(ratings.filter(is_valid_rating()), settings)
    store.save(model, overwrite)
    return model


def fit_pipeline(
    ratings: DataFrame, settings: AlsSettings = QUICK_SETTINGS
) -> PipelineModel:
    """Fit an ML pipeline on the training split. The result can be saved and reused to score user-movie pairs."""
    stage = Recommender(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        seed=settings.seed,
    )
    with ScratchFolder(ratings.sparkSession, "split") as scratch:
        return Pipeline(stages=[stage]).fit(
            materialize_split(ratings, scratch).training
        )


def retrain_with_warm_start(
    model: FactorModel,
    ratings: DataFrame,
    settings: AlsSettings = UPDATE_SETTINGS,
    scratch: ScratchFolder | None = None,
) -> FactorModel:
    """Train on all valid ratings, warm-starting from a model. New ids get vectors; ids without ratings keep theirs."""
    return model.updated_by(
        train(
            ratings.filter(is_valid_rating()),
            replace(settings, rank=model.rank),
            scratch,
            start=model,
        )
    )


def _compute_training_error(fitted: DataFrame) -> Row:
    n_ratings = F.coalesce(F.sum("n_ratings"), F.lit(0))
    return fitted.agg(
        n_ratings, F.sqrt(F.try_divide(F.sum("squared_error"), n_ratings))
    ).first()


def continue_training(
    model: FactorModel,
    ratings: DataFrame,
    new_store: ModelStore,
    iterations: int = 5,
    regularisation: float = 0.01,
) -> DataFrame:
    """Refine a model on the ratings that it can score, and save the result to a new folder.

    Each iteration refits the rated movies, then the users who rated them; other vectors are unchanged. Returns the
    training error before the first iteration (``round_no`` 0) and after each.
    """
    new_store.check_writable(overwrite=False)
    spark = ratings.sparkSession
    settings = AlsSettings(model.rank, iterations, regularisation)
    scored = model.score(ratings.filter(is_valid_rating()))

    with ScratchFolder(spark, "warm-start") as scratch:
        training = scratch.keep(
            scored.selectExpr(
                "user_id",
                "movie_id",
                "rating",
                "pow(score - rating, 2) as squared_error",
            )
        )
        with AlsTrainer(training, [FitSpec(settings)]) as trainer:
            error_dfs = [training.withColumn("n_ratings", F.lit(1))]
            movie_factors = fit_vectors(
                training, "movie_id", model.users, settings.penalty()
            )
            for iteration in range(1, iterations + 1):
                step = trainer.steps.step(movie_factors, trainer.fits)
                error_dfs.append(step.users())
                if iteration < iterations:
                    movie_factors = step.next_movies()
            errors = map_concurrently(spark, _compute_training_error, error_dfs)
            [refined] = trainer.finish(movie_factors, trainer.fits, scratch)
        new_store.save(model.updated_by(refined))
    rows = [(round_no, *error) for round_no, error in enumerate(errors)]
    return inline_table(spark, rows, "round_no int, n_ratings bigint, rmse double")


def fold_in(
    model: FactorModel,
    ratings: DataFrame,
    side: FactorSide = "user",
    regularisation: float = 0.01,
    scratch: ScratchFolder | None = None,
) -> tuple[FactorModel, DataFrame]:
    """Fit vectors for new users or movies by least squares, keeping all existing factors fixed.

    Returns the extended model, and the new factors with their id, ``n_ratings`` and double-precision ``features``.
    """
    id_col = f"{side}_id"
    existing_factors, opposite_factors = {
        "user": (model.users, model.movies),
        "movie": (model.movies, model.users),
    }[side]
    scratch = scratch or ScratchFolder(ratings.sparkSession, "fold-in")
    unmatched_ratings = find_unmatched_rows(
        ratings.filter(is_valid_rating()), id_col, existing_factors, scratch
    )
    penalty = AlsSettings(model.rank, regularisation=regularisation).penalty()
    new_factors = scratch.keep(
        fit_vectors(unmatched_ratings, id_col, opposite_factors, penalty)
    )
    extended = existing_factors.select("id", "features").unionByName(
        new_factors.select("id", F.col("features").cast("array<float>"))
    )
    return replace(model, **{f"{side}s": extended}), new_factors.select(
        F.col("id").alias(id_col), "n_ratings", "features"
    )


def extend_model(
    model: FactorModel,
    ratings: DataFrame,
    store: ModelStore,
    side: FactorSide = "user",
    regularisation: float = 0.01,
) -> DataFrame:
    """Fold new users or movies into a model, save it as the store's next version and return the new factors."""
    extended, new_factors = fold_in(model, ratings, side, regularisation)
    store.save(extended, overwrite=True)
    return new_factors


def distinct_interactions(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have a rating or a tag, regardless of its value."""
    return (
        ratings.select("user_id", "movie_id")
        .union(tags.select("user_id", "movie_id"))
        .distinct()
    )


def train_implicit(
    interactions: DataFrame, settings: AlsSettings = IMPLICIT_SETTINGS
) -> FactorModel:
    """Train an implicit-feedback model on distinct pairs, fitting those towards 1 and all pairs weakly towards 0."""
    return train(interactions.withColumn("rating", F.lit(1)), settings)


def recommend_from_interactions(
    interactions: DataFrame,
    settings: AlsSettings = IMPLICIT_SETTINGS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Train an implicit-feedback model, ignoring rating values, and return each user's top k unseen movies."""
    seen = ScratchFolder(interactions.sparkSession, "interactions").keep(interactions)
    return top_movies(train_implicit(seen, settings), k, seen=seen)
