"""Nightly refresh: load new ratings, retrain, keep the better model and republish all recommendations."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_in_train_split
from reelwise.functions.vectors import mean_vector
from reelwise.model.factors import FactorModel
from reelwise.model.settings import UPDATE_SETTINGS, AlsSettings
from reelwise.operators.keyed import find_unmatched_rows
from reelwise.plans.loading import load_table, parse_ratings, preview_rating_load
from reelwise.plans.promotion import train_and_evaluate_challenger
from reelwise.plans.recommending import RECOMMENDATIONS, top_movies
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import MAX_BROADCAST_KEYS, MOVIES, RATINGS, Namespace

NIGHTLY_RECOMMENDATIONS = replace(
    RECOMMENDATIONS, schema=f"{RECOMMENDATIONS.schema}, source string"
)


class RefreshResult(NamedTuple):
    """Hold-out RMSE of the new and saved models, the promotion decision and the model version now being served."""

    new_rmse: float | None
    saved_rmse: float | None
    promoted: bool
    model_version: int


def refresh(
    rating_records: DataFrame,
    tables: Namespace,
    store: ModelStore,
    settings: AlsSettings = UPDATE_SETTINGS,
) -> RefreshResult:
    """Upsert delivered ratings, train a challenger, promote it if it is better, and replace all recommendations.

    The models are evaluated on ratings changed by the load, which the saved model cannot have seen. If there are none,
    e.g. when a delivery is replayed, the saved model is kept. Every user in the ratings or the model gets
    recommendations. Their ``source`` is ``model``, or ``average`` for a user with no usable ratings.
    """
    saved_model = store.load()
    movies = tables.open(MOVIES.name).read()
    table = tables.table(RATINGS)
    # Evaluation only needs held-out pairs. Spark does not push that filter down to the stored side of the join.
    preview = preview_rating_load(
        rating_records, table.read().filter(~is_in_train_split())
    ).filter(~is_in_train_split())
    changes = preview.filter(F.col("action").isin("insert", "update"))
    load_table(parse_ratings(rating_records), tables, RATINGS)
    table.compact(min_changes=MAX_BROADCAST_KEYS)

    with ScratchFolder(tables.spark, "challenger") as scratch:
        result = train_and_evaluate_challenger(
            saved_model, table.read(), changes, settings, scratch
        )
        if result.promoted:
            store.save(result.model, overwrite=True)
        serving_model = store.load() if result.promoted else result.model
        tables.table(NIGHTLY_RECOMMENDATIONS).replace(
            _recommend_for_all_users(serving_model, result.ratings, movies, scratch)
        )
    return RefreshResult(
        result.new_rmse, result.saved_rmse, result.promoted, store.version()
    )


def _recommend_for_all_users(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Generate recommendations for all users, falling back to the mean user vector for cold-start users.

    ``source`` is set on each branch before the union, which avoids a join on user id.
    """
    recs = top_movies(model, movies=movies, seen=ratings).withColumn(
        "source", F.lit("model")
    )
    [mean_features] = model.users.agg(mean_vector("features", model.rank)).first()
    if None not in mean_features:
        cold_pairs = scratch.keep(
            find_unmatched_rows(
                ratings.select(*RATINGS.key), "user_id", model.users, scratch
            )
        )
        cold_users = cold_pairs.selectExpr("user_id as id").distinct()
        fallback_model = replace(
            model,
            users=cold_users.withColumn(
                "features", F.lit(mean_features).cast("array<float>")
            ),
        )
        fallback_recs = top_movies(fallback_model, movies=movies, seen=cold_pairs)
        recs = recs.unionByName(fallback_recs.withColumn("source", F.lit("average")))
    return recs.join(movies, "movie_id")
