"""Model evaluation metrics. Only ratings on the star scale are used, and error is defined as score minus rating."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.messages import published_predictions
from reelwise.functions.ratings import (
    half_stars,
    is_in_train_split,
    is_liked,
    is_valid_rating,
    root_mean_square,
)
from reelwise.functions.vectors import dot
from reelwise.model.factors import ColdStartStrategy, FactorModel
from reelwise.operators.salting import hot_keys, salted_join
from reelwise.plans.rating_reports import explode_by_genre
from reelwise.plans.recommending import LIST_LENGTH, top_movies, top_movies_by_method
from reelwise.session import inline_table

# Minimum number of ratings per user for each activity band.
ACTIVITY_BANDS = {"100+": 100, "20-99": 20, "5-19": 5, "1-4": 1}


def _errors(
    model: FactorModel, ratings: DataFrame, cold_start: ColdStartStrategy = "drop"
) -> DataFrame:
    return model.score(ratings.filter(is_valid_rating()), cold_start).withColumn(
        "error", F.col("score") - F.col("rating")
    )


def _bias_and_rmse_aggs() -> list[Column]:
    return [
        F.avg("error").alias("mean_error"),
        root_mean_square(F.col("error")).alias("rmse"),
    ]


def model_error(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return one row with cold-start counts, RMSE and MAE. The error metrics are null if no rating can be scored."""
    return _errors(model, ratings, "keep").agg(
        F.count("*").alias("n_ratings"),
        F.count_if("cold_user").alias("n_cold_user"),
        F.count_if("cold_movie").alias("n_cold_movie"),
        F.count("error").alias("n_scored"),
        root_mean_square(F.col("error")).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
    )


def errors_of_fits(
    models: Sequence[FactorModel], held_out: DataFrame
) -> list[tuple[int, float | None, float | None]]:
    """Return ``(n_scored, baseline_rmse, rmse)`` per model, where the baseline predicts the ``constant`` column.

    The ``fit`` column of ``held_out`` is the index of the model to test, so all models are evaluated in one pass.
    """

    def join_factors(df: DataFrame, side: str, other_key: str) -> DataFrame:
        key = f"{side}_id"
        factors = (
            getattr(model, f"{side}s").select(F.lit(fit), "id", "features")
            for fit, model in enumerate(models)
        )
        all_factors = reduce(DataFrame.union, factors).toDF("fit", key, f"_{side}")
        return salted_join(
            df,
            all_factors,
            key,
            "inner",
            hot_keys(held_out, key),
            other_key,
            also=["fit"],
        )

    ranks = sorted({model.rank for model in models})
    score = F.coalesce(
        *(
            F.when(F.size("_user") == rank, dot("_user", "_movie", rank))
            for rank in ranks
        )
    )
    with_factors = join_factors(
        join_factors(held_out, "user", "movie_id"), "movie", "user_id"
    )
    rmse_aggs = (
        root_mean_square(prediction - F.col("rating"))
        for prediction in (F.col("constant").cast("double"), score)
    )
    metrics_by_fit = {
        fit: tuple(metrics)
        for fit, *metrics in with_factors.groupBy("fit")
        .agg(F.count("*"), *rmse_aggs)
        .collect()
    }
    return [metrics_by_fit.get(fit, (0, None, None)) for fit in range(len(models))]


def compare_model_rmse(
    model: FactorModel,
    other_model: FactorModel,
    ratings: DataFrame,
    fallback_score: float,
) -> DataFrame:
    """Return one row with ``rmse`` and ``rival_rmse`` on the same ratings, using ``fallback_score`` for null scores."""
    scored = _errors(model, ratings, "keep").selectExpr(
        "user_id", "movie_id", "rating", "score as own_score"
    )
    error, other_error = (
        F.coalesce(name, F.lit(fallback_score)) - F.col("rating")
        for name in ("own_score", "score")
    )
    scored_by_both = other_model.score(scored, "keep")
    return scored_by_both.agg(
        root_mean_square(error).alias("rmse"),
        root_mean_square(other_error).alias("rival_rmse"),
    )


def error_per_genre(
    model: FactorModel, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute mean error and RMSE per genre. A rating counts once in each of its movie's genres."""
    by_genre = explode_by_genre(_errors(model, ratings), movies).groupBy("genre")
    return by_genre.agg(F.count("*").alias("n_ratings"), *_bias_and_rmse_aggs())


def error_per_activity_band(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute coverage and error metrics for users grouped by their number of ratings."""
    error = F.col("error")
    user_stats = (
        _errors(model, ratings, "keep")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count(error).alias("n_scored"),
            F.sum(error).alias("errors"),
            F.sum(error * error).alias("squares"),
        )
    )
    band = F.coalesce(
        *(
            F.when(F.col("n_ratings") >= min_count, name)
            for name, min_count in ACTIVITY_BANDS.items()
        )
    )
    return user_stats.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_users"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("n_scored").alias("n_scored"),
        F.try_divide(F.sum("errors"), F.sum("n_scored")).alias("mean_error"),
        F.sqrt(F.try_divide(F.sum("squares"), F.sum("n_scored"))).alias("rmse"),
    )


def calibration(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compare predicted scores with actual ratings in each half-star score bucket."""
    by_bucket = _errors(model, ratings).groupBy(
        half_stars(F.col("score")).alias("half_stars")
    )
    return by_bucket.agg(
        F.count("*").alias("n_ratings"),
        F.avg("score").alias("avg_score"),
        F.avg("rating").alias("avg_rating"),
        F.avg(is_liked().cast("double")).alias("liked_share"),
    )


def list_quality(
    model: FactorModel,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return one row with precision, recall and NDCG at k, averaged over known users with at least one liked movie.

    User-movie pairs in ``seen``, such as the training data, are excluded from the recommendations.
    """
    return list_quality_by_method({"model": model}, ratings, k, seen).drop("method")


def list_quality_by_method(
    models: Mapping[str, FactorModel],
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``list_quality`` metrics for each ``method`` in one pass over the users common to all models."""
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(ideal_dcgs, F.least("n_liked", F.lit(k)).cast("int"))

    def aggregate_hits(method: str) -> Column:
        gain = F.when(F.col("method") == method, 1 / F.log2(F.col("rank") + 1))
        return F.struct(F.count(gain).alias("n_hits"), F.sum(gain).alias("gain"))

    def aggregate_metrics(index: int, method: str) -> Column:
        n_hits, dcg = (
            F.zeroifnull(F.col("found")[index][name]) for name in ("n_hits", "gain")
        )
        return F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n_users"),
            F.zeroifnull(F.sum(n_hits)).alias("n_hits"),
            F.avg(n_hits / k).alias(f"precision_at_{k}"),
            F.avg(n_hits / F.col("n_liked")).alias(f"recall_at_{k}"),
            F.avg(dcg / ideal_dcg).alias(f"ndcg_at_{k}"),
        )

    liked = ratings.filter(is_liked()).select("user_id", "movie_id")
    hits = top_movies_by_method(models, liked, k, seen).join(
        liked, ["user_id", "movie_id"], "left_semi"
    )
    user_hits = hits.groupBy("user_id").agg(
        F.array(*map(aggregate_hits, models)).alias("found")
    )
    users = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    for model in models.values():
        users = users.join(
            model.users.selectExpr("id as user_id"), "user_id", "left_semi"
        )
    report = users.join(user_hits, "user_id", "left").agg(
        F.array(*starmap(aggregate_metrics, enumerate(models))).alias("methods")
    )
    return report.select(F.inline("methods"))


def list_churn(
    model: FactorModel, new_model: FactorModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Measure how much users' top-k recommendations would change when switching to a new model.

    Users are grouped by ``n_kept``, the number of movies that remain in their list. Each group reports its user
    count and how many also keep the same top movie. Users missing from the new model have an ``n_kept`` of 0.
    """
    new_recs = top_movies(new_model, k).selectExpr(
        "user_id", "movie_id", "rank as new_rank"
    )
    joined = top_movies(model, k).join(new_recs, ["user_id", "movie_id"], "left")
    overlap = joined.groupBy("user_id").agg(
        F.count("new_rank").alias("n_kept"),
        F.count_if(F.expr("rank = 1 and new_rank = 1")).alias("same_first"),
    )
    return overlap.groupBy("n_kept").agg(
        F.count("*").alias("n_users"), F.sum("same_first").alias("n_same_first")
    )


def drift(model: FactorModel, prediction_log: DataFrame) -> DataFrame:
    """Measure per-movie drift between the model's scores and each user-movie pair's latest published prediction."""
    latest_predictions = (
        published_predictions(prediction_log)
        .groupBy("user_id", "movie_id")
        .agg(F.max_by("prediction", "msg_offset").cast("float").alias("prediction"))
    )
    abs_shift = F.abs(F.col("score") - F.col("prediction"))
    by_movie = (
        replace(model, find_hot_ids=False).score(latest_predictions).groupBy("movie_id")
    )
    return by_movie.agg(
        F.count("*").alias("n_pairs"),
        F.avg(abs_shift).alias("avg_abs_shift"),
        F.max(abs_shift).alias("max_abs_shift"),
    )


def mean_baselines(ratings: DataFrame) -> DataFrame:
    """Compute the hold-out RMSE of baselines that predict the global, per-user or per-movie training mean.

    Ids without training rows fall back to the global mean. The squared error of a constant prediction is derived from
    the count, sum and sum of squares of the held-out ratings, which avoids joining the means back to them.
    """
    grouping_keys = F.expr(
        "stack(3, 'global_mean', 0L, 'user_mean', user_id, 'movie_mean', movie_id) as (baseline, id)"
    )
    valid_ratings = ratings.filter(is_valid_rating()).withColumn(
        "is_training", is_in_train_split()
    )
    train_rating = F.expr("if(is_training, double(rating), null)")
    test_rating = F.expr("if(is_training, null, double(rating))")
    group_stats = (
        valid_ratings.select("rating", "is_training", grouping_keys)
        .groupBy("baseline", "id")
        .agg(
            F.avg(train_rating).alias("mean"),
            F.count(train_rating).alias("n_train"),
            F.count(test_rating).alias("n"),
            F.sum(test_rating).alias("total"),
            F.sum(test_rating * test_rating).alias("squares"),
        )
    )

    def sum_or_zero(expression: str) -> Column:
        return F.coalesce(F.sum(F.expr(expression)), F.lit(0))

    def sum_fallback(column: str) -> Column:
        return sum_or_zero(
            f"if(mean is null and baseline != 'global_mean', {column}, null)"
        )

    global_mean = F.try_divide(sum_or_zero("mean * n_train"), sum_or_zero("n_train"))
    group_sse = sum_or_zero("squares - 2 * mean * total + n * mean * mean")
    fallback_sse = (
        sum_fallback("squares")
        - 2 * global_mean * sum_fallback("total")
        + sum_fallback("n") * global_mean**2
    )
    metrics = group_stats.groupBy("baseline").agg(
        sum_or_zero("n").alias("n_test"),
        sum_fallback("n").alias("n_fallback"),
        F.sqrt(F.try_divide(F.abs(group_sse + fallback_sse), sum_or_zero("n"))).alias(
            "rmse"
        ),
    )
    baselines = inline_table(
        ratings.sparkSession,
        [("global_mean",), ("user_mean",), ("movie_mean",)],
        "baseline string",
    )
    return baselines.join(metrics, "baseline", "left").fillna(
        0, ["n_test", "n_fallback"]
    )
