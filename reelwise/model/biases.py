"""Baseline bias model: rating = global mean + user bias + movie bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_valid_rating
from reelwise.model.factors import union_with_side
from reelwise.session import cached
from reelwise.sources.scratch import ScratchFolder

MAX_BROADCAST_MOVIES = 1_000_000


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    damping: float = 10.0,
    max_broadcast_movies: int = MAX_BROADCAST_MOVIES,
) -> DataFrame:
    """Fit movie and user biases to the valid ratings with alternating updates, starting from zero.

    Each bias is sum(residuals) / (count + ``damping``), which shrinks biases with few ratings toward zero.
    Returns ``side``, ``id``, ``n_ratings`` and ``adjusted_mean`` (the global mean plus the bias).
    """
    ratings = ratings.filter(is_valid_rating())
    global_mean, n_movies = ratings.agg(
        F.coalesce(F.avg("rating"), F.lit(0.0)), F.count_distinct("movie_id")
    ).first()
    residuals = ratings.select(
        "user_id",
        "movie_id",
        (F.col("rating").cast("double") - global_mean).alias("residual"),
    )
    can_broadcast = n_movies <= max_broadcast_movies
    if can_broadcast:
        # A small movie count also bounds the rows per user. Partition by user once to avoid reshuffling the ratings.
        residuals = residuals.repartition("user_id").sortWithinPartitions("user_id")

    def compute_biases(df: DataFrame, id_column: str) -> DataFrame:
        bias = F.sum(F.col("residual") - F.col("bias")) / (F.count("*") + damping)
        return df.groupBy(id_column).agg(
            F.count("*").alias("n_ratings"), bias.alias("bias")
        )

    def with_movie_biases(movie_biases: DataFrame) -> DataFrame:
        biases = movie_biases.select("movie_id", "bias")
        return residuals.join(
            F.broadcast(biases) if can_broadcast else biases, "movie_id"
        )

    def with_user_biases(movie_biases: DataFrame) -> DataFrame:
        if not can_broadcast:
            # Materializing the biases forces a separate shuffle, which lets Spark split skewed user partitions.
            return residuals.join(
                scratch.keep(
                    compute_biases(with_movie_biases(movie_biases), "user_id")
                ),
                "user_id",
            )
        user_window = Window.partitionBy("user_id")
        residual_sum = F.sum(F.col("residual") - F.col("bias")).over(user_window)
        return with_movie_biases(movie_biases).withColumn(
            "bias", residual_sum / (F.count("*").over(user_window) + damping)
        )

    def compute_movie_biases(df: DataFrame) -> DataFrame:
        movie_biases = compute_biases(df, "movie_id")
        return (
            ratings.sparkSession.createDataFrame(movie_biases.toArrow())
            if can_broadcast
            else scratch.keep(movie_biases)
        )

    def to_adjusted_means(biases: DataFrame, id_column: str) -> DataFrame:
        return biases.select(
            F.col(id_column).alias("id"),
            "n_ratings",
            (F.col("bias") + global_mean).alias("adjusted_mean"),
        )

    scratch = ScratchFolder(ratings.sparkSession, "biases")
    with cached(residuals):
        movie_biases = compute_movie_biases(residuals.withColumn("bias", F.lit(0.0)))
        for _ in range(iterations - 1):
            movie_biases = compute_movie_biases(with_user_biases(movie_biases))
        user_biases = scratch.keep(
            compute_biases(with_movie_biases(movie_biases), "user_id")
        )
    return union_with_side(
        to_adjusted_means(user_biases, "user_id"),
        to_adjusted_means(movie_biases, "movie_id"),
    )
