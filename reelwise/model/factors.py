"""Matrix factorization model that predicts a rating as the dot product of a user vector and a movie vector."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Literal, Self

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import dot
from reelwise.operators.salting import hot_keys, salted_join
from reelwise.operators.sizing import estimated_bytes

VECTOR_SCHEMA = "id bigint, features array<float>"

ColdStartStrategy = Literal["drop", "keep"]

# Spark's default broadcast join threshold. Hot keys do not cause skew in a broadcast join.
SMALL_VECTOR_BYTES = 10 << 20

# Up to this size, processing a batch in a single task is faster than detecting its hot keys.
SMALL_BATCH_BYTES = 32 << 20


def union_with_side(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows, with a leading ``side`` column identifying the source."""
    user_rows = users.select(F.lit("user").alias("side"), "*")
    return user_rows.unionByName(movies.select(F.lit("movie").alias("side"), "*"))


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors for ``users`` and ``movies``, each with a unique 64-bit ``id`` and ``features`` of size ``rank``.

    An id without a vector is *cold*. ``cold_start`` controls whether scoring drops such pairs or keeps them
    with a null score. ``training`` holds training metadata and is saved with the model.
    """

    users: DataFrame = field(repr=False)
    movies: DataFrame = field(repr=False)
    rank: int
    cold_start: ColdStartStrategy = "drop"
    user_column: str = "user_id"
    movie_column: str = "movie_id"
    training: Mapping[str, Any] = field(default_factory=dict)
    find_hot_ids: bool = field(default=True, repr=False)

    @classmethod
    def from_mllib(cls, model: ALSModel) -> Self:
        """Convert an MLlib ALS model for serving or further training."""
        users, movies = (
            factors.selectExpr("bigint(id)", "features")
            for factors in (model.userFactors, model.itemFactors)
        )
        cold_start = "drop" if model.getColdStartStrategy() == "drop" else "keep"
        return cls(
            users,
            movies,
            model.rank,
            cold_start,
            model.getUserCol(),
            model.getItemCol(),
        )

    def noting(self, **metadata: Any) -> Self:
        """Return a copy of the model with ``metadata`` merged into ``training``."""
        return replace(self, training={**self.training, **metadata})

    def updated_by(self, new_model: Self) -> Self:
        """Return a copy with vectors upserted by id from ``new_model``, which was warm-started from this model."""

        def upsert_vectors(updates: DataFrame, existing: DataFrame) -> DataFrame:
            return updates.select("id", "features").unionByName(
                existing.select("id", "features").join(updates, "id", "left_anti")
            )

        users = upsert_vectors(new_model.users, self.users)
        movies = upsert_vectors(new_model.movies, self.movies)
        return replace(self, users=users, movies=movies, training=new_model.training)

    def arranged(self) -> Self:
        """Return the model with users partitioned and sorted by id, so joins need not shuffle them once cached."""
        if estimated_bytes(self.users) <= SMALL_VECTOR_BYTES:
            return self
        n_partitions = int(
            self.users.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return replace(
            self,
            users=self.users.repartition(n_partitions, "id").sortWithinPartitions("id"),
        )

    def for_batch(self, batch: DataFrame) -> Self:
        """Filter an ``arranged`` model to the users in ``batch``. Ids are deduplicated before lookup to avoid skew."""
        if estimated_bytes(self.users) <= SMALL_VECTOR_BYTES:
            return self
        return replace(
            self,
            users=self.users_among(batch),
            find_hot_ids=estimated_bytes(batch) > SMALL_BATCH_BYTES,
        )

    def score(
        self, pairs: DataFrame, cold_start: ColdStartStrategy = "drop"
    ) -> DataFrame:
        """Add an unclipped double ``score`` and the ``cold_user`` and ``cold_movie`` flags, preserving duplicates.

        Spark broadcasts a factor table that it estimates to be small. For a larger table, ``pairs`` is scanned once
        first to detect hot keys for salting. If ``find_hot_ids`` is false, skew is left to adaptive query execution.
        """
        join_type = {"drop": "inner", "keep": "left"}[cold_start]

        def join_vectors(
            rows: DataFrame,
            vectors: DataFrame,
            join_key: str,
            salt_key: str,
            output_column: str,
        ) -> DataFrame:
            needs_salt = (
                self.find_hot_ids
                and not pairs.isStreaming
                and estimated_bytes(vectors) > SMALL_VECTOR_BYTES
            )
            keyed_vectors = vectors.select(
                F.col("id").alias(join_key), F.col("features").alias(output_column)
            )
            return salted_join(
                rows,
                keyed_vectors,
                join_key,
                join_type,
                hot_keys(pairs, join_key) if needs_salt else [],
                salt_key,
            )

        # Join users first so that the larger shuffle has narrower rows.
        with_users = join_vectors(
            pairs, self.users, self.user_column, self.movie_column, "_user"
        )
        return join_vectors(
            with_users, self.movies, self.movie_column, self.user_column, "_movie"
        ).select(
            *pairs.columns,
            dot("_user", "_movie", self.rank).alias("score"),
            F.col("_user").isNull().alias("cold_user"),
            F.col("_movie").isNull().alias("cold_movie"),
        )

    def predict(
        self, pairs: DataFrame, cold_start: ColdStartStrategy | None = None
    ) -> DataFrame:
        """Add a float ``prediction`` column, using the model's cold-start strategy unless overridden."""
        scored = self.score(pairs, cold_start or self.cold_start)
        return scored.select(
            *pairs.columns, F.col("score").cast("float").alias("prediction")
        )

    def users_among(self, rows: DataFrame) -> DataFrame:
        """Return the vector for each distinct ``user_id`` in ``rows``, skipping null and unknown ids."""
        return self.users.join(
            rows.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"
        )

    def movies_among(self, rows: DataFrame) -> DataFrame:
        """Return the vector for each distinct ``movie_id`` in ``rows``, skipping null and unknown ids."""
        return self.movies.join(
            rows.select(F.col("movie_id").alias("id")).distinct(), "id", "left_semi"
        )
