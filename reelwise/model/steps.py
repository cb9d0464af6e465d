"""Join-based and scan-based implementations of an ALS iteration. Both produce the same vectors.

Vectors are rows of ``fit``, ``id`` and ``features``, where ``fit`` identifies one of the models trained together.
"""

import io
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.model.settings import FitSpec
from reelwise.operators.arrays import in_chunks, to_matrix
from reelwise.operators.least_squares import (
    RATINGS_PER_BATCH,
    SOLVED_SCHEMA,
    SUMS_SCHEMA,
    Observations,
    best_vectors,
    fit_vectors,
    build_normal_equations,
    gram_matrix,
    solve_sums,
    solve_to_batch,
    to_sums_batch,
)
from reelwise.operators.sizing import repartition_if_small
from reelwise.sources.scratch import ScratchFolder


class AlsStep(NamedTuple):
    """Callables that solve for user vectors given movie vectors, and for the next movie vectors given those users."""

    users: Callable[[], DataFrame]
    next_movies: Callable[[], DataFrame]


class JoinSteps:
    """Runs each ALS half-step by joining the ratings to the fixed factors. Scales to any number of movies."""

    def __init__(self, ratings: DataFrame, scratch: ScratchFolder):
        self._scratch = scratch
        self._ratings = scratch.keep(ratings)

    def step(self, movies: DataFrame, fits: Mapping[int, FitSpec]) -> AlsStep:
        """Build one ALS iteration. ``movies`` must contain a vector for every rated movie."""
        movies = self._scratch.keep(movies)

        def solve_users() -> DataFrame:
            return self._solve_side("user_id", movies, fits)

        return AlsStep(
            solve_users,
            lambda: self._solve_side(
                "movie_id", self._scratch.keep(solve_users()), fits
            ),
        )

    def _solve_side(
        self, id_column: str, fixed_factors: DataFrame, fits: Mapping[int, FitSpec]
    ) -> DataFrame:
        solutions = []
        for fit_id, fit in fits.items():
            settings = fit.settings
            factors = fixed_factors.filter(F.col("fit") == fit_id)
            gram = (
                gram_matrix(factors, settings.rank)
                if settings.unobserved_weight
                else None
            )
            train_ratings = self._ratings.filter(fit.sees()).withColumn(
                "rating", fit.rating()
            )
            solutions.append(
                fit_vectors(
                    train_ratings, id_column, factors, settings.penalty(gram), fit_id
                )
            )
        return reduce(DataFrame.unionByName, solutions)


class _RatingBlock(NamedTuple):
    """All ratings for a subset of users. The last four arrays hold one entry per rating."""

    user_ids: np.ndarray
    user_rows: np.ndarray
    movie_rows: np.ndarray
    ratings: np.ndarray
    folds: np.ndarray

    def seen_by(self, fit: FitSpec) -> Observations:
        train_mask = (
            slice(None) if fit.without_fold is None else self.folds != fit.without_fold
        )
        ratings = np.ones_like(self.ratings) if fit.ignores_stars else self.ratings
        return Observations(
            self.user_rows[train_mask], self.movie_rows[train_mask], ratings[train_mask]
        )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], movie_ids: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Serialize ratings sorted by user into one binary value per block, so later scans avoid row-by-row decoding."""
    index_dtype = np.min_scalar_type(len(movie_ids.value))
    for table in in_chunks(batches, RATINGS_PER_BATCH, unbroken="user_id"):
        user_ids, user_rows = np.unique(
            table["user_id"].to_numpy(), return_inverse=True
        )
        movie_rows = np.searchsorted(
            movie_ids.value, table["movie_id"].to_numpy()
        ).astype(index_dtype)
        ratings = table["rating"].to_numpy()
        folds = table["fold"].to_numpy()
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **_RatingBlock(
                user_ids, user_rows.astype(np.int32), movie_rows, ratings, folds
            )._asdict()
        )
        yield pa.record_batch({"block": [buffer.getvalue()]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_RatingBlock]:
    return (
        _RatingBlock(**np.load(io.BytesIO(blob.as_py())))
        for batch in batches
        for blob in batch["block"]
    )


class _MovieSums:
    """Accumulates one task's partial sums of every movie's normal equations for a single fit."""

    def __init__(self, fit: FitSpec, movies: np.ndarray):
        n_movies, rank = movies.shape
        self._fit, self._movies = fit, movies
        self._penalty = fit.settings.penalty(movies.T @ movies)
        self._counts = np.zeros(n_movies, dtype=np.int64)
        self._moments = np.zeros((n_movies, rank + 1, rank + 1))
        self._user_gram = np.zeros((rank + 1, rank + 1))

    def add(self, block: _RatingBlock) -> None:
        """Solve the block's user vectors and accumulate them into the moments of the movies they rated."""
        observations = block.seen_by(self._fit)
        users = best_vectors(
            observations, self._movies, self._penalty, len(block.user_ids)
        )
        self._user_gram[:-1, :-1] += users.T @ users
        for movie_rows, counts, moments in build_normal_equations(
            Observations(
                observations.partners, observations.owners, observations.ratings
            ),
            users,
        ):
            self._counts[movie_rows] += counts
            self._moments[movie_rows] += moments

    def as_batch(self, fit_id: int, movie_ids: np.ndarray) -> pa.RecordBatch:
        # The unobserved-pair penalty applies equally to all movies, including those with no ratings in this task.
        weight = self._fit.settings.unobserved_weight
        is_affected = (self._counts > 0) | bool(weight)
        moments = self._moments[is_affected] + weight * self._user_gram
        return to_sums_batch(
            fit_id, movie_ids[is_affected], self._counts[is_affected], moments
        )


def _sum_for_movies(
    batches: Iterator[pa.RecordBatch],
    fits: Mapping[int, FitSpec],
    movies: Broadcast,
    movie_ids: Broadcast,
) -> Iterator[pa.RecordBatch]:
    sums_by_fit = {
        fit_id: _MovieSums(fit, movies.value[fit_id]) for fit_id, fit in fits.items()
    }
    for block in _deserialize_blocks(batches):
        for partial_sums in sums_by_fit.values():
            partial_sums.add(block)
    for fit_id, partial_sums in sums_by_fit.items():
        yield partial_sums.as_batch(fit_id, movie_ids.value)


def _solve_users(
    batches: Iterator[pa.RecordBatch], fits: Mapping[int, FitSpec], movies: Broadcast
) -> Iterator[pa.RecordBatch]:
    penalties = {
        fit_id: fits[fit_id].settings.penalty(factors.T @ factors)
        for fit_id, factors in movies.value.items()
    }
    for block in _deserialize_blocks(batches):
        for fit_id, fit in fits.items():
            for user_rows, counts, moments in build_normal_equations(
                block.seen_by(fit), movies.value[fit_id]
            ):
                yield solve_to_batch(
                    fit_id,
                    block.user_ids[user_rows],
                    counts,
                    moments,
                    penalties[fit_id],
                )


class ScanSteps:
    """Runs each ALS iteration as a single scan with broadcast movie vectors. Requires ``movie_ids`` to be small.

    Ratings are shuffled once, by user; the movie count bounds the ratings per user. Each task solves its own
    users and immediately accumulates them into the movie moments, so the user vectors, which grow with the data,
    are not stored or shuffled until training ends. Broadcasts are destroyed when ``resources`` is closed.
    """

    def __init__(
        self,
        ratings: DataFrame,
        movie_ids: np.ndarray,
        scratch: ScratchFolder,
        resources: ExitStack,
    ):
        self._context = ratings.sparkSession.sparkContext
        self._resources = resources
        self._movie_ids = self._broadcast(np.sort(movie_ids))
        ratings_by_user = repartition_if_small(
            ratings.repartition("user_id"), "user_id"
        ).sortWithinPartitions("user_id")
        self._blocks = scratch.keep(
            ratings_by_user.mapInArrow(
                partial(_serialize_blocks, movie_ids=self._movie_ids), "block binary"
            )
        )

    def step(self, movies: DataFrame, fits: Mapping[int, FitSpec]) -> AlsStep:
        """Build one ALS iteration. ``movies`` must contain a vector for every rated movie."""
        vectors = movies.select("fit", "id", "features").toArrow()
        broadcast_movies = self._broadcast(
            {fit_id: self._matrix(vectors, fit_id, fit) for fit_id, fit in fits.items()}
        )

        def solve_users() -> DataFrame:
            return self._blocks.mapInArrow(
                partial(_solve_users, fits=fits, movies=broadcast_movies), SOLVED_SCHEMA
            )

        def solve_movies() -> DataFrame:
            compute_sums = partial(
                _sum_for_movies,
                fits=fits,
                movies=broadcast_movies,
                movie_ids=self._movie_ids,
            )
            penalties = {fit_id: fit.settings.penalty() for fit_id, fit in fits.items()}
            return solve_sums(
                self._blocks.mapInArrow(compute_sums, SUMS_SCHEMA), penalties
            ).filter("n_ratings > 0")

        return AlsStep(solve_users, solve_movies)

    def _matrix(self, vectors: pa.Table, fit_id: int, fit: FitSpec) -> np.ndarray:
        factors = vectors.filter(pc.field("fit") == fit_id)
        movie_ids = self._movie_ids.value
        rank = fit.settings.rank
        matrix = np.zeros((len(movie_ids), rank))
        matrix[np.searchsorted(movie_ids, factors["id"].to_numpy())] = to_matrix(
            factors["features"]
        ).reshape(-1, rank)
        return matrix

    def _broadcast(self, value) -> Broadcast:
        broadcast = self._context.broadcast(value)
        self._resources.callback(broadcast.destroy)
        return broadcast
