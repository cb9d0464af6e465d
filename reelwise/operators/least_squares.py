"""Batched ridge regression: solve for one factor vector per user or movie, with the other side's factors fixed.

The sufficient statistics of each regression are its rating count and a small *moments* matrix: the sum of
the outer products of (vector, rating) with itself. Tasks pre-aggregate these over their local ratings,
so a movie with a third of all ratings shuffles no more data than any other.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.arrays import (
    from_matrix,
    in_chunks,
    group_sorted_batches,
    to_matrix,
)

# ``fit`` identifies the model when several are trained together. ``sums`` holds the upper triangle of the
# moments matrix, followed by the rating count.
SUMS_SCHEMA = "fit bigint, id bigint, sums array<double>"
SOLVED_SCHEMA = "fit bigint, id bigint, n_ratings bigint, features array<double>, squared_error double"

RATINGS_PER_BATCH = 1 << 17
_VALUES_PER_BATCH = 1 << 19


class Penalty(NamedTuple):
    """Regularization term added to the squared error of a vector w: ``per_rating * n * w.w + w.background.w``."""

    per_rating: float
    background: np.ndarray


class Observations(NamedTuple):
    """Parallel per-rating arrays: index of the vector to solve for (owner), index of the fixed vector, and rating."""

    owners: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray


class Regressions(NamedTuple):
    """Parallel arrays of owner indices, rating counts and moments matrices for a batch of regressions."""

    owners: np.ndarray
    counts: np.ndarray
    moments: np.ndarray


def _designs(
    obs: Observations, fixed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of owners, their rating counts and their design matrices of (fixed vector, rating) rows.

    Matrices with similar row counts are zero-padded to the same length, so one vectorized call handles them all.
    """
    order = np.argsort(obs.owners, kind="stable")
    counts = np.bincount(obs.owners)
    starts = np.cumsum(counts) - counts
    # Index -1 of each of these arrays is the padding entry.
    padded_factors = np.pad(fixed, ((0, 1), (0, 1)))
    fixed_indices = np.append(obs.partners[order], -1)
    ratings = np.append(obs.ratings[order], 0)

    active_owners = np.flatnonzero(counts)
    width = padded_factors.shape[1]
    padded_lengths = 1 << np.ceil(np.log2(counts[active_owners])).astype(int)
    for length in np.unique(padded_lengths):
        bucket = active_owners[padded_lengths == length]
        offsets = np.arange(length)
        batch_size = math.ceil(_VALUES_PER_BATCH / (max(length, width) * width))
        for owners in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            positions = np.where(
                offsets < counts[owners, None], starts[owners, None] + offsets, -1
            )
            designs = padded_factors.take(fixed_indices.take(positions), axis=0)
            designs[..., -1] = ratings.take(positions)
            yield owners, counts[owners], designs


def _solve_ridge(
    systems: np.ndarray, targets: np.ndarray, regularization: np.ndarray
) -> np.ndarray:
    diagonal = np.arange(systems.shape[1])
    systems[:, diagonal, diagonal] += regularization[:, None]
    return np.linalg.solve(systems, targets)


def _solve_normal_equations(
    moments: np.ndarray, counts: np.ndarray, penalty: Penalty
) -> np.ndarray:
    systems = moments[:, :-1, :-1] + penalty.background
    return _solve_ridge(systems, moments[:, :-1, -1:], penalty.per_rating * counts)[
        ..., 0
    ]


def build_normal_equations(
    obs: Observations, fixed: np.ndarray
) -> Iterator[Regressions]:
    """Yield the normal equations of every owner that has ratings, in batches of a few megabytes."""
    for owners, counts, designs in _designs(obs, fixed):
        yield Regressions(owners, counts, designs.swapaxes(1, 2) @ designs)


def best_vectors(
    obs: Observations, fixed: np.ndarray, penalty: Penalty, n_owners: int
) -> np.ndarray:
    """Solve for each owner's vector. ``obs`` must contain all of its ratings; owners with none get zeros."""
    vectors = np.zeros((n_owners, fixed.shape[1]))
    for owners, counts, designs in _designs(obs, fixed):
        if designs.shape[1] >= fixed.shape[1] or penalty.background.any():
            vectors[owners] = _solve_normal_equations(
                designs.swapaxes(1, 2) @ designs, counts, penalty
            )
        else:
            # Most users have fewer ratings than latent factors, which makes the dual system the smaller one.
            features = designs[..., :-1]
            ratings = designs[..., -1:]
            weights = _solve_ridge(
                features @ features.swapaxes(1, 2), ratings, penalty.per_rating * counts
            )
            vectors[owners] = (features.swapaxes(1, 2) @ weights)[..., 0]
    return vectors


def to_sums_batch(
    fit: int, ids: np.ndarray, counts: np.ndarray, moments: np.ndarray
) -> pa.RecordBatch:
    """Pack partial moments and rating counts into a ``SUMS_SCHEMA`` record batch."""
    sums = np.column_stack([moments[:, *np.triu_indices(moments.shape[1])], counts])
    return pa.record_batch(
        {"fit": pa.repeat(fit, len(ids)), "id": ids, "sums": from_matrix(sums)}
    )


def solve_to_batch(
    fit: int, ids: np.ndarray, counts: np.ndarray, moments: np.ndarray, penalty: Penalty
) -> pa.RecordBatch:
    """Solve fully aggregated normal equations and return a ``SOLVED_SCHEMA`` record batch."""
    vectors = _solve_normal_equations(moments, counts, penalty)
    weights = np.pad(vectors, ((0, 0), (0, 1)), constant_values=-1)
    squared_errors = (weights[:, None, :] @ moments @ weights[:, :, None]).ravel()
    return pa.record_batch(
        {
            "fit": pa.repeat(fit, len(ids)),
            "id": ids,
            "n_ratings": counts,
            "features": from_matrix(vectors),
            "squared_error": squared_errors.clip(min=0),
        }
    )


def _solve_sorted(
    fit: int, batches: Iterator[pa.RecordBatch], penalty: Penalty
) -> Iterator[pa.RecordBatch]:
    """Aggregate and solve partial sums sorted by id. Each batch's last id is carried over, as it may span batches."""
    width = len(penalty.background) + 1
    rows, columns = np.triu_indices(width)
    packed_index = np.empty((width, width), dtype=np.intp)
    packed_index[rows, columns] = packed_index[columns, rows] = np.arange(len(rows))

    def solve_sums(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return solve_to_batch(
            fit,
            ids,
            sums[:, -1].astype(np.int64),
            sums.take(packed_index, axis=1),
            penalty,
        )

    pending_id = np.empty(0, dtype=np.int64)
    pending_sums = np.empty((0, len(rows) + 1))
    for batch in batches:
        ids, starts = np.unique(
            np.concatenate([pending_id, batch["id"].to_numpy()]), return_index=True
        )
        sums = np.add.reduceat(
            np.vstack([pending_sums, to_matrix(batch["sums"])]), starts
        )
        yield solve_sums(ids[:-1], sums[:-1])
        pending_id, pending_sums = ids[-1:], sums[-1:]
    yield solve_sums(pending_id, pending_sums)


def solve_sums(partial_sums: DataFrame, penalties: Mapping[int, Penalty]) -> DataFrame:
    """Aggregate each id's partial sums and solve for its vector, using the penalty for its ``fit``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit, fit_batches in group_sorted_batches(batches, "fit"):
            yield from _solve_sorted(fit, fit_batches, penalties[fit])

    return (
        partial_sums.repartition("fit", "id")
        .sortWithinPartitions("fit", "id")
        .mapInArrow(solve, SOLVED_SCHEMA)
    )


def _sum_by_id(batches: Iterator[pa.RecordBatch], fit: int) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, RATINGS_PER_BATCH):
        ids, owners = np.unique(batch["id"].to_numpy(), return_inverse=True)
        obs = Observations(owners, np.arange(len(batch)), batch["rating"].to_numpy())
        for owner_indices, counts, moments in build_normal_equations(
            obs, to_matrix(batch["features"])
        ):
            yield to_sums_batch(fit, ids[owner_indices], counts, moments)


def fit_vectors(
    ratings: DataFrame, solve_for: str, fixed: DataFrame, penalty: Penalty, fit: int = 0
) -> DataFrame:
    """Fit a vector per ``user_id`` or ``movie_id``, using only ratings whose other side has a vector in ``fixed``."""
    join_key = "movie_id" if solve_for == "user_id" else "user_id"
    observed = ratings.join(
        fixed.select(F.col("id").alias(join_key), "features"), join_key
    )
    observed = observed.select(F.col(solve_for).alias("id"), "features", "rating")
    if solve_for == "user_id":
        # The moments of a single rating are larger than the rating itself, so co-locate each user's ratings
        # first. Unlike a repartition, a rebalance splits the skewed partitions of very active users.
        observed = observed.hint("rebalance", "id").sortWithinPartitions("id")
    return solve_sums(
        observed.mapInArrow(partial(_sum_by_id, fit=fit), SUMS_SCHEMA), {fit: penalty}
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself."""
    exploded = vectors.select(
        "features", F.posexplode("features").alias("row", "value")
    )
    sums = exploded.groupBy("row").agg(
        *(F.expr(f"sum(double(value) * features[{j}])") for j in range(rank))
    )
    gram = np.zeros((rank, rank))
    for row, *values in sums.collect():
        gram[row] = values
    return gram
