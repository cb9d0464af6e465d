"""Movie co-occurrence counts: the Gram matrix of the sparse user-by-movie matrix.

A self-join would produce n * n rows in one task for a user with n movies. Instead, movies are split into
blocks, which bounds each user's contribution to a task, and each task accumulates a fixed-size count matrix
for one block pair. Block pairs are salted and re-aggregated only when they are too large for a single task.
Otherwise a task's counts are final, and movie pairs below the threshold are filtered out before the shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.arrays import flatten_list_column
from reelwise.operators.numbering import numbered
from reelwise.sources.scratch import ScratchFolder

# The count matrix for two blocks of this size takes 64 MB.
MAX_BLOCK_MOVIES = 4096

_ENTRIES_PER_TASK = 4_000_000
_SUMS_PER_TASK = 250_000
_INCREMENTS_PER_BATCH = 1 << 21


def _accumulate_cooccurrences(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Increment ``counts`` in place for every (``left``, ``right``) slot pair of each user."""
    (left, left_users), (right, right_users) = flatten_list_column(
        batch["left"]
    ), flatten_list_column(batch["right"])
    starts = np.searchsorted(right_users, left_users)
    lengths = np.searchsorted(right_users, left_users, side="right") - starts
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths) // _INCREMENTS_PER_BATCH)) + 1
    )
    for rows, start, length in zip(
        *(np.split(array, split_points) for array in (left, starts, lengths))
    ):
        columns = right[
            np.arange(length.sum())
            + np.repeat(start - (np.cumsum(length) - length), length)
        ]
        np.add.at(
            counts.reshape(-1),
            np.repeat(rows * len(counts), length) + columns,
            counts.dtype.type(1),
        )


def _count_slots(
    slots: DataFrame, n_slots: int, n_entries: int, min_shared: int, max_block: int
) -> DataFrame:
    """Count shared users (``n_both``) per ``slot`` < ``other_slot`` pair from distinct (``user_id``, ``slot``) rows."""
    n_blocks = max(1, math.ceil(n_slots / max_block))
    block_size = max(1, math.ceil(n_slots / n_blocks))
    n_tasks = max(
        slots.sparkSession.sparkContext.defaultParallelism,
        n_entries * n_blocks / _ENTRIES_PER_TASK,
    )
    n_salts = math.ceil(n_tasks / math.comb(n_blocks + 1, 2))
    min_task_count = min_shared if n_salts == 1 else 1

    def count(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((block_size, block_size), dtype=np.int32)
        for batch in batches:
            _accumulate_cooccurrences(counts, batch)
        rows, columns = np.divmod(np.flatnonzero(counts >= min_task_count), block_size)
        slot = rows + key[0].as_py() * block_size
        other = columns + key[1].as_py() * block_size
        yield pa.record_batch(
            {"slot": slot, "other_slot": other, "n": counts[rows, columns]}
        ).filter(slot < other)

    by_block = slots.groupBy(
        "user_id", F.floor(F.col("slot") / block_size).alias("left_block")
    )
    baskets = by_block.agg(
        F.collect_list((F.col("slot") % block_size).cast("int")).alias("left")
    )
    if n_blocks == 1:
        block_pairs = baskets.withColumns(
            {"right_block": F.col("left_block"), "right": F.col("left")}
        )
    else:
        right_baskets = baskets.toDF("user_id", "right_block", "right")
        block_pairs = baskets.join(right_baskets, "user_id").filter(
            F.col("left_block") <= F.col("right_block")
        )

    salted = block_pairs.withColumn(
        "salt", F.pmod(F.xxhash64("user_id"), F.lit(n_salts))
    ).drop("user_id")
    cells = salted.groupBy("left_block", "right_block", "salt").applyInArrow(
        count, "slot long, other_slot long, n int"
    )
    # Each matrix emits a cell only once, so map-side aggregation would just copy it into a much larger hash table.
    pair_key = ["slot", "other_slot"]
    if n_salts == 1:
        return cells.repartition(*pair_key).selectExpr(*pair_key, "bigint(n) as n_both")
    repartitioned = cells.repartition(
        max(n_salts, math.ceil(math.comb(n_slots, 2) / _SUMS_PER_TASK)), *pair_key
    )
    return (
        repartitioned.groupBy(*pair_key)
        .agg(F.sum("n").alias("n_both"))
        .filter(F.col("n_both") >= min_shared)
    )


def count_cooccurrences(
    pairs: DataFrame, min_shared: int = 1, max_block: int = MAX_BLOCK_MOVIES
) -> DataFrame:
    """Find the movie pairs that share at least ``min_shared`` users, given distinct (``user_id``, ``movie_id``) rows.

    Returns ``movie_id``, ``other_movie_id``, ``n_both`` and each movie's user count, ``n_users`` and
    ``n_other_users``. Each movie pair appears in both orders.
    """
    user_counts = (
        pairs.groupBy("movie_id")
        .agg(F.count("*").alias("n_users"))
        .filter(F.col("n_users") >= min_shared)
    )
    with numbered(user_counts, "slot", start=0) as (indexed, n_slots):
        movies = ScratchFolder(pairs.sparkSession, "audience").keep(indexed)
        n_entries = indexed.agg(F.sum("n_users")).first()[0] or 0
    slots = pairs.join(movies, "movie_id").select("user_id", "slot")
    counts = _count_slots(slots, n_slots, n_entries, max(1, min_shared), max_block)

    swapped = F.struct(
        F.col("other_slot").alias("slot"), F.col("slot").alias("other_slot")
    )
    symmetric_counts = counts.select(
        "n_both", F.inline(F.array(F.struct("slot", "other_slot"), swapped))
    )
    other_movies = movies.toDF("other_slot", "other_movie_id", "n_other_users")
    joined = symmetric_counts.join(movies, "slot").join(other_movies, "other_slot")
    return joined.select(
        "movie_id", "other_movie_id", "n_both", "n_users", "n_other_users"
    )
