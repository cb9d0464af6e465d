"""Utilities for regrouping a task's Arrow batches and converting list columns to and from NumPy."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_chunks(
    batches: Iterator[pa.RecordBatch], n_rows: int, unbroken: str | None = None
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``n_rows``, never splitting a key of the sorted column ``unbroken``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) < n_rows:
            continue
        table = pa.Table.from_batches(pending)
        split_index = (
            len(table)
            if unbroken is None
            else table[unbroken].index(table[unbroken][-1]).as_py()
        )
        if split_index:
            yield table[:split_index]
        pending = table[split_index:].to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches by a sorted, low-cardinality column, yielding (key, batches) pairs without buffering."""
    chunks = (
        batch.filter(pc.equal(batch[key_column], value))
        for batch in batches
        for value in batch[key_column].unique()
    )
    return groupby(chunks, key=lambda chunk: chunk[key_column][0].as_py())


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning its values in order and the source row index of each value."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a double-precision matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sorted_vectors(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``id`` and ``features`` columns as NumPy arrays, sorted by ascending id."""
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], to_matrix(table["features"])[order]
