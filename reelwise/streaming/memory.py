"""Stateful stream processing on Spark's state store, so the cost of a trigger scales with the state it touches.

Rows are bucketed into small *cells*, each stored as one state value. A batch reads and rewrites only the cells
that it has rows for. Rows are combined map-side before the shuffle to limit skew from hot keys.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelwise.operators.arrays import in_chunks
from reelwise.sources.commits import CommitLog
from reelwise.streaming.runner import (
    StreamJob,
    StreamRunConfig,
    arrow_batches_within,
    for_each_update,
)

# A NumPy structured array with the stream's columns, which must be non-null, plus ``cell``.
type Rows = np.ndarray

_NUMPY_TYPES = {"bigint": "<i8", "double": "<f8", "float": "<f4", "boolean": "?"}
_SPARK_TYPES = {np.dtype(code): name for name, code in _NUMPY_TYPES.items()}
_REPORT_COLUMNS = pd.Index(["withdrawn", "stated"])

# Target rows per cell and minimum cell count, used when the state size is known.
_ROWS_PER_CELL = 256
_MIN_CELLS = 256

# A Python worker buffers each cell's state and output until an Arrow batch is full, and a whole cell counts as one row.
_CELLS_PER_CHUNK = 256
_PACK_CHUNK_ROWS = 1 << 14


def merge_into_state(
    stream: DataFrame,
    cell: Column,
    reducer: Callable[[Rows], Rows],
    report: Callable[[Rows, Rows, Rows], tuple[Rows, Rows]],
    combiner: Callable[[Rows], Rows] | None = None,
) -> DataFrame:
    """Merge each batch into the state and return the rows emitted by ``report``, with a ``sign`` column.

    ``reducer`` merges rows and must give the same result however they are partitioned. For each updated cell,
    ``report`` receives the old state, the new state and the incoming rows. It returns retractions (sign -1)
    and additions (sign 1). Start the query with ``for_each_state_update``.

    Incoming rows may be pre-aggregated. If ``report`` needs rows that ``reducer`` drops, pass a ``combiner`` that
    preserves them.
    """
    combiner = combiner or reducer
    keyed_stream = stream.withColumn("cell", cell.cast("bigint"))
    row_dtype = np.dtype(
        [(name, _NUMPY_TYPES[spark_type]) for name, spark_type in keyed_stream.dtypes]
    )
    empty = np.zeros(0, row_dtype)
    output_dtype = report(empty, empty, empty)[1].dtype

    def pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, _PACK_CHUNK_ROWS):
            combined = combiner(
                np.rec.fromarrays(list(map(np.asarray, chunk.columns)), row_dtype).view(
                    np.ndarray
                )
            )
            ordered = combined[np.argsort(combined["cell"], kind="stable")]
            cells, offsets = np.unique(ordered["cell"], return_index=True)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "rows": [rows.tobytes() for rows in np.split(ordered, offsets[1:])],
                }
            )

    def update_state(
        _cell: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state, incoming = (
            np.frombuffer(state.get[0], row_dtype) if state.exists else empty
        ), empty
        for pdf in pdfs:
            chunk = np.frombuffer(b"".join(pdf["rows"]), row_dtype)
            incoming = (
                combiner(np.concatenate([incoming, chunk])) if len(incoming) else chunk
            )
        new_state = reducer(
            np.concatenate([old_state, incoming]) if len(old_state) else incoming
        )
        state.update((new_state.tobytes(),))
        output = np.array(
            [[rows.tobytes() for rows in report(old_state, new_state, incoming)]],
            object,
        )
        yield pd.DataFrame(output, columns=_REPORT_COLUMNS, dtype=object)

    def unpack_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sign, packed in zip((-1, 1), batch.columns, strict=True):
                records = np.frombuffer(b"".join(packed.to_pylist()), output_dtype)
                columns = {name: records[name].copy() for name in output_dtype.names}
                yield pa.record_batch({**columns, "sign": np.full(len(records), sign)})

    packed_updates = (
        keyed_stream.mapInArrow(pack_cells, "cell bigint, rows binary")
        .groupBy("cell")
        .applyInPandasWithState(
            update_state,
            "withdrawn binary, stated binary",
            "rows binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    output_fields = (
        f"{name} {_SPARK_TYPES[output_dtype[name]]}" for name in output_dtype.names
    )
    return packed_updates.mapInArrow(
        unpack_updates, ", ".join([*output_fields, "sign bigint"])
    )


def for_each_state_update(
    updates: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run: StreamRunConfig,
    pinned: Sequence[DataFrame] = (),
) -> StreamJob:
    """Run ``for_each_update`` on the output of ``merge_into_state``, limiting how many cells a task buffers at once."""
    with arrow_batches_within(updates.sparkSession, _CELLS_PER_CHUNK):
        return for_each_update(updates, handler, run, pinned)


def greatest_per_key(
    key: Sequence[str], precedence: Sequence[str]
) -> Callable[[Rows], Rows]:
    """Return a reducer that deduplicates by ``key``, keeping the greatest row by the ``precedence`` columns."""

    def deduplicate(rows: Rows) -> Rows:
        ordered = rows[
            np.lexsort([rows[name] for name in reversed([*key, *precedence])])
        ]
        is_last = np.ones(len(rows), bool)
        is_last[:-1] = np.any(
            [ordered[name][1:] != ordered[name][:-1] for name in key], axis=0
        )
        return ordered[is_last]

    return deduplicate


def with_seed_rows(
    stream: DataFrame, seed: DataFrame, run: StreamRunConfig
) -> DataFrame:
    """Add the ``seed`` rows to the stream's first batch.

    They are copied to the checkpoint directory on the job's first start, and ``seed`` is never read again.
    """
    commit_log = CommitLog(stream.sparkSession, f"{run.checkpoint}/seed")
    if not commit_log.version():
        with commit_log.commit(version=1, since=1) as path:
            seed.write.parquet(path)
    return (
        stream.sparkSession.readStream.schema(seed.schema)
        .parquet(commit_log.live()[0].path)
        .unionByName(stream)
    )


def assign_state_cell(
    spark: SparkSession,
    run: StreamRunConfig,
    key: Sequence[str],
    seed: DataFrame | None = None,
) -> Column:
    """Hash ``key`` to a state cell, deriving the cell count from ``run.expected_rows`` or else the ``seed`` row count.

    Without either, every key gets its own cell, which scales to any size but costs more per key. The count is
    fixed on the job's first start. If the state grows to 100 times the expected size, restart with a new checkpoint.
    """
    commit_log = CommitLog(spark, f"{run.checkpoint}/cells")
    if not commit_log.version():
        n_rows = run.expected_rows or (seed is not None and seed.count())
        n_cells = (
            max(_MIN_CELLS, math.ceil(n_rows / _ROWS_PER_CELL)) if n_rows else 1 << 62
        )
        with commit_log.commit(version=1, since=1, n_cells=n_cells):
            pass
    return F.pmod(F.xxhash64(*key), F.lit(commit_log.manifest().notes["n_cells"]))
