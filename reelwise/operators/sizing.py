"""Size estimation and size-aware repartitioning and collection."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

# Below the minimum, a task is not worth its overhead. At or above the target, Spark's own file splitting is enough.
_MIN_BYTES_PER_TASK = 64 << 10
_TARGET_BYTES_PER_CORE = 4 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(
    rows: DataFrame, *key: str, n_bytes: int | None = None
) -> DataFrame:
    """Repartition a small input across the cores, by ``key`` if given. Tiny and large inputs are left unchanged.

    Spark sizes tasks by bytes, so a few megabytes of JSON or vectors, which are expensive per row, would run
    on only one or two cores. The size is estimated unless ``n_bytes`` is given, which is required for streams.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(rows) if n_bytes is None else n_bytes
    if not _MIN_BYTES_PER_TASK < n_bytes < n_cores * _TARGET_BYTES_PER_CORE:
        return rows
    return rows.repartition(
        min(n_cores, math.ceil(n_bytes / _MIN_BYTES_PER_TASK)), *key
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows, or return None if there are more than ``max_rows``. Checks and collects in a single pass."""
    collected = rows.limit(max_rows + 1).toArrow()
    return collected if len(collected) <= max_rows else None
