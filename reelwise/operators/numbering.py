"""Consecutive row numbers without moving all rows to a single partition."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.session import cached, inline_table

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@contextmanager
def numbered(
    rows: DataFrame, column: str, start: int = 1
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``rows`` numbered consecutively in their current order, along with the row count.

    Each partition is offset by the total size of the preceding ones, so only one count per partition is collected.
    The numbers are stable only inside the ``with`` block, where caching fixes the partitioning, so write them there.
    """
    with cached(rows) as cached_rows:
        with_partition_id = cached_rows.withColumn("_partition", F.spark_partition_id())
        sizes = dict(sorted(with_partition_id.groupBy("_partition").count().collect()))
        partition_starts = zip(sizes, accumulate(sizes.values(), initial=start))
        offsets = inline_table(
            rows.sparkSession, partition_starts, "_partition int, _first bigint"
        )
        indexed = with_partition_id.withColumn(
            "_row", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
        row_number = (F.col("_first") + F.col("_row")).alias(column)
        yield indexed.join(F.broadcast(offsets), "_partition").select(
            row_number, *rows.columns
        ), sum(sizes.values())
