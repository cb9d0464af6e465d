"""Key-based deduplication and filtering. Each task reduces its own rows first, so hot keys stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.sizing import collect_if_small, estimated_bytes
from reelwise.sources.scratch import ScratchFolder

# The table size that justifies an extra job to check for key pushdown, and the maximum number of keys to push down.
LARGE_TABLE_BYTES = 256 << 20
MAX_PUSHDOWN_KEYS = 2_000

# Maximum number of unmatched ids to broadcast. Above this, a regular join is used.
MAX_BROADCAST_IDS = 2_000_000


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str | Column]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each key. Nulls sort lowest."""
    value_columns = [name for name in rows.columns if name not in key]
    if not value_columns:
        return rows.distinct()
    deduplicated = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*precedence)).alias("_winner")
    )
    return deduplicated.select(*key, "_winner.*").select(rows.columns)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns.

    If ``rows`` is large and the first column of ``keys`` has few distinct values, they are pushed down to the
    scan as a filter. A small batch then reads only the parts of the table that contain its keys.
    """
    if estimated_bytes(rows) >= LARGE_TABLE_BYTES:
        leading_column = keys.columns[0]
        pushdown_keys = collect_if_small(
            keys.select(leading_column).distinct(), MAX_PUSHDOWN_KEYS
        )
        if pushdown_keys is not None:
            rows = rows.filter(
                F.col(leading_column).isin(pushdown_keys[leading_column].to_pylist())
            )
    # Spark splits a skewed join only if both sides come straight from a shuffle. Packing the keys into a
    # struct hides the output partitioning of ``distinct``, so the join gets its own shuffle.
    distinct_keys = (
        keys.select(F.struct(*keys.columns).alias("key")).distinct().select("key.*")
    )
    return rows.join(distinct_keys, keys.columns, "left_semi")


def find_unmatched_rows(
    rows: DataFrame, column: str, known_ids: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the rows whose ``column`` matches no ``id`` in ``known_ids``. Valid for the lifetime of ``scratch``.

    Only distinct ids are compared. If few are unmatched, they are broadcast and ``rows`` is never shuffled.
    """
    unmatched_ids = scratch.keep(
        rows.select(F.col(column).alias("id"))
        .distinct()
        .join(known_ids, "id", "left_anti")
    )
    if unmatched_ids.count() <= MAX_BROADCAST_IDS:
        unmatched_ids = F.broadcast(unmatched_ids)
    return rows.join(
        unmatched_ids, rows[column].eqNullSafe(unmatched_ids["id"]), "left_semi"
    )


def flag_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column marking the rows that match a row of ``keys`` on all of its columns.

    Unlike a join, this leaves the rows sorted by key, so they compress well and a later aggregation by the
    first key column happens mostly map-side.
    """
    combined = rows.withColumn("_is_key", F.lit(False)).unionByName(
        keys.dropna().withColumn("_is_key", F.lit(True)), allowMissingColumns=True
    )
    is_matched = F.max("_is_key").over(Window.partitionBy(*keys.columns))
    return (
        combined.repartitionByRange(*keys.columns)
        .withColumn(flag, is_matched)
        .filter("not _is_key")
        .drop("_is_key")
    )


def prefer_lowest_id(id_column: str) -> Column:
    """Return a precedence expression that favours the lowest id. Unlike negation, it cannot overflow."""
    return F.bitwise_not(id_column)


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Keep each group's first ``k`` rows by ``order`` and add a 1-based ``rank`` column.

    Spark plans this as a group limit on both sides of the shuffle, so a task sends at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)
