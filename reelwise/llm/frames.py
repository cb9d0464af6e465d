"""Skew-resistant DataFrame transformations in pure Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.salting import hot_keys
from reelwise.sources.scratch import ScratchFolder

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 << 20


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory, where they are retained until the application ends."""
    return ScratchFolder(rows.sparkSession, "corpus").keep(rows, compression="zstd")


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column, computing the struct once."""
    temp_col = unused_column_name(rows, "fields")
    df = rows.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def salted_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    name: str,
    deal_by: Column,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Left join ``table`` on its unique ``key`` and add its ``value`` as column ``name``. The join is null-safe.

    Rows with a hot key are salted by ``deal_by`` to spread them across tasks, and the matching entry is replicated for
    each salt. Hot keys are detected from a sample of ``rows`` unless ``hot_hashes`` is given (see ``frequent_hashes``).
    """
    hot_hashes = frequent_hashes(rows, key) if hot_hashes is None else hot_hashes
    n_hot_salts = 8 * rows.sparkSession.sparkContext.defaultParallelism

    def get_salt_count(join_key: Column) -> Column:
        return F.when(F.xxhash64(join_key).isin(hot_hashes), n_hot_salts).otherwise(1)

    entry_col = unused_column_name(rows, "entry")
    salt_col = unused_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, F.pmod(F.hash(deal_by), get_salt_count(key)))
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), get_salt_count(F.col("key")) - 1))
    )
    entries = replicated.select(F.struct("key", "salt", "value").alias(entry_col))
    condition = key.eqNullSafe(F.col(entry_col)["key"]) & (
        F.col(salt_col) == F.col(entry_col)["salt"]
    )
    return (
        salted.join(entries, condition, "left")
        .withColumn(name, F.col(entry_col)["value"])
        .drop(entry_col, salt_col)
    )


def frequent_hashes(rows: DataFrame, key: Column) -> list[int]:
    """Return the hashes of up to 100 keys that each cover at least 1% of a sample. A missed key only affects speed."""
    return hot_keys(
        rows.select(key.alias("key")).select(F.xxhash64("key").alias("hash")), "hash"
    )


def lookup(
    rows: DataFrame, key: Column, table: DataFrame, name: str, deal_by: Column
) -> DataFrame:
    """Like ``salted_lookup``, but broadcast the table if it is small enough, to avoid shuffling ``rows``."""
    table = keep(table)
    n_bytes = (
        table.select(
            F.sum(F.octet_length(F.to_json(F.struct("key", "value"))))
        ).first()[0]
        or 0
    )
    if n_bytes > MAX_BROADCAST_BYTES:
        return salted_lookup(rows, key, table, name, deal_by)
    entry_col = unused_column_name(rows, "entry")
    entries = F.broadcast(table.select(F.struct("key", "value").alias(entry_col)))
    joined = rows.join(entries, key.eqNullSafe(F.col(entry_col)["key"]), "left")
    return joined.withColumn(name, F.col(entry_col)["value"]).drop(entry_col)


def with_prefix_sums(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add one column per keyword argument with its exclusive prefix sum within ``group``, ordered by ``order_by``.

    Unlike a plain window, this does not force a whole group into one task. Rows are range-partitioned, and each
    partition is offset by the totals of the preceding ones. Partitions are checkpointed so retries cannot change them.
    """
    part_col = unused_column_name(rows, "range")
    offsets_col = unused_column_name(rows, "bases")
    partitioned = keep(
        rows.repartitionByRange(*group, *order_by).withColumn(
            part_col, F.spark_partition_id()
        )
    )
    join_key = F.struct(part_col, *group)

    preceding_parts = (
        Window.partitionBy(F.struct(*group))
        .orderBy(part_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(part_col, *group).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    prior_totals = (F.sum(name).over(preceding_parts).alias(name) for name in values)
    offsets = totals.select(
        F.struct(
            join_key.alias("stretch"), F.struct(*prior_totals).alias("totals")
        ).alias(offsets_col)
    )

    preceding_rows = (
        Window.partitionBy(part_col, *group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(value).over(preceding_rows) for name, value in values.items()}
    )
    joined = local_sums.join(offsets, join_key == F.col(offsets_col)["stretch"])
    sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.col(offsets_col)["totals"][name])
        for name in values
    }
    return joined.withColumns(sums).drop(part_col, offsets_col)
