"""Idempotent micro-batch writes to keyed tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.session import cached
from reelwise.sources.tables import KeyedTable, TableSpec
from reelwise.streaming.runner import StreamRunConfig


def message_quarantine_spec(name: str) -> TableSpec:
    """Return the spec of a quarantine table for rejected messages and their reject reasons."""
    return TableSpec(
        name,
        "msg_offset bigint, reason string, msg_value string, arrived_at timestamp",
        ("msg_offset",),
    )


def select_with_reject_reason(
    decoded: DataFrame, reason: Column, *columns: str
) -> DataFrame:
    """Select ``columns`` plus those that ``quarantine_rejects`` needs. Only rejected messages keep their payload."""
    payload = F.when(reason.isNotNull(), F.col("msg_value"))
    return decoded.select(
        "msg_offset",
        reason.alias("reason"),
        payload.alias("msg_value"),
        "arrived_at",
        *columns
    )


def quarantine_rejects(batch: DataFrame, quarantine_table: KeyedTable) -> DataFrame:
    """Upsert messages with a reject ``reason`` into the quarantine table, and return the valid messages."""
    rejected = batch.filter(F.col("reason").isNotNull())
    if not rejected.isEmpty():
        quarantine_table.upsert(rejected)
    return batch.filter(F.col("reason").isNull())


def _sum_by_key(df: DataFrame, table: KeyedTable) -> DataFrame:
    key_cols = table.spec.key
    return df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key_cols)
    )


def reset_at_first_start(totals_table: KeyedTable, run: StreamRunConfig) -> None:
    """Truncate a totals table if the source is about to be read from the beginning, to avoid double counting."""
    if run.is_first_start(totals_table.spark) and totals_table.exists():
        totals_table.replace(None)


def add_to_totals(
    table: KeyedTable,
    increments: DataFrame,
    derived_cols: Mapping[str, Column],
    token: str,
) -> None:
    """Add ``increments`` to the table's totals of the same name and recompute ``derived_cols``, once per token."""
    if table.has_applied(token):
        return
    with cached(_sum_by_key(increments, table)) as deltas:
        totals = _sum_by_key(
            table.lookup(deltas.select(*table.spec.key))
            .select(deltas.columns)
            .unionByName(deltas),
            table,
        )
        table.upsert(
            totals.withColumns(dict(derived_cols)), token=token, is_unique=True
        )
