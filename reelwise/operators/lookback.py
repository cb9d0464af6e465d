"""A lookback join that finds the maximum recent value for each probe row, without a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLOTS_PER_HORIZON = 100


def _max_by_group(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    return rows.groupBy(*group).agg(
        *(F.max(name).alias(name) for name in rows.columns if name not in group)
    )


def max_in_lookback(
    probes: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    time_column: str,
    value_column: str,
    horizon_s: int,
) -> DataFrame:
    """Add to each probe the maximum ``value_column`` among same-key candidates 0 to ``horizon_s`` seconds earlier.

    Both bounds are inclusive, and probes with no candidate are dropped. Time is bucketed into slots. A candidate
    is valid for the end of its arrival slot, the start of its expiry slot, and the whole of every slot in
    between. The first two cases are running maxima over the distinct timestamps in a slot, and the third is a
    window over one row per slot, so even a hot key is spread across tasks and has linear cost.
    """
    horizon_us = horizon_s * 1_000_000
    slot_us = horizon_us // _SLOTS_PER_HORIZON
    time_us = F.unix_micros(time_column)
    slot_start = F.col("_at") - F.pmod("_at", F.lit(slot_us))

    probe_events = probes.select(
        *key, time_us.alias("_at"), F.lit(True).alias("_is_asked")
    )
    arrivals = candidates.select(
        *key, time_us.alias("_at"), F.col(value_column).alias("_from")
    )
    expiries = candidates.select(
        *key, (time_us + horizon_us).alias("_at"), F.col(value_column).alias("_until")
    )
    events = probe_events.unionByName(arrivals, allowMissingColumns=True)

    # Carry forward the maximum that is valid for a whole slot as an arrival at the start of that slot.
    slots = _max_by_group(events.withColumn("_at", slot_start), [*key, "_at"])
    lookback_window = (
        Window.partitionBy(*key)
        .orderBy("_at")
        .rangeBetween(slot_us - horizon_us, -slot_us)
    )
    carried = slots.withColumn("_from", F.max("_from").over(lookback_window)).filter(
        "_is_asked and _from is not null"
    )

    timeline = events.unionByName(expiries, allowMissingColumns=True)
    by_time = _max_by_group(
        timeline.unionByName(carried.drop("_is_asked"), allowMissingColumns=True),
        [*key, "_at"],
    )
    slot_window = Window.partitionBy(*key, "_slot")
    max_arrived = F.max("_from").over(slot_window.orderBy("_at"))
    max_unexpired = F.max("_until").over(slot_window.orderBy(F.desc("_at")))
    maxima = by_time.withColumn("_slot", slot_start).withColumn(
        value_column, F.greatest(max_arrived, max_unexpired)
    )
    matched = maxima.filter(F.col("_is_asked") & F.col(value_column).isNotNull())
    return (
        probes.withColumn("_at", time_us)
        .join(matched, [*key, "_at"])
        .select(*probes.columns, value_column)
    )
