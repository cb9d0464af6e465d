"""Convert a series of observed values into versioned rows with validity intervals (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.times import DAY, period_number
from reelwise.sources.scratch import ScratchFolder


def to_versions(
    observations: DataFrame, key_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into rows with ``version``, ``valid_from`` and ``valid_to``.

    Timestamps are truncated to the second, keeping the highest value within each second. To avoid a window over a
    key's full history, changes are first detected within each day, then linked using one summary row per day.
    """
    truncated_time = F.timestamp_seconds(F.unix_seconds(time_col))
    per_second = observations.groupBy(
        *key_cols, truncated_time.alias("valid_from")
    ).agg(F.max(value_col).alias(value_col))

    day_window = Window.partitionBy(*key_cols, "_day").orderBy("valid_from")
    changes = ScratchFolder(observations.sparkSession, "versions").keep(
        per_second.withColumn("_day", period_number(F.col("valid_from"), DAY))
        .withColumn(
            "_is_repeat", F.col(value_col).eqNullSafe(F.lag(value_col).over(day_window))
        )
        .filter("not _is_repeat")
        .withColumns(
            {
                "_place": F.row_number().over(day_window),
                "_until": F.lead("valid_from").over(day_window),
            }
        )
    )

    daily = changes.groupBy(*key_cols, "_day").agg(
        F.count("*").alias("_n"),
        F.min_by(value_col, "_place").alias("_opening"),
        F.max_by(value_col, "_place").alias("_closing"),
        F.min("valid_from").alias("_first_at"),
        F.min("_until").alias("_second_at"),
    )
    # A day's first value does not start a new version if it equals the last value of the previous observed day.
    asc_window, desc_window = (
        Window.partitionBy(*key_cols).orderBy(order)
        for order in (F.asc("_day"), F.desc("_day"))
    )
    earlier_days, later_days = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    daily = daily.withColumn(
        "_carried",
        F.col("_opening").eqNullSafe(F.lag("_closing").over(asc_window)).cast("int"),
    )
    day_boundaries = daily.select(
        *key_cols,
        "_day",
        "_carried",
        F.coalesce(F.sum(F.expr("_n - _carried")).over(earlier_days), F.lit(0)).alias(
            "_n_before"
        ),
        F.min(F.expr("if(_carried = 1, _second_at, _first_at)"))
        .over(later_days)
        .alias("_next_change"),
    )

    return (
        changes.join(day_boundaries, [*key_cols, "_day"])
        .filter("_place > _carried")
        .select(
            *key_cols,
            F.expr("int(_n_before + _place - _carried)").alias("version"),
            value_col,
            "valid_from",
            F.coalesce("_until", "_next_change").alias("valid_to"),
        )
    )
