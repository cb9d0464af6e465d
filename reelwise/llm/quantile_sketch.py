"""A mergeable quantile sketch stored as a table of counts (based on Masson et al., "DDSketch", VLDB 2019).

Values are assigned to logarithmically spaced buckets. A sketch is the count ``n`` per ``bucket``, so sketches merge
by summing counts, give the same quantiles regardless of partitioning, and can be stored as Parquet.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum relative error of a quantile estimate. Values below _MIN_INDEXABLE_VALUE are treated as 0.
RELATIVE_ERROR = 0.01
_MIN_INDEXABLE_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of ``value`` per key. Values must be non-negative; nulls are ignored."""
    bucket = F.when(value < _MIN_INDEXABLE_VALUE, 0).otherwise(
        1
        + F.floor(F.log(value / _MIN_INDEXABLE_VALUE) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    counts = df.groupBy(*keys, bucket.cast("int").alias("bucket")).agg(
        F.count("*").alias("n")
    )
    return counts.filter(F.col("bucket").isNotNull())


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, e.g. to combine daily sketches or roll up finer-grained groups."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], ranks: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the count ``n`` and one column per named rank with the smallest value that reaches that rank."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(key_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(key_window)
    bucket_value = (
        _MIN_INDEXABLE_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, F.col("bucket") - 1)
        * (1 + RELATIVE_ERROR)
    )
    ranked = sketches.withColumns(
        {
            "reached": cumulative_fraction,
            "value": F.when(F.col("bucket") > 0, bucket_value).otherwise(0.0),
        }
    )
    quantile_columns = (
        F.min(F.when(F.col("reached") >= rank, F.col("value"))).alias(name)
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_columns)
