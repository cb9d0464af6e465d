"""Hot key detection and salted joins of skewed data to a large table.

Adaptive query execution splits a partition only once it is several times larger in bytes than the others.
Rows with the same key compress so well that they can cause a straggler task before reaching that threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.sizing import estimated_bytes

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 100


def hot_keys(rows: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Return up to ``1 / min_share`` values of ``key``, including null, with at least that share of sampled rows.

    Missing a hot key only affects performance: the join result is the same whichever keys are salted.
    """
    counts = (
        rows.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*"), F.grouping(key))
    )
    total_first = counts.toDF("value", "n", "is_total").orderBy(
        F.desc("is_total"), F.desc("n")
    )
    top_counts = total_first.take(int(1 / min_share) + 1)
    return [
        row.value
        for row in top_counts[1:]
        if row.n >= max(_MIN_SAMPLED_ROWS, min_share * top_counts[0].n)
    ]


def needs_splitting(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any value of ``key`` has too many rows for a single join task.

    Inputs whose total size is within Spark's skewed partition threshold are not sampled.
    """
    spark = rows.sparkSession
    threshold = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    if estimated_bytes(
        rows
    ) <= spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        threshold
    ):
        return False
    return bool(hot_keys(rows.select(F.xxhash64(*key).alias("hash")), "hash"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    hot: Sequence,
    deal_by: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left join that spreads each ``hot`` key across tasks, salting on the ``deal_by`` column.

    ``also`` lists additional join keys.
    """
    if not hot:
        return rows.join(table, [key, *also], how)
    n_salts = 8 * rows.sparkSession.sparkContext.defaultParallelism
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot if value is not None]
    )
    # Hashing the partition id spreads out duplicate rows. Unlike a random salt, this is stable across task retries.
    salt = F.when(
        is_hot, F.pmod(F.xxhash64(F.spark_partition_id(), deal_by), F.lit(n_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    salted = rows.withColumn("_salt", salt.cast("int"))
    return salted.join(
        table.withColumn("_salt", all_salts), [key, *also, "_salt"], how
    ).drop("_salt")
