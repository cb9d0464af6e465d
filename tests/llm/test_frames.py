"""Test that the shared helpers match reference results and spread hot keys across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelwise.llm import frames
from reelwise.llm.columns import prefix_scan
from tests.comparing import assert_tables_equal, collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    """Disable AQE and auto-broadcast, and return a DataFrame where a hot key and null each hold a third of the rows."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 24)
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id % 100 end as key"
    )


def largest_share(df):
    partition_sizes = [
        n
        for _, n in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.struct("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_uses_salted_join_above_broadcast_threshold(skewed, table, monkeypatch):
    lookup_df = table(
        "key bigint, value string", [(7, "hot"), (None, "null"), (1, "rare")]
    )
    broadcast_df = frames.lookup(
        skewed, F.col("key"), lookup_df, "value", deal_by=F.col("id")
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    salted_df = frames.lookup(
        skewed, F.col("key"), lookup_df, "value", deal_by=F.col("id")
    )
    assert_tables_equal(salted_df, broadcast_df)
    assert collect_sorted_rows(salted_df.groupBy("value").count()) == [
        (None, 9800),
        ("hot", 10_100),
        ("null", 10_000),
        ("rare", 100),
    ]
    assert largest_share(salted_df) < 0.15


def test_prefix_sums_match_window_and_split_hot_key(skewed):
    totals_df = frames.with_prefix_sums(skewed, ["key"], ["id"], before=F.col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_tables_equal(
        totals_df,
        skewed.withColumn("before", F.zeroifnull(F.sum("id").over(preceding_window))),
    )
    assert largest_share(totals_df) < 0.25


def test_prefix_scan_handles_any_array_length(table):
    arrays = [
        random.Random(n).choices(range(9), k=n)
        for n in (0, 1, 255, 256, 257, 512, 1000)
    ]
    totals_df = table("numbers array<int>", zip(arrays)).select(
        prefix_scan(F.col("numbers"), lambda acc, x: acc + x).alias("totals")
    )
    assert [row.totals for row in totals_df.collect()] == [
        list(accumulate(array, initial=0)) for array in arrays
    ]
