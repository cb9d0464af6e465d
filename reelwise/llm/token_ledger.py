"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Documents are counted once. Later changes are recorded as signed delta rows: positive for an insert, negative for
a delete, and one of each for an update. Totals are sums of those rows, so the cost of a batch depends on its own size
rather than the corpus size, and batches may arrive in any order.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.columns import sanitize_text
from reelwise.llm.frames import lookup
from reelwise.llm.tokenizing import BroadcastTokenizer
from reelwise.session import inline_table
from reelwise.sources.commits import Commit, CommitLog

GROUP_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_SCHEMAS = {
    "totals": ", ".join(
        [
            *(f"{name} string" for name in GROUP_COLUMNS),
            *(f"{name} bigint" for name in METRIC_COLUMNS),
        ]
    ),
    "batches": "batch_id string, version bigint",
}


def count_tokens(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return doc_id, source, lang, tokenizer, n_tokens and n_bytes for each row.

    Duplicate rows are preserved. A null text has zero tokens and bytes.
    """

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, counts in tokenizer.encode(texts):
                yield pa.array(counts, pa.int64())

    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        count_tokens_udf(sanitize_text()).alias("n_tokens"),
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
    )


def inserts(counts: DataFrame) -> DataFrame:
    """Build positive deltas from the counts of inserted documents. Null counts are treated as 0."""
    return _to_signed_deltas(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new ones. A document's source, language or tokenizer may change too."""
    return deletes(before).unionByName(inserts(after))


def diff_snapshots(
    before: DataFrame, after: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    """Compute the deltas between two snapshots of a corpus that has no change log.

    Rows are compared by id, source, language and text hash, using null-safe equality and counting duplicates.
    Only rows that differ are tokenized, and identical snapshots produce no deltas.
    """
    row_key = F.struct("doc_id", "source", "lang", F.xxhash64("text").alias("digest"))
    old, new = (
        docs.select("doc_id", "source", "lang", "text") for docs in (before, after)
    )
    combined = old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )
    net_counts = (
        combined.groupBy(row_key.alias("key"))
        .agg(F.sum("sign").alias("value"))
        .filter(F.col("value") != 0)
    )
    changed = lookup(
        combined, row_key, net_counts, "balance", deal_by=F.spark_partition_id()
    ).dropna(subset="balance")
    return revisions(
        *(
            count_tokens(changed.filter(F.col("sign") == sign), tokenizer)
            for sign in (-1, 1)
        )
    )


class TokenLedger:
    """Stores token totals and the ids of applied batches in a folder. Assumes a single writer.

    Both are published in one commit, so each batch is applied atomically and idempotently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    def apply(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply a batch of signed deltas and return True, or return False if its id was already applied.

        Null is a valid source or language. Groups whose totals are all zero are dropped. A delete that arrives before
        its insert causes an undercount until the insert arrives. An empty batch is still recorded as applied.
        """
        latest = self._latest()
        batches = self._read(latest, "batches")
        if not batches.filter(F.col("batch_id") == str(batch_id)).isEmpty():
            return False
        totals = _sums(
            self._read(latest, "totals").unionByName(
                deltas.select(*GROUP_COLUMNS, *METRIC_COLUMNS)
            ),
            GROUP_COLUMNS,
        )
        version = latest.version + 1 if latest else 1
        entry = inline_table(
            self._spark, [(str(batch_id), version)], _SCHEMAS["batches"]
        )
        with self._log.commit(version, since=1) as path:
            totals.filter(
                F.greatest(*(F.abs(name) for name in METRIC_COLUMNS)) > 0
            ).write.parquet(f"{path}/totals")
            batches.unionByName(entry).coalesce(1).write.parquet(f"{path}/batches")
        return True

    def totals(self, *group_cols: str) -> DataFrame:
        """Return current totals by source, language and tokenizer, or rolled up to the subset in ``group_cols``."""
        totals = self._read(self._latest(), "totals")
        return _sums(totals, group_cols) if group_cols else totals

    def batches(self) -> DataFrame:
        """Return the ``batch_id`` of each applied batch and the ``version`` of the totals it produced."""
        return self._read(self._latest(), "batches")

    def _latest(self) -> Commit | None:
        return next(reversed(self._log.live()), None)

    def _read(self, commit: Commit | None, table: str) -> DataFrame:
        if commit is None:
            return inline_table(self._spark, [], _SCHEMAS[table])
        return self._spark.read.schema(_SCHEMAS[table]).parquet(
            f"{commit.path}/{table}"
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = counts.withColumn("n_documents", F.lit(1))
    keys = (F.col(name).cast("string").alias(name) for name in GROUP_COLUMNS)
    return metrics.select(
        *keys,
        *(
            (sign * F.zeroifnull(name)).cast("bigint").alias(name)
            for name in METRIC_COLUMNS
        ),
    )


def _sums(df: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
