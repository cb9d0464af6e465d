"""Tests that incremental token totals match a full recount after replayed, out-of-order or failed batches."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.llm import frames
from reelwise.llm.queries import BYTE_TOKENIZER
from reelwise.llm.token_ledger import (
    TokenLedger,
    diff_snapshots,
    count_tokens,
    deletes,
    inserts,
    revisions,
)
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import DOCUMENT_SCHEMA, odd_documents

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_edge_case_document_counts_match_reference_tokenizer(
    odd_docs, tokenizer, ledger
):
    expected = defaultdict(int)
    for _, text, lang, source in odd_documents():
        expected[source, lang] += np.array(
            [1, len(plain.token_ids(BYTE_TOKENIZER, text)), len((text or "").encode())]
        )
    assert ledger.totals().isEmpty()
    assert ledger.apply(1, inserts(count_tokens(odd_docs, tokenizer)))
    assert ledger.apply(2, inserts(count_tokens(odd_docs.limit(0), tokenizer)))
    assert set(collect_sorted_rows(ledger.totals())) == {
        (*key, tokenizer.version, *totals) for key, totals in expected.items()
    }


def test_batches_are_idempotent_and_order_independent(spark, table, ledger, tmp_path):
    rows = [("s", "en", "v1", 5, 9), ("s", None, "v1", 7, 8), ("t", "de", "v1", 1, 1)]
    a, b, c = (table(COUNTS_SCHEMA, [row]) for row in rows)
    updated_b = table(COUNTS_SCHEMA, [("s", "fr", "v2", 6, None)])
    batches = {
        "late delete": deletes(c),
        "insert": inserts(a.union(b).union(c)),
        "revision": revisions(b, updated_b),
    }
    assert [ledger.apply(batch_id, deltas) for batch_id, deltas in batches.items()] == [
        True
    ] * 3
    reopened = TokenLedger(spark, str(tmp_path / "ledger"))
    assert [
        reopened.apply(batch_id, deltas) for batch_id, deltas in batches.items()
    ] == [False] * 3
    assert collect_sorted_rows(reopened.totals()) == [
        ("s", "en", "v1", 1, 5, 9),
        ("s", "fr", "v2", 1, 6, 0),
    ]
    assert collect_sorted_rows(reopened.totals("source")) == [("s", 2, 11, 9)]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, table, ledger):
    counts = table(COUNTS_SCHEMA, [("s", "en", "v1", 5, 9)])
    with pytest.raises(Exception, match="stopped"):
        ledger.apply(
            "only",
            inserts(
                counts.withColumn("n_tokens", F.raise_error("stopped").cast("bigint"))
            ),
        )
    assert ledger.batches().isEmpty()
    assert ledger.apply("only", inserts(counts))
    assert collect_sorted_rows(ledger.totals("lang")) == [("en", 1, 5, 9)]


@pytest.mark.parametrize("max_broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_snapshot_diff_recounts_only_changed_rows(
    table, tokenizer, ledger, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    unchanged = [(1, "stays as it is", "en", "s"), (None, None, None, None)]
    duplicate = (2, "said twice", "en", "s")
    before = table(
        DOCUMENT_SCHEMA,
        [
            *unchanged,
            duplicate,
            duplicate,
            (3, "short", "en", "s"),
            (4, "moves", None, "s"),
        ],
    )
    after = table(
        DOCUMENT_SCHEMA,
        [
            *unchanged,
            duplicate,
            (3, "a longer text", "en", "s"),
            (4, "moves", "de", "s"),
            (5, "", "", "t"),
        ],
    )
    deltas = diff_snapshots(before, after, tokenizer)
    assert sorted(row.n_documents for row in deltas.collect()) == [-1] * 4 + [1] * 4
    ledger.apply("start", inserts(count_tokens(before, tokenizer)).unionByName(deltas))
    ledger.apply("end", deletes(count_tokens(after, tokenizer)))
    assert ledger.totals().isEmpty()
