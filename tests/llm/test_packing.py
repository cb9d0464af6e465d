"""Tests that run-based sequence packing matches per-chunk best-fit decreasing."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import packing
from reelwise.llm.queries import BYTE_TOKENIZER
from tests.comparing import assert_tables_equal
from tests.llm import plain
from tests.llm.samples import make_prose


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 12)), st.integers(32, 70))
def test_packing_plan_matches_reference_best_fit(counts, capacity):
    loads = Counter()
    for length, runs in packing.best_fit_decreasing(counts, capacity).items():
        for rank in range(counts[length]):
            run = max(run for run in runs if run.first_rank <= rank)
            sequence, slot = divmod(rank - run.first_rank, run.per_sequence)
            assert loads[run.first_sequence + sequence] == run.offset + slot * length
            loads[run.first_sequence + sequence] += length
    assert sorted(loads.values()) == plain.best_fit_loads(
        Counter(counts).elements(), capacity
    )


def test_packing_plan_stays_small_for_a_trillion_chunks():
    counts = {length: 10**11 // length for length in range(1, 4097)}
    assert sum(map(len, packing.best_fit_decreasing(counts, 4096).values())) < 50_000


def test_placement_is_independent_of_partitioning_and_preserves_columns(
    spark, configure
):
    chunks = spark.range(3000).selectExpr(
        "id as doc_id",
        "0 as piece",
        "if(id % 3 = 0, 7, id * id % 50 + 1) as length",
        "id as rank",
        "id as _row",
    )
    baseline = packing.place(chunks, 50).toArrow()
    configure("spark.sql.adaptive.enabled", "false")
    assert_tables_equal(packing.place(chunks.repartition(5), 50), baseline)
    assert_tables_equal(baseline.select(chunks.columns), chunks)
    with pytest.raises(ValueError, match="no length from 1 to 49"):
        packing.place(chunks, 49)


def test_assembled_sequences_keep_documents_intact(table, tokenizer):
    texts = [make_prose(seed, seed) for seed in range(12)]
    chunks = packing.cut_pieces(
        table("doc_id bigint, text string", enumerate(texts)),
        tokenizer,
        end_id=0,
        capacity=64,
    )
    unpacked = {}
    for row in packing.assemble_sequences(packing.place(chunks, 64)).collect():
        parts = np.split(
            np.frombuffer(row.token_ids, "<u4"), np.cumsum(row.lengths)[:-1]
        )
        unpacked |= {
            doc_id: part.tolist()
            for doc_id, part in zip(row.doc_ids, parts, strict=True)
        }
    assert unpacked == {
        doc_id: [*plain.token_ids(BYTE_TOKENIZER, text), 0]
        for doc_id, text in enumerate(texts)
    }


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    chunks = spark.range(3000).selectExpr(
        "id div 3 as doc_id", "0 as piece", "10 + id div 3 % 4 as length"
    )
    placements = packing.place(chunks, capacity=100).collect()
    assert len({(row.sequence_id, row.offset) for row in placements}) == 3000
    assert len({(row.sequence_id, row.doc_id) for row in placements}) == 3000
