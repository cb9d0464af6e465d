"""Signatures collide as often as the generalised Jaccard similarity says."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.llm.weighted_sampling import signature_to_hex, signatures, similarity
from tests.llm import plain
from tests.llm.samples import odd_documents

# How often three terms occur in one text and in another.
WEIGHTS = [
    ((1, 0, 0), (2, 0, 0)),
    ((1, 1, 0), (0, 1, 1)),
    ((9, 1, 0), (1, 9, 0)),
    ((40, 3, 1), (30, 5, 0)),
]


def test_the_collision_rate_is_the_weighted_similarity(table):
    def text(trial, weights):
        return "".join(
            f"t{trial}{name} " * weight for name, weight in zip("abc", weights)
        )

    rows = [
        (case, trial, side, text(trial, pair[side]))
        for case, pair in enumerate(WEIGHTS)
        for trial in range(1000)
        for side in (0, 1)
    ]
    docs = table("kind int, trial int, side int, text string", rows).repartition(4)
    signed = signatures(
        docs, ["kind", "trial", "side"], n_samples=16, term_words=1
    ).orderBy("kind", "trial", "side")
    samples = np.array([row.signature for row in signed.collect()]).reshape(
        len(WEIGHTS), 1000, 2, 16
    )
    expected = [
        plain.weighted_jaccard(text(0, first), text(0, second), 1)
        for first, second in WEIGHTS
    ]
    assert (samples[:, :, 0] == samples[:, :, 1]).mean(axis=(1, 2)) == pytest.approx(
        expected, abs=0.015
    )


def test_every_odd_row_gets_the_signature_of_its_words(odd_docs):
    signed = signatures(odd_docs, ["doc_id", "text", "count"], n_samples=16)
    signature = F.col("signature")
    rows = signed.withColumns(
        {
            "hex": signature_to_hex(signature),
            "to_itself": similarity(signature, signature),
        }
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        doc[:2] for doc in odd_documents()
    )
    assert {(len(row.hex), row.to_itself, row["count"]) for row in rows} == {
        (128, 1.0, "extra")
    }
    by_words = {(tuple(plain.words((row.text or "").lower())), row.hex) for row in rows}
    assert (
        len(by_words)
        == len({own for own, _ in by_words})
        <= len({printed for _, printed in by_words}) + 1
    )
    assert signatures(odd_docs.limit(0), n_samples=16).isEmpty()
