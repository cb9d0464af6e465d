"""Tests for SimHash deduplication: byte index recall and connected components over long chains."""

import random

import numpy as np
import pytest

from reelwise.llm.components import find_connected_components
from reelwise.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import CLASHING_COLUMNS, odd_documents


def crowded_prints():
    """Generate random fingerprints, random walks, a dense cluster, and many values sharing their low four bytes."""
    rng = random.Random(4)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(900):
        fingerprints.append(flip_bits(rng.choice(fingerprints), rng.randint(1, 8)))
    fingerprints += [flip_bits(fingerprints[5], rng.randint(1, 5)) for _ in range(900)]
    fingerprints += [rng.getrandbits(24) << 38 | 7 for _ in range(300)]
    return sorted(set(fingerprints))


@pytest.mark.parametrize(
    ("max_distance", "max_list"),
    [(4, 1 << 20), (4, 150), (0, 1 << 20), (2, 150), (7, 400)],
)
def test_indexed_edges_yield_same_components_as_all_pairs_comparison(
    table, max_distance, max_list
):
    fingerprints = crowded_prints()
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = (
        link_fingerprints(
            table("fingerprint bigint", zip(signed_fingerprints)),
            max_distance,
            max_list,
        )
        .distinct()
        .collect()
    )
    components = {value: {i} for i, value in enumerate(signed_fingerprints)}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= {signed_fingerprints[i]: merged for i in merged}
    assert [
        min(components[value]) for value in signed_fingerprints
    ] == plain.components(fingerprints, max_distance)


def test_long_chain_and_large_star_each_form_one_component(table):
    chain = random.Random(5).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((20_000, leaf) for leaf in range(1000, 9000)),
        (1, 1),
        (3, 2),
        (2, 3),
    ]
    expected = [(3, 2), *((node, 100) for node in range(101, 164))]
    expected += [(node, 1000) for node in [*range(1001, 9000), 20_000]]
    assert (
        collect_sorted_rows(
            find_connected_components(table("a bigint, b bigint", edges))
        )
        == expected
    )


def test_deduplication_keeps_one_full_row_per_component_and_shuffles_text_once(
    odd_docs, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated = drop_near_duplicates(odd_docs)
    deduplicated.explain()
    assert capsys.readouterr().out.partition("FileScan")[0].count("Exchange") == 1
    rows = deduplicated.collect()
    n_components = len(
        set(plain.components([plain.simhash(doc[1]) for doc in odd_documents()], 4))
    )
    assert (
        len(rows)
        == len(set(plain.components([plain.simhash(row.text) for row in rows], 4)))
        == n_components
    )
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"extra"}
