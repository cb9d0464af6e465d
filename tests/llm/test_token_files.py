"""Tests for patched frame-of-reference (PFOR) encoding and the token files that use it."""

from contextlib import closing

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import pfor
from reelwise.llm.queries import BYTE_TOKENIZER
from reelwise.llm.token_files import (
    ShardReader,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm import plain
from tests.llm.samples import make_prose


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=300,
    ),
    st.floats(1, 100),
)
def test_pfor_round_trips_arbitrary_values(values, percentile):
    assert (
        pfor.decode(*pfor.encode(np.array(values, np.uint32), percentile))[
            : len(values)
        ].tolist()
        == values
    )


def test_blocks_of_every_bit_width_decode_independently_in_any_order():
    blocks = np.array(
        [
            np.random.default_rng(width).integers(0, 2**width, pfor.BLOCK_SIZE)
            for width in range(33)
        ]
    )
    encoded, block_offsets = pfor.encode(blocks.ravel())
    assert (
        pfor.decode(encoded, block_offsets[::-1]).tolist()
        == blocks[::-1].ravel().tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[[5, 77]] += 2**20
    patched_size, unpatched_size = (
        len(pfor.encode(values, percentile)[0]) for percentile in (90, 100)
    )
    assert (patched_size, unpatched_size) == (7 + 3 * 16 + 2 * (1 + 3), 7 + 21 * 16)


def test_shards_are_bounded_ordered_and_support_random_access(
    spark, table, tokenizer, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = [make_prose(seed, 100) for seed in range(20)]
    output_dir = tmp_path / "token files"
    docs = table("doc_id bigint, text string", reversed(list(enumerate(texts))))
    write_token_files(docs, str(output_dir), tokenizer, end_id=7, shard_tokens=1000)
    expected_ids = [
        token for text in texts for token in [*plain.token_ids(BYTE_TOKENIZER, text), 7]
    ]

    # Simulate an orphan file left by a failed task.
    (output_dir / "shards" / "lost.pfor").write_bytes(bytes(99))
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert (
        np.frombuffer(b"".join(row.token_ids for row in rows), "<u4").tolist()
        == expected_ids
    )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader((output_dir / "shards" / "lost.pfor").as_uri())

    manifest = read_manifest(spark, str(output_dir)).collect()
    assert len(manifest) > 2
    for entry in manifest:
        with closing(
            ShardReader((output_dir / "shards" / entry.file).as_uri())
        ) as shard:
            for start, stop in [
                (0, 0),
                (0, 1),
                (127, 129),
                (128, 256),
                (200, entry.n_tokens),
            ]:
                assert (
                    shard.ids(start, stop).tolist()
                    == expected_ids[entry.first_token :][start:stop]
                )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer, end_id=7)
