"""Tests that per-word tokenization matches full-text tokenization regardless of input or cache state."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from reelwise.llm import tokenizing
from reelwise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from reelwise.llm.tokenizing import BroadcastTokenizer, tokenizer_path

TEXT_FRAGMENTS = [
    *"    \n\n\t\r.,;:!?'~-19",
    "a",
    "The",
    "'s",
    "'ll",
    "é",
    "e\u0301",
    "ΑΣ",
    "İ",
    "漢",
    "🎬",
    "\u00a0",
    "\u2028",
]
TEXT_FRAGMENTS += ["\x00", "\x1c", "\x85", "\u0338", "<|endoftext|>", "<|startoftext|>"]
TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
    for seed in range(3000)
]


def encode_texts(tokenizer, texts):
    batches = tokenizer.encode(pa.array(texts, pa.string()))
    return [
        token_ids.tolist()
        for batch_ids, counts in batches
        for token_ids in np.split(batch_ids, np.cumsum(counts)[:-1])
    ]


def encode_with_reference(path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("file_name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_random_texts_match_reference_tokenizer_with_small_cache(
    spark, file_name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", 5000)
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 50_000)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path(file_name))
    for texts in (TEXTS, [], [""], ["a"], [" ", ""]):
        assert encode_texts(tokenizer, texts) == encode_with_reference(
            tokenizer_path(file_name), texts
        )


@pytest.mark.parametrize("file_name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_special_tokens_can_be_encoded_as_plain_text(spark, file_name):
    path = tokenizer_path(file_name)
    reference = Tokenizer.from_file(path)
    tokenizer = BroadcastTokenizer(spark, path, special_as_text=True)
    reference.encode_special_tokens = True
    actual = encode_texts(tokenizer, TEXTS)
    assert actual == [
        encoding.ids
        for encoding in reference.encode_batch(TEXTS, add_special_tokens=False)
    ]
    assert not any(reference.token_to_id("<|endoftext|>") in ids for ids in actual)
    assert tokenizer.version != BroadcastTokenizer(spark, path).version


@pytest.mark.parametrize(
    ("part", "step"),
    [
        ("normalizer", normalizers.Prepend("_")),
        ("pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)),
    ],
)
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    spark, tmp_path, part, step
):
    modified_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    path = str(tmp_path / "changed.json")
    setattr(modified_tokenizer, part, step)
    modified_tokenizer.save(path)
    assert encode_texts(
        BroadcastTokenizer(spark, path), TEXTS[:200]
    ) == encode_with_reference(path, TEXTS[:200])
