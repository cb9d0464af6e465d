"""Encode Arrow batches of text as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split into words at guaranteed token boundaries.
Token ids are looked up in a bounded cache, and only cache misses go through the tokenizer.
"""

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Limits on worker memory: bytes of text per batch, word cache size and words per tokenizer call.
_BYTES_AT_ONCE = 4 << 20
_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 256

# Synthetic text covering every kind of split point, and the normalizers that are safe to apply word by word.
_PROBE_TEXT = "It's a  test,   isn't it?! \n\n New\tline \r\n 12 3 . . é   ü \u0301x 漢 a.b,c;d:e!f?g\nh.\nI\n\n'll\n'd  "
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b".,;:!?\n"))

# Uncached words are concatenated for tokenization, each followed by a space and this sentinel.
_SENTINEL = "~"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class BroadcastTokenizer:
    """A tokenizer whose file is read once and broadcast, so executors do not need a local copy.

    A special token that appears literally in a text, such as ``<|endoftext|>``, gets its special id.
    ``special_as_text`` encodes it as ordinary text instead, so documents cannot inject control tokens. ``version``
    combines the file name, a digest of its content and that setting.
    """

    def __init__(self, spark: SparkSession, path: str, special_as_text: bool = False):
        definition = Path(path).read_bytes()
        variant = "+text" if special_as_text else ""
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}{variant}"
        )
        self._special_as_text = special_as_text
        self._definition = spark.sparkContext.broadcast(zlib.compress(definition, 1))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode texts in batches, yielding each batch's flattened token ids and per-text token counts.

        Texts must not be null. No special tokens are added, except ``end_id`` after each text if it is given.
        """
        encoder = _load_encoder(self._definition.value, self._special_as_text)
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        batch_starts = np.unique(end_offsets // _BYTES_AT_ONCE, return_index=True)[1]
        for start, stop in pairwise([*batch_starts, len(texts)]):
            ids, counts = encoder.encode(texts[start:stop].cast(pa.string()))
            yield (
                (ids, counts)
                if end_id is None
                else (np.insert(ids, np.cumsum(counts), end_id), counts + 1)
            )


def serialize_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` by ``counts`` and serialize each slice as one binary value of little-endian uint32s."""
    offsets = pa.array(4 * np.append(0, np.cumsum(counts)), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids.astype("<u4"))]
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes, special_as_text: bool) -> "_WordEncoder":
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(zlib.decompress(definition).decode(), special_as_text)


class _WordEncoder:
    """A tokenizer with a word cache. Falls back to encoding whole texts if tokens can span word boundaries."""

    def __init__(self, definition: str, special_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._tokenizer.encode(f" {_SENTINEL}", add_special_tokens=False)
        self._is_wordwise = self._ends_tokens_at_cuts(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if not self._is_wordwise:
            ids = self._tokenize_each(texts)
            return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())
        words, text_offsets = _cut_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[text_offsets])

    def _ends_tokens_at_cuts(self, config: dict) -> bool:
        normalizer = config["normalizer"]
        added_tokens = config["added_tokens"]
        splitter = self._tokenizer.pre_tokenizer
        steps = normalizer.get("normalizers", [normalizer]) if normalizer else []

        def split_words(text: str) -> list[str]:
            return _cut_into_words(pa.array([text]))[0].to_pylist()

        def pre_tokenize(*texts: str) -> list[str]:
            return [
                pre_token
                for text in texts
                for pre_token, _ in splitter.pre_tokenize_str(text)
            ]

        return (
            splitter is not None
            and all(step in _WORDWISE_NORMALIZERS for step in steps)
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and all(
                len(split_words(f"a{token['content']}a")) == 1 for token in added_tokens
            )
            and [_SENTINEL in token for token in self._mark.tokens] == [True]
            and pre_tokenize(*split_words(_PROBE_TEXT)) == pre_tokenize(_PROBE_TEXT)
        )

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Look up the token ids of distinct words, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget_rare_words()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        can_join = np.asarray(
            pc.and_not(pc.starts_with(words, " "), pc.match_substring(words, _SENTINEL))
        )
        joinable = np.flatnonzero((cache_indices < 0) & can_join)
        standalone = np.flatnonzero((cache_indices < 0) & ~can_join)
        misses = np.concatenate([joinable, standalone])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._tokenize_together(words.take(joinable)),
            self._tokenize_each(words.take(standalone)),
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _forget_rare_words(self) -> None:
        uses_per_byte = self._uses / pc.binary_length(self._words).to_numpy()
        retained = np.argsort(-uses_per_byte)[: len(uses_per_byte) // 2]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )

    def _tokenize_each(self, texts: pa.StringArray) -> pa.ListArray:
        chunks = [
            pa.array(self._ids_of(batch), _TOKEN_IDS_TYPE) for batch in _in_calls(texts)
        ]
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()

    def _tokenize_together(self, words: pa.StringArray) -> pa.ListArray:
        chunks = [
            pa.array(
                self._ids_of([f" {_SENTINEL}".join([*batch, ""])]), _TOKEN_IDS_TYPE
            )
            for batch in _in_calls(words)
        ]
        ids = (
            pa.chunked_array(chunks, _TOKEN_IDS_TYPE)
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        is_sentinel = ids == self._mark.ids[0]
        end_offsets = np.flatnonzero(is_sentinel) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids[~is_sentinel]
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _in_calls(texts: pa.StringArray) -> Iterator[list[str]]:
    return (
        texts[start : start + _WORDS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _WORDS_PER_CALL)
    )


def _cut_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offset into that array.

    Splits occur before a space adjacent to a visible ASCII character, between a letter and punctuation, and after
    a single newline between visible characters.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & _IS_WORD_TERMINATOR[data[1:]]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)
