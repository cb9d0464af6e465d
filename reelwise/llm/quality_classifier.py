"""Document quality scoring with boosted trees over full-text statistics.

The features describe structure rather than vocabulary, so one model covers all languages. Scores depend only on text.
"""

import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.boosting import BoostingSettings, Forest, fit_forest, sigmoid
from reelwise.llm.columns import sanitize_text

_CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "full_stop",
    "comma",
    "exclamation",
    "symbol",
)
_PUNCTUATION_CLASSES = {
    "\n": "line_break",
    ".": "full_stop",
    "?": "full_stop",
    ",": "comma",
    "!": "exclamation",
}

FEATURE_NAMES = (
    *(f"{character_class}_share" for character_class in _CHARACTER_CLASSES),
    "letter_share",
    "tripled_character_share",
    "log_characters",
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "vocabulary_growth",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "log_words_per_line",
    "repeated_line_share",
    "repeated_line_byte_share",
)

_NGRAM_SIZE = 5
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a forest on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) columns. Rows with a null in either are dropped, multiple labels
    for the same id are averaged, and documents are deduplicated. With no labelled documents, every score is 0.5.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)), pa.list_(pa.float64()))

    distinct_examples = examples.select(
        "doc_id", "label", featurize(sanitize_text()).alias("statistics")
    ).distinct()
    sample = (
        distinct_examples.orderBy(F.xxhash64("doc_id"), "doc_id", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(feature_matrix, sample["label"].to_numpy(), settings)


def with_quality_score(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the probability of label 1. Null text is scored as empty, and identical texts get equal scores."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(forest.margins(extract_features(texts))))

    return docs.withColumn("score", score(sanitize_text()))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and columns in ``FEATURE_NAMES`` order. Empty text yields all zeros."""
    rows = [_statistics(text.as_py()) for text in texts]
    return np.array(rows, np.float64).reshape(-1, len(FEATURE_NAMES))


def _statistics(text: str) -> list[float]:
    encoded = text.encode()
    words = encoded.split()
    return [*_of_characters(text), *_of_words(words), *_of_lines(encoded, len(words))]


def _of_characters(text: str) -> list[float]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n_code_points = max(len(code_points), 1)
    fractions = (
        np.bincount(
            _kinds().take(code_points, mode="clip"), minlength=len(_CHARACTER_CLASSES)
        )
        / n_code_points
    )
    is_repeat = code_points[1:] == code_points[:-1]
    n_triples = np.count_nonzero(is_repeat[1:] & is_repeat[:-1])
    return [
        *fractions,
        fractions[0] + fractions[1],
        n_triples / n_code_points,
        np.log1p(len(code_points)),
    ]


def _of_words(words: list[bytes]) -> list[float]:
    n_words = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    mean_length = lengths.sum() / n_words
    vocabulary: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(vocabulary.setdefault, words, range(len(words))), np.int64, len(words)
    )
    return [
        np.log1p(len(words)),
        mean_length,
        max(lengths @ lengths / n_words - mean_length**2, 0) ** 0.5,
        np.count_nonzero(lengths <= 3) / n_words,
        np.count_nonzero(lengths >= 16) / n_words,
        len(vocabulary) / n_words,
        np.log1p(len(vocabulary)) / np.log1p(n_words),
        np.bincount(word_ids).max(initial=0) / n_words,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / n_words,
        _duplicate_ngram_fraction(word_ids, 2),
        _duplicate_ngram_fraction(word_ids, _NGRAM_SIZE),
    ]


def _duplicate_ngram_fraction(word_ids: np.ndarray, ngram_size: int) -> float:
    """Return the fraction of word n-grams that duplicate an earlier n-gram."""
    hashes = word_ids = word_ids.view(np.uint64)
    for offset in range(1, ngram_size):
        hashes = hashes[:-1] * _HASH_FACTOR + word_ids[offset:]
    hashes = np.sort(hashes)
    return np.count_nonzero(hashes[1:] == hashes[:-1]) / max(len(hashes), 1)


def _of_lines(text: bytes, n_words: int) -> list[float]:
    line_counts = Counter(filter(bytes.strip, text.split(b"\n")))
    n_lines = max(line_counts.total(), 1)
    duplicate_bytes = sum(
        len(line) * (count - 1) for line, count in line_counts.items()
    )
    return [
        np.log1p(n_words / n_lines),
        (line_counts.total() - len(line_counts)) / n_lines,
        duplicate_bytes / max(len(text), 1),
    ]


@cache
def _kinds() -> np.ndarray:
    """Build the character class lookup table up to U+FFFF. Higher code points clip to the last entry, a symbol."""

    def classify(character: str) -> str:
        category = unicodedata.category(character)
        if character in _PUNCTUATION_CLASSES:
            return _PUNCTUATION_CLASSES[character]
        if character.isspace():
            return "space"
        return (
            "upper"
            if category == "Lu"
            else {"L": "lower", "M": "lower", "N": "digit"}.get(category[0], "symbol")
        )

    return np.array(
        [
            _CHARACTER_CLASSES.index(classify(chr(code_point)))
            for code_point in range(1 << 16)
        ],
        np.uint8,
    )
