"""Quality rules with adaptive thresholds per language and source, in pure Spark SQL.

A threshold tuned for English prose rejects German compounds and forum posts. Instead, per-document metrics are
aggregated into quantile sketches by language and source, and a document fails a rule only if it is an outlier in its
own group. Thresholds are interquartile range (IQR) fences, not fixed percentiles, so a clean group loses no documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm import quantile_sketch
from reelwise.llm.columns import (
    WORD_PATTERN,
    bind,
    count_characters,
    indexes,
    sanitize_text,
    words,
)
from reelwise.llm.frames import keep, lookup, unused_column_name, with_fields

# Fixed base thresholds for every group: the minimum word count and the maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_NGRAM_SIZE = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Everything except a-z and whitespace. This is a small part of Latin-script text, so it is extracted in one pass and
# character classes are counted on the result.
_UNUSUAL_CHARS_PATTERN = r"[^a-z \t\n\x0B\f\r]+"


class QualityRule(NamedTuple):
    """A ratio of two counts with a lower bound, an upper bound or both.

    ``min_spread`` is a floor on the IQR, which can be very small, e.g. in a group that is mostly duplicates.
    """

    name: str
    counted: str
    per: str
    min_spread: float
    has_minimum: bool = False
    has_maximum: bool = True

    def value(self) -> Column:
        return F.try_divide(self.counted, self.per)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.7, has_minimum=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule(
        "letters", "n_letters", "word_chars", 0.12, has_minimum=True, has_maximum=False
    ),
    QualityRule("capitals", "n_capitals", "n_letters", 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", 0.07),
    QualityRule("doubled_words", "n_doubled_words", "n_words", 0.1),
)


def apply_rules(
    docs: DataFrame,
    passthrough_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Compute document metrics, derive thresholds from them and evaluate the rules, scanning the text once.

    Returns one row per input row, including duplicates, with ``passthrough_columns``, lang, source, the counts and
    the rule results.
    """
    counts_column = unused_column_name(docs, "counts")
    doc_counts = docs.select(
        *dict.fromkeys([*passthrough_columns, "lang", "source"]),
        _counts(sanitize_text()).alias(counts_column)
    )
    metrics = keep(with_fields(doc_counts, F.col(counts_column)).drop(counts_column))
    return evaluate_rules(
        metrics, limits(sketch_measures(metrics, rules), rules), rules
    )


def filter_by_quality_rules(
    docs: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the documents that pass the precomputed ``thresholds``, preserving the input columns."""
    wrapped_docs = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    # The generator prevents the optimizer from inlining the count expressions into the filter.
    metrics = wrapped_docs.select(
        "row", "lang", "source", F.inline_outer(F.array(_counts(sanitize_text())))
    )
    return evaluate_rules(metrics, thresholds, rules).filter("kept").select("row.*")


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full text. All counts are 0 for null or blank text.

    The columns are n_words, word_chars, n_symbols, n_letters, n_capitals, n_lines (lines containing a word),
    n_dup_lines (duplicates of an earlier line), n_repeat_words (words in a 5-gram that occurs more than once in the
    text) and n_doubled_words (words equal to the previous word).
    """
    return with_fields(docs, _counts(sanitize_text()))


def sketch_measures(
    metrics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``. Sketches from multiple batches can be unioned."""
    values = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), rule.value()))
    )
    unpivoted = metrics.select(
        "lang", "source", F.explode(values).alias("rule", "value")
    )
    return quantile_sketch.build_sketches(
        unpivoted, ["lang", "source", "rule"], F.col("value")
    )


def limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    reach: float = 3.0,
    min_rows: int = 100,
) -> DataFrame:
    """Compute ``minimum`` and ``maximum`` per ``lang``, ``source`` and ``rule``, ``reach`` IQRs beyond the quartiles.

    A group with fewer than ``min_rows`` values falls back to the merged sketch for its language, then to the corpus
    sketch; ``basis`` records which was used. A null language or source is treated as a regular grouping key.
    """
    sketches = keep(sketches)
    groups = sketches.select("lang", "source", "rule").distinct()
    fallback_levels = {
        "group": ["lang", "source", "rule"],
        "language": ["lang", "rule"],
        "corpus": ["rule"],
    }
    for basis, keys in fallback_levels.items():
        estimates = quantile_sketch.quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"low": 0.25, "high": 0.75}
        )
        eligible_estimates = (
            estimates if basis == "corpus" else estimates.filter(F.col("n") >= min_rows)
        )
        quartiles = F.struct(F.lit(basis).alias("basis"), "low", "high").alias(basis)
        quartiles_by_key = eligible_estimates.select(
            F.struct(*keys).alias("key"), quartiles
        )
        groups = groups.join(
            quartiles_by_key, F.struct(*keys) == F.col("key"), "left"
        ).drop("key")

    def get_rule_setting(field: str) -> Column:
        settings = F.create_map(
            *(
                F.lit(part)
                for rule in rules
                for part in (rule.name, getattr(rule, field))
            )
        )
        return settings[F.col("rule")]

    selected_quartiles = F.coalesce(*fallback_levels)
    margin = reach * F.greatest(
        selected_quartiles["high"] - selected_quartiles["low"],
        get_rule_setting("min_spread"),
    )
    return groups.select(
        "lang",
        "source",
        "rule",
        selected_quartiles["basis"].alias("basis"),
        F.when(
            get_rule_setting("has_minimum"), selected_quartiles["low"] - margin
        ).alias("minimum"),
        F.when(
            get_rule_setting("has_maximum"), selected_quartiles["high"] + margin
        ).alias("maximum"),
    )


def evaluate_rules(
    metrics: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Join each document to its group's thresholds, and add ``base_failed``, ``failed_rules`` and ``kept``.

    Bounds are inclusive. Documents in a group without thresholds are checked only against the fixed base thresholds.
    """
    entries = F.collect_list(F.struct("rule", F.struct("minimum", "maximum")))
    join_key = F.struct("lang", "source")
    lookup_table = thresholds.groupBy(join_key.alias("key")).agg(
        F.map_from_entries(entries).alias("value")
    )
    thresholds_column = unused_column_name(metrics, "limits")
    joined = lookup(
        metrics,
        join_key,
        lookup_table,
        thresholds_column,
        deal_by=F.hash("word_chars", F.spark_partition_id()),
    )

    def check_rule(rule: QualityRule) -> Column:
        bounds = F.col(thresholds_column)[rule.name]
        return F.when(
            (rule.value() < bounds["minimum"]) | (rule.value() > bounds["maximum"]),
            rule.name,
        )

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = F.array_compact(F.array(*map(check_rule, rules)))
    result_columns = {
        "base_failed": base_failed,
        "failed_rules": failed_rules,
        "kept": ~base_failed & (F.size(failed_rules) == 0),
    }
    return joined.withColumns(result_columns).drop(thresholds_column)


def _counts(text: Column) -> Column:
    def compute_counts(parts: Column) -> Column:
        unusual_chars = parts["unusual"]
        words = parts["words"]
        lines = parts["lines"]
        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_characters(unusual_chars, _SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_letters": word_chars - count_characters(unusual_chars, r"[^\p{L}\p{M}]"),
            "n_capitals": count_characters(unusual_chars, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def split_text(full_text: Column) -> Column:
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        unusual_chars = F.concat_ws(
            "", F.regexp_extract_all(full_text, F.lit(_UNUSUAL_CHARS_PATTERN), 0)
        )
        return F.struct(
            unusual_chars.alias("unusual"),
            words(full_text).alias("words"),
            lines.alias("lines"),
        )

    return bind(bind(text, split_text), compute_counts)


def _repeat_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", *(words[start + k] for k in range(_NGRAM_SIZE)))
        return F.struct(ngram.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                F.get(sorted_ngrams, i - 1)["phrase"],
                F.get(sorted_ngrams, i + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    return bind(
        bind(
            F.sort_array(F.transform(_suspect_starts(words), build_ngram)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )


def _suspect_starts(words: Column) -> Column:
    """Return the start indices of n-grams that share a four-word prefix hash. Only these need to be materialized."""

    def drop_last(items: Column, count: int) -> Column:
        return F.slice(items, 1, F.greatest(F.size(items) - count, F.lit(0)))

    def double_hash_window(hashes: Column, width: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return F.shiftleft(left, width).bitwiseXOR(right)

        return F.zip_with(
            drop_last(hashes, width),
            F.slice(hashes, width + 1, F.size(hashes)),
            combine_hashes,
        )

    def find_duplicate_hash_starts(sorted_entries: Column) -> Column:
        def has_same_hash(entry: Column, i: Column) -> Column:
            return F.shiftright(entry.bitwiseXOR(F.get(sorted_entries, i)), 32) == 0

        duplicates = F.filter(
            sorted_entries,
            lambda entry, i: has_same_hash(entry, i - 1) | has_same_hash(entry, i + 1),
        )
        return F.transform(
            duplicates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")
        )

    def find_candidates(hashes: Column) -> Column:
        hash_and_start = F.transform(
            hashes, lambda value, i: F.shiftleft(value.cast("bigint"), 32).bitwiseOR(i)
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            bind(F.sort_array(hash_and_start), find_duplicate_hash_starts),
        ).otherwise(F.array())

    word_hashes = F.transform(drop_last(words, 1), lambda word: F.hash(word))
    bigram_hashes = bind(word_hashes, lambda hashes: double_hash_window(hashes, 1))
    return bind(
        bind(bigram_hashes, lambda hashes: double_hash_window(hashes, 2)),
        find_candidates,
    )
