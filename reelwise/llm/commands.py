"""CLI commands that run the corpus operators on Parquet directories. Function parameters map to flags.

Commands that return documents preserve their columns, so the output of one can be the ``--docs-dir`` of the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.cli.commands import Group
from reelwise.llm import (
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    saved_models,
    simhash,
    token_files,
    token_ledger,
    url_filter,
    weighted_sampling,
)
from reelwise.llm.boosting import Forest
from reelwise.llm.pii_examples import made_up_examples
from reelwise.llm.queries import (
    MAX_HAMMING_DISTANCE,
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
)
from reelwise.llm.tokenizing import BroadcastTokenizer
from reelwise.operators.sizing import repartition_if_small


def _read(spark: SparkSession, path: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(path))


def fit_quality(
    spark: SparkSession,
    docs_dir: str,
    labels_dir: str,
    model_dir: str,
    max_rows: int = 20_000,
) -> int:
    """Fit the quality classifier on labelled documents, save it and print its version.

    Labels have a ``doc_id`` and a ``quality`` of 0 or 1. At most ``--max-rows`` of them are used for training.
    """
    forest = quality_classifier.fit_classifier(
        _read(spark, docs_dir), spark.read.parquet(labels_dir), max_rows
    )
    return saved_models.save(spark, model_dir, forest)


def filter_by_quality(
    spark: SparkSession,
    docs_dir: str,
    model_dir: str,
    model_version: int | None = None,
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Add a ``score`` from a saved classifier and keep the documents that score at least ``--min-score``."""
    forest = saved_models.load(spark, model_dir, Forest, model_version)
    return quality_classifier.with_quality_score(_read(spark, docs_dir), forest).filter(
        F.col("score") >= min_score
    )


def set_limits(spark: SparkSession, docs_dir: str, reach: float = 3.0) -> DataFrame:
    """Compute quality thresholds per language and source, at ``--reach`` times the spread beyond the quartiles."""
    sketches = quality_rules.sketch_measures(
        quality_rules.with_quality_metrics(_read(spark, docs_dir))
    )
    return quality_rules.limits(sketches, reach=reach)


def filter_by_limits(spark: SparkSession, docs_dir: str, limits_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed baseline rules and the saved thresholds for their language and source."""
    return quality_rules.filter_by_quality_rules(
        _read(spark, docs_dir), spark.read.parquet(limits_dir)
    )


def judge_urls(
    spark: SparkSession,
    pages_dir: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    seeds_dir: str | None = None,
) -> DataFrame:
    """Add a ``verdict`` to pages (``url`` and ``html``) using URL rules, falling back to the host link graph.

    A rule is HOST or HOST/PATH. ``--seeds-dir`` holds any number of additional seeds, as ``host`` and ``is_trusted``.
    """
    rules = [
        url_filter.UrlRule(verdict, host.lower(), f"/{path}")
        for verdict, patterns in (("allow", allow), ("block", block))
        for host, _, path in (pattern.partition("/") for pattern in patterns)
    ]
    extra_seeds = spark.read.parquet(seeds_dir) if seeds_dir else None
    return url_filter.judge_pages(
        spark.read.parquet(pages_dir), url_filter.UrlPolicy(rules), listed=extra_seeds
    )


def fit_detector(
    spark: SparkSession,
    model_dir: str,
    examples_dir: str | None = None,
    precision: float = 0.97,
) -> int:
    """Fit the PII detector, save it and print its version.

    Examples have a ``text`` and labelled ``spans`` (kind, start and end). Synthetic examples are used by default.
    """
    examples = _read(spark, examples_dir) if examples_dir else made_up_examples(spark)
    return saved_models.save(spark, model_dir, pii.fit_detector(examples, precision))


def redact(
    spark: SparkSession, docs_dir: str, model_dir: str, model_version: int | None = None
) -> DataFrame:
    """Replace the PII found by a saved detector with placeholders, and record the original positions in ``spans``."""
    return pii.redact(
        _read(spark, docs_dir),
        saved_models.load(spark, model_dir, pii.Detector, model_version),
    )


def group_duplicates(
    spark: SparkSession,
    docs_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Compute each document's SimHash and the smallest id in its transitive group of near duplicates."""
    return simhash.near_duplicate_groups(
        _read(spark, docs_dir), shingle_words, max_distance
    )


def drop_duplicates(
    spark: SparkSession,
    docs_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(
        _read(spark, docs_dir), shingle_words, max_distance
    )


def sign(
    spark: SparkSession, docs_dir: str, n_samples: int = 64, term_words: int = 3
) -> DataFrame:
    """Compute a signature per document. The fraction of matching positions estimates weighted Jaccard similarity."""
    return weighted_sampling.signatures(
        _read(spark, docs_dir), n_samples=n_samples, term_words=term_words
    )


def mix(
    spark: SparkSession,
    docs_dir: str,
    weight: Mapping[str, str],
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to ``--volume`` times the total word count, split across sources by weight.

    Pass ``--weight SOURCE=NUMBER`` for each source to include.
    """
    weight_fn = mixing.weight_by_name(
        {source: float(value) for source, value in weight.items()}
    )
    settings = mixing.MixSettings(weight_fn, volume, max_copies, seed=seed)
    return mixing.repeat_copies(mixing.with_copies(_read(spark, docs_dir), settings))


def count_tokens(
    spark: SparkSession,
    docs_dir: str,
    tokenizer_file: str,
    ledger_dir: str,
    batch_id: str,
    replaced_dir: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Add the documents' token counts to a ledger, idempotently per ``--batch-id``, and show the totals.

    ``--replaced-dir`` holds previously counted documents that this batch replaces.
    """
    docs = _read(spark, docs_dir)
    tokenizer = BroadcastTokenizer(spark, tokenizer_file, special_as_text)
    if replaced_dir:
        deltas = token_ledger.diff_snapshots(
            _read(spark, replaced_dir), docs, tokenizer
        )
    else:
        deltas = token_ledger.inserts(token_ledger.count_tokens(docs, tokenizer))
    ledger = token_ledger.TokenLedger(spark, ledger_dir)
    ledger.apply(batch_id, deltas)
    return ledger.totals()


def pack(
    spark: SparkSession,
    docs_dir: str,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    special_as_text: bool = False,
) -> DataFrame:
    """Pack documents into sequences of up to ``--capacity`` tokens using best-fit decreasing."""
    tokenizer = BroadcastTokenizer(spark, tokenizer_file, special_as_text)
    chunks = packing.cut_pieces(_read(spark, docs_dir), tokenizer, end_id, capacity)
    return packing.assemble_sequences(packing.place(chunks, capacity))


def write_tokens(
    spark: SparkSession,
    docs_dir: str,
    tokenizer_file: str,
    end_id: int,
    tokens_dir: str,
    special_as_text: bool = False,
) -> DataFrame:
    """Write documents as compressed token files to the new directory ``--tokens-dir``, and list the shards."""
    tokenizer = BroadcastTokenizer(spark, tokenizer_file, special_as_text)
    token_files.write_token_files(
        spark.read.parquet(docs_dir), tokens_dir, tokenizer, end_id
    )
    return token_files.read_manifest(spark, tokens_dir)


def read_tokens(spark: SparkSession, tokens_dir: str) -> DataFrame:
    """Read token files back, one row per document."""
    return token_files.read_token_files(spark, tokens_dir)


PROGRAM = Group(
    "Preparing text for training language models, on Spark.",
    {
        "quality": Group(
            "Filter by a learned score.",
            {"fit": fit_quality, "filter": filter_by_quality},
        ),
        "rules": Group(
            "Filter by limits that suit each source.",
            {"limits": set_limits, "filter": filter_by_limits},
        ),
        "urls": judge_urls,
        "pii": Group(
            "Find and redact personal data.", {"fit": fit_detector, "redact": redact}
        ),
        "duplicates": Group(
            "Find near copies.",
            {"group": group_duplicates, "drop": drop_duplicates, "sign": sign},
        ),
        "mix": mix,
        "tokens": Group(
            "Count, pack and store token ids.",
            {
                "count": count_tokens,
                "pack": pack,
                "write": write_tokens,
                "read": read_tokens,
            },
        ),
    },
)
