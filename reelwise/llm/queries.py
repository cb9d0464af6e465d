"""Predefined corpus jobs with production settings, run on a directory containing the documents and labels tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import (
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
)
from reelwise.llm.boosting import Forest
from reelwise.llm.pii_candidates import BASE_GENERATORS
from reelwise.llm.pii_examples import made_up_examples
from reelwise.llm.tokenizing import BroadcastTokenizer, tokenizer_path
from reelwise.operators.sizing import repartition_if_small
from reelwise.sources.scratch import ScratchFolder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TRAINING_MIX = mixing.MixSettings(
    mixing.weight_round_robin([5, 2, 1]), volume=1.5, max_copies=2
)


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table. Text processing is CPU-heavy, so even small tables are repartitioned across cores."""
    return repartition_if_small(spark.read.parquet(f"{sf_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> Forest:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    return quality_classifier.fit_classifier(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~is_held_out())
    )


def train_pii_detector(spark: SparkSession) -> pii.Detector:
    """Train the PII detector on synthetic examples, since no table has PII labels."""
    return pii.fit_detector(made_up_examples(spark))


def training_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit in a training sequence, each with a checksum of its token ids."""
    tokenizer = BroadcastTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    chunks = packing.cut_pieces(docs, tokenizer, end_id=1, capacity=SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    folder = ScratchFolder(spark, "token-files").path("corpus")
    tokenizer = BroadcastTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    token_files.write_token_files(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer, end_id=0
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII span count per base kind, a digest of those spans, and all spans as a string."""
    annotated = pii.with_spans(read_table(spark, sf_dir), train_pii_detector(spark))
    base_kinds = [generator.kind for generator in BASE_GENERATORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return annotated.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.place(
        training_pieces(spark, read_table(spark, sf_dir)).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality, and whether it meets the threshold."""
    docs = read_table(spark, sf_dir)
    scored = quality_classifier.with_quality_score(
        docs, train_quality_classifier(spark, docs, sf_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, and whether it passes the base rules and its language and source thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_rules.apply_rules(read_table(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", failed
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, sf_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mixed = mixing.with_copies(read_table(spark, sf_dir), TRAINING_MIX)
    n_sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
    )
