"""Turn raw documents into packed training sequences in five stages, each reading the previous stage's saved output."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import mixing, packing, pii, quality_classifier, queries, simhash
from reelwise.operators.sizing import repartition_if_small
from reelwise.session import build_session
from reelwise.sources.commits import CommitLog
from reelwise.sources.scratch import ScratchFolder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; without labels, all documents are kept."""
    scored_df = quality_classifier.with_quality_score(
        docs, queries.train_quality_classifier(spark, docs, sf_dir)
    )
    return scored_df.filter(F.col("score") >= queries.MIN_QUALITY_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash group. Duplicate rows collapse to one, as do all blank texts."""
    documents_df = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(
        documents_df, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    redacted_df = pii.redact(docs, queries.train_pii_detector(spark))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix. Copies keep their id; null and blank texts are dropped."""
    return mixing.repeat_copies(mixing.with_copies(docs, queries.TRAINING_MIX)).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each row, then assign the chunks to sequences. Null text yields only the end token."""
    packed_df = packing.place(
        queries.training_pieces(spark, docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return packed chunks for ``packing.assemble_sequences``.

    Each stage is written as Parquet to ``work_dir``. A rerun skips completed stages unless the document or label
    files have changed. Without a ``work_dir``, stage output is kept in the checkpoint directory until the
    application ends. Input columns outside ``DOCUMENT_COLUMNS`` are dropped, and empty input gives empty output.
    """
    work_dir = work_dir or ScratchFolder(spark, "corpus-pipeline").path("stages")
    path = f"{sf_dir}/documents.parquet"
    input_fingerprint = _hash_file_listing(spark, path, f"{sf_dir}/labels.parquet")
    for name, stage in STAGES:
        commit_log = CommitLog(spark, f"{work_dir}/{name}")
        if commit_log.manifest().notes.get("inputs") != input_fingerprint:
            with commit_log.commit(
                commit_log.version() + 1, since=1, inputs=input_fingerprint
            ) as output_path:
                stage(
                    spark, repartition_if_small(spark.read.parquet(path)), sf_dir
                ).write.parquet(output_path)
        path = commit_log.live()[-1].path
    return spark.read.parquet(path)


def _hash_file_listing(spark: SparkSession, *paths: str) -> int:
    """Hash file metadata under ``paths`` to detect added, removed or rewritten files without opening them."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def main() -> None:
    """Run the pipeline from the command line, and write one row of token ids per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--work-dir",
        required=True,
        help="the folder for the stages; using it again resumes the run",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir, args.work_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
