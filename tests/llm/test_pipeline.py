"""Tests that validate each corpus pipeline stage against the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelwise.sources.commits import CommitLog
from tests.background import start_cases
from tests.llm import plain
from tests.llm.laws import to_multiset, check_packing, read_rows, training_targets
from tests.llm.samples import make_prose, write_corpus

COLUMNS = corpus_pipeline.DOCUMENT_COLUMNS


@pytest.fixture(scope="module")
def work_dirs(request, spark, corpora, tmp_path_factory):
    root = tmp_path_factory.mktemp("pipeline")

    def run_pipeline(data):
        corpus_pipeline.run(spark, corpora[data], f"{root}/{data}")
        return f"{root}/{data}"

    yield from start_cases(request, run_pipeline)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, corpora):
    docs = spark.read.parquet(f"{corpora['odd']}/documents.parquet")
    yield from start_cases(
        request,
        lambda stage, check: stage(spark, docs, corpora["odd"]).toArrow().to_pylist(),
    )


def check_filtered(filtered, docs, labels):
    assert to_multiset(filtered, *COLUMNS) <= to_multiset(docs, *COLUMNS)
    retained_ids = {doc["doc_id"] for doc in filtered}
    for quality in (0, 1):
        predictions = [
            label["doc_id"] in retained_ids
            for label in labels
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions)


def check_deduplicated(distinct, docs):
    sorted_docs = sorted(docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"]))
    canonical_indices = set(
        plain.components([plain.simhash(doc["text"]) for doc in sorted_docs], 4)
    )
    assert to_multiset(distinct, *COLUMNS) == to_multiset(
        [sorted_docs[i] for i in canonical_indices], *COLUMNS
    )


def check_redacted(redacted, docs):
    assert to_multiset(redacted, "doc_id", "lang", "source") == to_multiset(
        docs, "doc_id", "lang", "source"
    )
    assert not any(plain.base_spans(doc["text"]) for doc in redacted)
    assert all(
        doc["n_chars"] == len(doc["text"])
        for doc in redacted
        if doc["text"] is not None
    )
    pii_free = [
        doc
        for doc in docs
        if not set(doc["text"] or "") & set("0123456789@=")
        and "AKIA" not in str(doc["text"])
    ]
    assert to_multiset(pii_free, *COLUMNS) <= to_multiset(redacted, *COLUMNS)


def check_mixed(mixed, docs):
    assert to_multiset(mixed, *COLUMNS) <= to_multiset(docs * 2, *COLUMNS)
    sampled_words = training_targets(mixed)[0]
    max_doc_words = Counter()
    for doc in docs:
        max_doc_words |= Counter({doc["source"]: len(plain.words(doc["text"]))})
    for source, target in training_targets(docs)[1].items():
        assert abs(sampled_words[source] - target) <= max_doc_words[source] / 2 + 1e-6


@pytest.mark.parametrize("data", ["typical", "odd", "empty"])
def test_stages_produce_valid_output_and_are_skipped_on_rerun(
    data, work_dirs, spark, corpora, request, monkeypatch
):
    work_dir = work_dirs[request.node.name].result()
    commit_logs = [
        CommitLog(spark, f"{work_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    stage_outputs = [pq.read_table(log.live()[0].path) for log in commit_logs]
    assert [tuple(table.column_names) for table in stage_outputs[:-1]] == [COLUMNS] * 4
    filtered, deduplicated, redacted, mixed, packed = (
        table.to_pylist() for table in stage_outputs
    )
    check_filtered(
        filtered, read_rows(corpora[data]), read_rows(corpora[data], "labels")
    )
    check_deduplicated(deduplicated, filtered)
    check_redacted(redacted, deduplicated)
    check_mixed(mixed, redacted)
    check_packing(packed, mixed)
    assert bool(packed) == (data != "empty")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, corpora[data], work_dir).count() == len(packed)


@pytest.mark.parametrize(
    ("stage", "check"),
    [
        (corpus_pipeline.drop_near_duplicates, check_deduplicated),
        (corpus_pipeline.redact_personal_data, check_redacted),
        (corpus_pipeline.mix_sources, check_mixed),
        (corpus_pipeline.pack_sequences, check_packing),
    ],
)
def test_downstream_stage_handles_uncleaned_rows(
    stage, check, on_odd_rows, corpora, request
):
    check(on_odd_rows[request.node.name].result(), read_rows(corpora["odd"]))


def test_stage_outputs_are_reused_only_for_unchanged_input(
    spark, tmp_path, monkeypatch
):
    input_counts = []

    def passthrough_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", passthrough_stage)],
    )
    for n_documents in (2, 3):
        corpus_dir = write_corpus(
            tmp_path,
            [(seed, make_prose(seed, 20), "en", "web") for seed in range(n_documents)],
        )
        assert [
            corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/work").count()
            for _ in range(2)
        ] == [n_documents] * 2
    assert input_counts == [2, 2, 3, 3]
