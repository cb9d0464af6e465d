"""Property checks for the corpus queries. Each check takes the result rows and the query's input directory."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from reelwise.llm import queries
from tests.llm import plain


def read_rows(folder, table_name="documents"):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def to_multiset(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def sort_by_doc_id(docs):
    return sorted(
        docs,
        key=lambda doc: (
            doc["doc_id"] is not None,
            doc["doc_id"],
            (doc["text"] or "").encode(),
        ),
    )


def files_hold_every_id_in_order(result, folder):
    docs = sort_by_doc_id(read_rows(folder))
    ids_per_doc = [
        [*plain.token_ids(queries.BYTE_TOKENIZER, doc["text"]), 0] for doc in docs
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), plain.crc32(ids))
        for doc, ids, start in zip(docs, ids_per_doc, starts)
    ]
    assert to_multiset(result, "doc_id", "start", "n_tokens", "ids_crc32") == Counter(
        expected
    )


def base_spans_are_exact_and_stay(result, folder):
    kinds = ("email", "ip", "card", "phone")
    expected = Counter()
    for doc in read_rows(folder):
        spans = plain.base_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected[
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ] += 1
    for row in result:
        row["base"] = ",".join(
            span for span in row["spans"].split(",") if span.partition(":")[0] in kinds
        )
    assert (
        to_multiset(
            result, "doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256", "base"
        )
        == expected
    )


def check_packing(result, docs):
    capacity = queries.SEQUENCE_TOKENS
    expected = Counter()
    for doc in docs:
        ids = [*plain.token_ids(queries.WORD_TOKENIZER, doc["text"]), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected[
                doc["doc_id"], chunk_index, start, len(chunk), plain.crc32(chunk)
            ] += 1
    assert (
        to_multiset(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    loads = Counter()
    for row in sorted(result, key=lambda row: row["offset"]):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == plain.best_fit_loads(
        [row["length"] for row in result], capacity
    )


def pieces_are_packed_as_by_plain_best_fit(result, folder):
    check_packing(result, read_rows(folder))


def held_out_labels_are_predicted(result, folder):
    assert to_multiset(result, "doc_id") == to_multiset(read_rows(folder), "doc_id")
    for row in result:
        assert row["held_out"] == (
            row["doc_id"] is None or zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_rows(folder, "labels")
        if None not in label.values()
    }
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in result
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(correct) >= 0.93 * len(correct) and bool(correct) == bool(result)


def counts_are_exact_and_clean_documents_stay(result, folder):
    expected = Counter()
    for doc in read_rows(folder):
        counts = plain.quality_counts(doc["text"])
        expected[
            doc["doc_id"], *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        ] += 1
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert to_multiset(result, "doc_id", *columns) == expected
    assert all(
        row["kept"] == (not row["base_failed"] and not row["failed_rules"])
        for row in result
    )
    labels = {
        label["doc_id"]: label["quality"] for label in read_rows(folder, "labels")
    }
    for quality in (0, 1):
        kept_flags = [
            row["kept"]
            for row in result
            if labels.get(row["doc_id"]) == quality and not row["base_failed"]
        ]
        assert kept_flags.count(quality) >= 0.95 * len(kept_flags)


def groups_are_those_of_all_pairs(result, folder):
    docs = read_rows(folder)
    fingerprints = [plain.simhash(doc["text"]) for doc in docs]
    labels = plain.components(fingerprints, 4)
    ids_by_label = defaultdict(set)
    for doc, label in zip(docs, labels):
        ids_by_label[label].add(doc["doc_id"])
    component_ids = [
        min(ids_by_label[label] - {None}, default=None) for label in labels
    ]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", component_id)
        for doc, fingerprint, component_id in zip(docs, fingerprints, component_ids)
    ]
    assert to_multiset(result, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


def training_targets(docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(plain.words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    return sizes, plain.mix_targets(sizes, weights, 1.5 * sizes.total(), 2)


def sources_come_within_half_a_document_of_their_targets(result, folder):
    docs = [doc | {"size": len(plain.words(doc["text"]))} for doc in read_rows(folder)]
    assert to_multiset(result, "doc_id", "size") == to_multiset(docs, "doc_id", "size")
    sizes, targets = training_targets(docs)
    source_by_doc = {(doc["doc_id"], doc["size"]): doc["source"] for doc in docs}
    sampled_sizes = Counter()
    for row in result:
        source = source_by_doc[row["doc_id"], row["size"]]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[source] += row["taken"]
    sampling_units = to_multiset(docs, "source", "doc_id", "size")
    for source, target in targets.items():
        max_unit_size = max(
            size * n
            for (unit_source, _, size), n in sampling_units.items()
            if unit_source == source
        )
        assert abs(sampled_sizes[source] - target) <= max_unit_size / 2 + 1e-6


PROPERTY_CHECKS = {
    queries.token_file_round_trip: files_hold_every_id_in_order,
    queries.personal_data_spans: base_spans_are_exact_and_stay,
    queries.packed_pieces: pieces_are_packed_as_by_plain_best_fit,
    queries.quality_scores: held_out_labels_are_predicted,
    queries.quality_verdicts: counts_are_exact_and_clean_documents_stay,
    queries.near_duplicate_groups: groups_are_those_of_all_pairs,
    queries.source_mix: sources_come_within_half_a_document_of_their_targets,
}
