"""End-to-end CLI tests for the corpus operators. All texts, addresses and hosts are synthetic."""

import shlex

import pyarrow.parquet as pq
import pytest

from reelwise.cli import main
from reelwise.llm.commands import PROGRAM
from reelwise.llm.queries import BYTE_TOKENIZER
from reelwise.llm.tokenizing import tokenizer_path
from tests.llm import plain
from tests.llm.samples import make_junk_text, make_prose, write_corpus

JUNK = range(9)
CLEAN = range(9, 69)
COPY = 69
PRIVATE = 70
TEXTS = [
    *(make_junk_text(seed, 90) for seed in JUNK),
    *(make_prose(seed, 90) for seed in CLEAN),
    make_prose(9, 90),
]
TEXTS.append(f"{make_prose(70, 90)} call me on 2025550143")
DOCS_ARG = "--docs-dir @/documents.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a command runner that expands ``@`` to the corpus directory and returns any ``--output`` rows."""
    write_corpus(
        tmp_path, [(i, text, "en", "ab"[i % 2]) for i, text in enumerate(TEXTS)]
    )

    def run_command(command, status=0):
        argv = [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
        assert main(argv, PROGRAM) == status
        return pq.read_table(argv[-1]).to_pylist() if argv[-2] == "--output" else None

    return run_command


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_saved_classifier_and_thresholds_filter_low_quality_documents(run):
    run(f"quality fit {DOCS_ARG} --labels-dir @/labels.parquet --model-dir @/quality")
    run(f"rules limits {DOCS_ARG} --output @/limits")
    assert ids(
        run(f"quality filter {DOCS_ARG} --model-dir @/quality --output @/scored")
    ) == [*CLEAN, COPY, PRIVATE]
    assert ids(
        run(f"rules filter {DOCS_ARG} --limits-dir @/limits --output @/ruled")
    ) == [*CLEAN, COPY, PRIVATE]
    run(f"quality filter {DOCS_ARG} --model-dir @/quality --model-version 2", status=1)
    run(f"pii redact {DOCS_ARG} --model-dir @/quality", status=1)


def test_saved_detector_redacts_pii(run):
    run("pii fit --model-dir @/detector")
    texts = {
        row["doc_id"]: row["text"]
        for row in run(
            f"pii redact {DOCS_ARG} --model-dir @/detector --output @/redacted"
        )
    }
    assert texts == dict(enumerate(TEXTS)) | {
        PRIVATE: TEXTS[PRIVATE].replace("2025550143", "[TELEPHONE]")
    }


def test_detects_duplicates_and_mixes_deduplicated_output(run):
    groups = run(f"duplicates group {DOCS_ARG} --output @/groups")
    assert {
        row["doc_id"]: row["component_id"]
        for row in groups
        if row["doc_id"] != row["component_id"]
    } == {COPY: 9}
    assert (
        len(
            {
                tuple(row["signature"])
                for row in run(f"duplicates sign {DOCS_ARG} --output @/signed")
            }
        )
        == len(TEXTS) - 1
    )
    run(f"duplicates drop {DOCS_ARG} --output @/distinct")
    mixed = run("mix --docs-dir @/distinct --weight b=1 --volume 2 --output @/mixed")
    assert ids(mixed) == sorted([*range(1, COPY, 2)] * 2)


def test_token_totals_match_across_count_write_and_pack(run):
    common_args = f"{DOCS_ARG} --tokenizer-file {tokenizer_path(BYTE_TOKENIZER)}"
    n_tokens = sum(len(plain.token_ids(BYTE_TOKENIZER, text)) for text in TEXTS)
    run(f"tokens count {common_args} --ledger-dir @/ledger --batch-id 1")
    recount_command = f"tokens count {common_args} --ledger-dir @/ledger --batch-id 2 --replaced-dir @/documents.parquet"
    assert (
        sum(row["n_tokens"] for row in run(f"{recount_command} --output @/totals"))
        == n_tokens
    )
    run(f"tokens write {common_args} --end-id 0 --tokens-dir @/tokens")
    stored = run("tokens read --tokens-dir @/tokens --output @/read")
    packed = run(
        f"tokens pack {common_args} --end-id 0 --capacity 512 --output @/packed"
    )
    assert (
        sum(row["n_tokens"] for row in stored)
        == sum(sum(row["lengths"]) for row in packed)
        == n_tokens + len(TEXTS)
    )


def test_url_filter_accepts_block_and_allow_rules_as_urls(run, table, tmp_path):
    expected = {
        "http://bad.test/": "block",
        "http://bad.test/en/1": "allow",
        "http://other.test/": "allow",
    }
    table("url string, html string", [(url, None) for url in expected]).write.parquet(
        f"{tmp_path}/pages"
    )
    result = run(
        "urls --pages-dir @/pages --block BAD.test --allow bad.test/en/ --output @/judged"
    )
    assert {row["url"]: row["verdict"] for row in result} == expected
