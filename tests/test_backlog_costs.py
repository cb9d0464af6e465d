"""Tests that a backlog is scored once regardless of how many batches it is split into. All messages are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from reelwise.model import factors
from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.sources.tables import MOVIES, KeyedTable
from reelwise.sources.topics import MESSAGE_SCHEMA, FileTopic
from reelwise.streaming import backlog
from reelwise.streaming.runner import StreamRunConfig
from tests.comparing import collect_sorted_rows
from tests.test_refresh_costs import capture_plans


def make_message(user_id, movie_id):
    return json.dumps({"user_id": user_id, "movie_id": movie_id})


def read_user_ids(topic):
    return [
        json.loads(row.msg_value)["user_id"]
        for row in topic.read().orderBy("msg_offset").collect()
    ]


@pytest.fixture
def output(spark, tmp_path):
    return FileTopic(spark, f"{tmp_path}/output")


@pytest.fixture
def drain(spark, table, tables, output, tmp_path):
    """Return a function that appends messages to a topic, drains the backlog and returns the ledger rows.

    The lookup tables contain duplicate join keys: user 9 has two vectors and movie 2 has two titles.
    """
    user_factors = table(
        VECTOR_SCHEMA, [(user_id, [float(user_id)]) for user_id in (*range(10), 9)]
    )
    model = FactorModel(
        user_factors,
        table(VECTOR_SCHEMA, [(movie_id, [1.0]) for movie_id in (1, 2, 3)]),
        rank=1,
    )
    movies = table(MOVIES.schema, [(1, None, None), (2, "B", []), (2, "C", [])])
    input_topic = FileTopic(spark, f"{tmp_path}/log")
    run_config = StreamRunConfig(f"{tmp_path}/run", until_caught_up=True)

    def append_and_drain(messages, max_messages):
        df = table(
            MESSAGE_SCHEMA,
            [(offset, None, payload, None) for offset, payload in messages],
        )
        df.coalesce(1).write.parquet(f"{tmp_path}/log", mode="append")
        backlog.drain(
            input_topic, model, movies, output, tables, run_config, max_messages
        ).wait()
        return collect_sorted_rows(tables.table(backlog.LEDGER).read().drop("wave"))

    return append_and_drain


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["small tables", "large tables"]
)
def test_backlog_is_scored_once_with_no_per_batch_join_or_shuffle(
    drain, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(factors, "SMALL_VECTOR_BYTES", 0)
        monkeypatch.setattr(backlog, "_MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(backlog, "LEAST_MESSAGES_PER_FOLDER", 1)
    scoring_plans = capture_plans(monkeypatch, backlog, "titled_predictions")
    batch_plans = capture_plans(monkeypatch, backlog, "encode_predictions")
    ledger = drain(
        [(10 * user_id, make_message(user_id, 1)) for user_id in range(5)], 2
    )
    assert ledger == [
        (1, 0, 10, 2, 3, 2, 0.5),
        (2, 20, 30, 2, 1, 2, 2.5),
        (3, 40, 40, 1, 0, 1, 4.0),
    ]
    assert len(scoring_plans) == 1
    assert len(batch_plans) == 3 and not any(
        "Join" in plan or "Exchange" in plan for plan in batch_plans
    )


def test_unscorable_messages_count_toward_batch_size_and_duplicates_are_published(
    drain, output
):
    assert drain([], 2) == []
    unscorable = [
        (None, None),
        (1, "unreadable"),
        (2, make_message(None, 1)),
        (3, make_message(77, 1)),
    ]
    assert drain(unscorable, 2) == [(1, 1, 1, 2, 2, 0, None), (2, 2, 3, 2, 0, 0, None)]
    duplicates = [
        (4, make_message(1, 3)),
        (5, make_message(1, 1)),
        (5, make_message(1, 1)),
        (8, make_message(9, 2)),
    ]
    assert drain(duplicates, 2)[2:] == [
        (3, 4, 5, 2, 2, 1, 1.0),
        (4, 5, 8, 2, 0, 5, 7.4),
    ]
    assert sorted(read_user_ids(output)) == [1, 1, 9, 9, 9, 9]


def test_interrupted_drain_resumes_in_order_with_different_batch_size(
    drain, output, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        raise OSError("the store is away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the store is away"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        drain(
            [(user_id, make_message(user_id, 1)) for user_id in reversed(range(9))], 2
        )
    assert drain([], 5) == [
        (1, 0, 1, 2, 7, 2, 0.5),
        (2, 2, 6, 5, 2, 5, 4.0),
        (3, 7, 8, 2, 0, 2, 7.5),
    ]
    assert read_user_ids(output) == list(range(9))
