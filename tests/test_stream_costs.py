"""Each trigger of a stateful stream reads only the state its micro-batch affects, not the full history."""

import gc

import pandas as pd
import pytest

from reelwise.model.factors import FactorModel
from reelwise.sources.tables import Namespace
from reelwise.sources.topics import FileTopic
from reelwise.streaming import dashboards, learning, memory, predicting, predictions
from reelwise.streaming.runner import StreamRunConfig
from tests.background import start_cases

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_USERS = 2100
MESSAGE_EXPR = (
    "to_json(named_struct('user_id', id, 'movie_id', 1, 'value', 4, 'prediction', 4, "
    "'timestamp', '2024-07-01 00:00:00', 'event_type', 'rate'))"
)

# Job name -> (start function, whether state is seeded from the ratings table rather than the topic).
JOBS = {
    "movie ratings": (
        lambda topic, _, ratings_df, *args: dashboards.track_movie_ratings(
            topic, ratings_df, *args
        ),
        True,
    ),
    "lists": (predicting.refresh_lists, True),
    "user vectors": (learning.track_user_vectors, True),
    "sessions": (
        lambda topic, _model, _ratings_df, *args: dashboards.track_sessions(
            topic, *args
        ),
        False,
    ),
    "top movies": (
        lambda topic, _model, _ratings_df, *args: predictions.track_top_movies(
            topic, *args
        ),
        False,
    ),
}


@pytest.fixture(scope="module")
def triggers(request, spark, tmp_path_factory):
    """Collect query progress for an initial trigger with 10 * BATCH_USERS users and a second with BATCH_USERS."""
    root = tmp_path_factory.mktemp("costs")

    def run_twice(name):
        (start_job, is_seeded), folder = JOBS[name], root / name.replace(" ", "-")
        users_df = spark.range(10 * BATCH_USERS)
        topic = FileTopic(spark, f"{folder}/log")
        vectors_df = users_df.selectExpr("id", "array(1F) as features")
        ratings_df = users_df.selectExpr(
            "id as user_id", "1L movie_id", "3F rating", "timestamp_seconds(0) rated_at"
        )
        model = FactorModel(vectors_df, vectors_df.where("id < 3"), 1)
        run_config = StreamRunConfig(f"{folder}/run", until_caught_up=True)
        progress_reports = []
        for active_users_df in (
            users_df.limit(1) if is_seeded else users_df,
            spark.range(BATCH_USERS),
        ):
            topic.publish(
                active_users_df.selectExpr(
                    "'' as msg_key", f"{MESSAGE_EXPR} as msg_value"
                )
            )
            job = start_job(
                topic,
                model,
                ratings_df,
                Namespace(spark, f"{folder}/tables"),
                run_config,
            )
            job.wait()
            progress_reports.append(job.queries[0].lastProgress)
            ratings_df = ratings_df.where(
                "raise_error('the table is read again') is null"
            )
        return progress_reports, folder

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(memory, "_ROWS_PER_CELL", 2)
        yield from start_cases(request, run_twice)


@pytest.mark.parametrize("name", JOBS)
def test_state_reads_are_proportional_to_users_in_batch(name, triggers, request):
    (first_progress, second_progress), folder = triggers[request.node.name].result()
    [initial_state], [incremental_state] = (
        first_progress.stateOperators,
        second_progress.stateOperators,
    )
    assert (
        second_progress.numInputRows == BATCH_USERS
        and incremental_state.numRowsUpdated <= BATCH_USERS
    )
    assert (
        0
        < incremental_state.customMetrics["rocksdbGetCount"]
        < 0.25 * initial_state.customMetrics["rocksdbGetCount"]
    )
    assert not (folder / "run" / "tables").exists()


@pytest.mark.parametrize("session_batch_rows", [None, "50000"])
def test_task_buffers_bounded_number_of_state_buckets(
    session_batch_rows, spark, tables, configure, monkeypatch, tmp_path
):
    n_users = 2000
    counts_path = tmp_path / "counts"
    calls = []
    original_merge = learning.keep_current_ratings

    def merge_and_count_frames(ratings_pdf):
        calls.append(len(ratings_pdf))
        if len(calls) % 100 == 0:
            gc.collect()
            with counts_path.open("a") as file:
                print(
                    sum(type(obj) is pd.DataFrame for obj in gc.get_objects()),
                    file=file,
                )
        return original_merge(ratings_pdf)

    monkeypatch.setattr(learning, "keep_current_ratings", merge_and_count_frames)
    monkeypatch.setattr(memory, "_ROWS_PER_CELL", 1)
    configure("spark.sql.shuffle.partitions", "1")
    if session_batch_rows:
        configure(ARROW_BATCH_ROWS, session_batch_rows)
    users_df = spark.range(n_users)
    topic = FileTopic(spark, f"{tmp_path}/log")
    topic.publish(users_df.selectExpr("'' as msg_key", f"{MESSAGE_EXPR} as msg_value"))
    vectors_df = spark.range(3).selectExpr("id", "array(1F) as features")
    ratings_df = users_df.selectExpr(
        "id as user_id", "2L movie_id", "3F rating", "timestamp_seconds(0) rated_at"
    )
    run_config = StreamRunConfig(f"{tmp_path}/run", until_caught_up=True)
    learning.track_user_vectors(
        topic, FactorModel(vectors_df, vectors_df, 1), ratings_df, tables, run_config
    ).wait()

    # Each buffered state bucket holds two pandas DataFrames: its output and its state.
    assert max(map(int, counts_path.read_text().split())) < 600
    user_vectors = (
        tables.table(learning.LIVE_VECTORS).read().orderBy("user_id").collect()
    )
    assert [tuple(row) for row in user_vectors] == [
        (user_id, 2, [pytest.approx(7 / 2.2)]) for user_id in range(n_users)
    ]
    assert spark.conf.get(ARROW_BATCH_ROWS, None) == session_batch_rows


def test_stale_streamed_rating_emits_vector_when_bucket_spans_arrow_batches(
    spark, tables, configure, tmp_path
):
    configure(ARROW_BATCH_ROWS, "1")
    users_df = spark.range(5)
    topic = FileTopic(spark, f"{tmp_path}/log")
    topic.publish(
        users_df.where("id < 3").selectExpr(
            "'' as msg_key", f"{MESSAGE_EXPR} as msg_value"
        )
    )
    vectors_df = users_df.selectExpr("id", "array(1F) as features")
    ratings_df = users_df.selectExpr(
        "id as user_id", "1L movie_id", "3F rating", "timestamp'2025-01-01' rated_at"
    )
    run_config = StreamRunConfig(f"{tmp_path}/run", until_caught_up=True)
    learning.track_user_vectors(
        topic, FactorModel(vectors_df, vectors_df, 1), ratings_df, tables, run_config
    ).wait()

    user_vectors = (
        tables.table(learning.LIVE_VECTORS).read().orderBy("user_id").collect()
    )
    assert [tuple(row) for row in user_vectors] == [
        (user_id, 1, [pytest.approx(3 / 1.1)]) for user_id in range(3)
    ]
