"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import json
import math
import shutil
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelwise.plans import loading
from reelwise.plans.scoring import read_predictions
from reelwise.queries import expand_parts, expected_sql
from reelwise.queries.catalogue import QUERIES
from reelwise.sources.models import ModelStore
from reelwise.sources.partitioned import PartitionedLog
from reelwise.sources.snapshot import Snapshot
from reelwise.sources.tables import MOVIES, RATINGS, TAGS, KeyedTable, Namespace
from reelwise.sources.topics import MESSAGE_SCHEMA, FileTopic
from reelwise.streaming import (
    backlog,
    dashboards,
    ingest,
    learning,
    predicting,
    predictions,
)
from reelwise.streaming.runner import StreamRunConfig
from tests.background import start_cases
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.laws import PROPERTY_CHECKS


class Deployment:
    """A file-backed test deployment whose topics receive a snapshot's messages in three interleaved parts."""

    def __init__(self, spark, snapshot_path: str, folder: Path):
        self.folder = folder
        self.data = Snapshot(spark, snapshot_path)
        self.activity = FileTopic(spark, f"{folder}/activity_topic")
        self.published = FileTopic(spark, f"{folder}/prediction_topic")
        self.output = FileTopic(spark, f"{folder}/output")
        self.tables = Namespace(spark, f"{folder}/tables")
        self.store = ModelStore(spark, f"{folder}/model")
        self.archive = predictions.prediction_archive(spark, f"{folder}/archive")
        self.index = ingest.activity_index(spark, f"{folder}/index")
        self.log = ingest.message_log(spark, f"{folder}/log")
        self.run = StreamRunConfig(
            f"{folder}/checkpoint", batch_limit=1, until_caught_up=True
        )

    def deliver(self, *parts: int) -> None:
        for topic in ("activity_topic", "prediction_topic"):
            messages = pq.read_table(f"{self.data.folder}/{topic}.parquet")
            (self.folder / topic).mkdir(exist_ok=True)
            for part in parts:
                pq.write_table(messages[part::3], self.folder / "arriving")
                shutil.move(
                    self.folder / "arriving", self.folder / topic / f"{part}.parquet"
                )

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
        commit_dirs = list(self.folder.glob("checkpoint/**/progress/commits"))
        assert commit_dirs
        for commit_dir in commit_dirs:
            last_commit = max(
                commit_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            (commit_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def read(self, table_name: str):
        return self.tables.open(table_name).read()


class Job(NamedTuple):
    """Callables that start a job on a deployment and read its result."""

    start: Callable
    result: Callable


def store_on_top_of_snapshot(d):
    d.tables.table(RATINGS).create(d.data.ratings)
    d.tables.table(TAGS).create(d.data.tags)
    return ingest.store_activity(d.activity, d.tables, d.run)


def ratings_above_tags(d):
    key_cols = ["user_id", "movie_id"]
    ratings_df = d.read("ratings").selectExpr(
        "'ratings' target", *key_cols, "'' tag_text", "rating", "rated_at event_time"
    )
    return ratings_df.union(
        d.read("tags").selectExpr("'tags'", *key_cols, "tag_text", "null", "tagged_at")
    )


# Jobs keyed by the name of the query that defines their expected result.
JOBS = {
    "predict_stream": Job(
        lambda d: predicting.predict(
            d.activity, d.data.model, d.data.movies, d.output, d.tables, d.run
        ),
        lambda d: read_predictions(d.output),
    ),
    "archive_predictions": Job(
        lambda d: predictions.archive_messages(d.published, d.archive, d.run),
        lambda d: d.archive.read().drop("msg_value", "arrived_at"),
    ),
    "stream_topic_to_tables": Job(store_on_top_of_snapshot, ratings_above_tags),
    "stream_index_activity": Job(
        lambda d: ingest.index_activity(d.activity, d.data.movies, d.index, d.run),
        lambda d: d.index.read(),
    ),
    "stream_deduplicate_activity": Job(
        lambda d: ingest.drop_redeliveries(d.activity, d.log, d.run),
        lambda d: d.log.read(),
    ),
    "stream_store_predictions": Job(
        lambda d: predictions.store_latest(d.published, d.tables, d.run),
        lambda d: d.read("latest_predictions"),
    ),
    "stream_top_movie_per_user": Job(
        lambda d: predictions.track_top_movies(d.published, d.tables, d.run),
        lambda d: d.read("top_predictions"),
    ),
    "stream_prediction_feedback": Job(
        lambda d: predictions.match_feedback(d.activity, d.published, d.tables, d.run),
        lambda d: d.read("prediction_feedback"),
    ),
    "stream_refresh_recommendations": Job(
        lambda d: predicting.refresh_lists(
            d.activity, d.data.model, d.data.ratings, d.tables, d.run
        ),
        lambda d: d.read("live_lists"),
    ),
    "stream_fold_in_users": Job(
        lambda d: learning.track_user_vectors(
            d.activity, d.data.model, d.data.ratings, d.tables, d.run
        ),
        lambda d: d.read("live_vectors"),
    ),
    "stream_genre_rating_windows": Job(
        lambda d: dashboards.track_genre_windows(
            d.activity, d.data.movies, d.tables, d.run
        ),
        lambda d: d.read("genre_windows"),
    ),
    "stream_trending_movies": Job(
        lambda d: dashboards.track_trending(d.activity, d.tables, d.run),
        lambda d: d.read("trending_movies"),
    ),
    "stream_model_error": Job(
        lambda d: dashboards.track_model_error(
            d.activity, d.data.model, d.tables, d.run
        ),
        lambda d: d.read("daily_model_error").drop("squared_error", "absolute_error"),
    ),
    "stream_current_movie_ratings": Job(
        lambda d: dashboards.track_movie_ratings(
            d.activity, d.data.ratings, d.tables, d.run
        ),
        lambda d: d.read("movie_ratings").drop("stars"),
    ),
    "stream_user_sessions": Job(
        lambda d: dashboards.track_sessions(d.activity, d.tables, d.run),
        lambda d: d.read("sessions"),
    ),
}


def check_result(name, deployment):
    result_df = JOBS[name].result(deployment)
    snapshot_path = deployment.data.folder
    if QUERIES[name] in PROPERTY_CHECKS:
        PROPERTY_CHECKS[QUERIES[name]](result_df.toArrow().to_pandas(), snapshot_path)
    else:
        assert_tables_equal(result_df, run_sql(expected_sql(name), snapshot_path))


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def deployment(spark, snapshots, tmp_path):
    return Deployment(spark, snapshots["odd"], tmp_path)


@pytest.fixture(scope="module")
def interrupted(request, spark, snapshots, tmp_path_factory):
    root = tmp_path_factory.mktemp("deployments")

    def run_with_interruptions(name):
        (root / name).mkdir()
        deployment = Deployment(spark, snapshots["odd"], root / name)
        for parts in ([2, 0], [1]):
            deployment.deliver(*parts)
            JOBS[name].start(deployment).wait()
            deployment.forget_last_commit()
        return deployment

    yield from start_cases(request, run_with_interruptions)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_out_of_order_delivery_and_replay(
    name, interrupted, request
):
    check_result(name, interrupted[request.node.name].result())


@pytest.mark.parametrize(
    ("name", "failing_table"),
    [
        ("stream_current_movie_ratings", "movie_ratings"),
        ("stream_user_sessions", "sessions"),
        ("stream_prediction_feedback", "recent_messages"),
    ],
)
def test_job_recovers_from_partially_written_batch(
    name, failing_table, deployment, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_or_fail(table, *args, **kwargs):
        if table.spec.name == failing_table:
            raise OSError("the store is away")
        original_upsert(table, *args, **kwargs)

    deployment.run = replace(deployment.run, batch_limit=None)
    deployment.deliver(1)
    JOBS[name].start(deployment).wait()
    deployment.deliver(0, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the store is away"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_or_fail)
        JOBS[name].start(deployment).wait()
    JOBS[name].start(deployment).wait()
    check_result(name, deployment)


@pytest.mark.parametrize("name", ["stream_model_error", "stream_current_movie_ratings"])
def test_aggregates_reset_with_new_checkpoint(name, deployment):
    deployment.deliver(0, 1, 2)
    for attempt in ("first", "second"):
        deployment.run = StreamRunConfig(
            f"{deployment.folder}/{attempt}", until_caught_up=True
        )
        JOBS[name].start(deployment).wait()
    check_result(name, deployment)


@pytest.mark.parametrize(
    ("name", "quarantine", "expected"),
    [
        (
            "predict_stream",
            "unreadable_activity",
            "{{activity}} WHERE user_id IS NULL OR movie_id IS NULL",
        ),
        (
            "stream_trending_movies",
            "late_ratings",
            "{{live_ratings}} WHERE arrived_at > event_time + INTERVAL 1 DAY",
        ),
        (
            "stream_store_predictions",
            "rejected_predictions",
            "prediction_topic ANTI JOIN {{published}} USING (msg_offset)",
        ),
    ],
)
def test_quarantined_messages_retain_raw_payload(
    name, quarantine, expected, deployment
):
    deployment.run = replace(deployment.run, batch_limit=None)
    deployment.deliver(0, 1, 2)
    JOBS[name].start(deployment).wait()
    expected_rejects = run_sql(
        expand_parts(f"SELECT msg_offset, msg_value FROM {expected}"),
        deployment.data.folder,
    )
    assert_tables_equal(
        deployment.read(quarantine).select("msg_offset", "msg_value"), expected_rejects
    )


def test_expired_window_keeps_output_row_and_ignores_late_events(deployment, table):
    d = deployment
    for offset, day in enumerate([1, 20, 21, 1]):
        event_time = datetime(2024, 7, day, tzinfo=UTC)
        event = {
            "user_id": 1,
            "movie_id": 1,
            "value": 4,
            "timestamp": f"{event_time:%Y-%m-%d %H:%M:%S}",
            "event_type": "rate",
        }
        message_df = table(
            MESSAGE_SCHEMA, [(offset, None, json.dumps(event), event_time)]
        )
        message_df.write.parquet(f"{d.folder}/activity_topic/{offset}")
    dashboards.track_genre_windows(
        d.activity, d.data.movies, d.tables, d.run, forget_after="2 days"
    ).wait()
    assert (
        collect_sorted_rows(d.read("genre_windows"), "genre", "n_ratings")
        == [("Drama", 1)] * 3
    )
    dashboards.track_trending(d.activity, d.tables, d.run, forget_after="2 days").wait()
    assert collect_sorted_rows(d.read("trending_movies"), "n_ratings") == [(1,)] * 12


def test_last_write_wins_between_stream_and_batch_load_on_timestamp_tie(
    deployment, table
):
    d = deployment
    ratings_table = deployment.tables.table(RATINGS)

    def stream_ratings(*rating_values):
        for value in rating_values:
            event = {
                "user_id": 1,
                "movie_id": 2,
                "value": value,
                "timestamp": "1970-01-01 00:00:09",
            }
            message = json.dumps(event | {"event_type": "rate"})
            d.activity.publish(
                table("msg_key string, msg_value string", [(None, message)])
            )
        ingest.store_activity(d.activity, d.tables, d.run).wait()
        return ratings_table.read().first().rating

    assert stream_ratings(4) == 4
    records_df = table(
        "user_id string, movie_id string, rating string, epoch_s string",
        [("1", "2", "3", "9")],
    )
    assert (
        loading.preview_rating_load(records_df, ratings_table.read()).first().action
        == "update"
    )
    loading.load_table(loading.parse_ratings(records_df), d.tables, RATINGS)
    d.forget_last_commit()
    assert stream_ratings() == 3
    assert stream_ratings(2, 1) == 2


def test_backlog_is_batched_by_count_across_files_and_resumes_after_failure(
    deployment, monkeypatch
):
    d, original_upsert = deployment, KeyedTable.upsert
    batch_size = math.ceil(d.data.activity.read().count() / 10)

    def drain():
        backlog.drain(
            d.activity,
            d.data.model,
            d.data.movies,
            d.output,
            d.tables,
            d.run,
            batch_size,
        ).wait()

    def upsert_or_fail(table, *args, **kwargs):
        if table.log.version() == 3:
            raise OSError("the store is away")
        original_upsert(table, *args, **kwargs)

    d.deliver(2, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the store is away"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_or_fail)
        drain()
    drain()
    d.forget_last_commit()
    drain()
    assert_tables_equal(
        d.read("backlog_ledger").drop("wave"),
        run_sql(expected_sql("stream_drain_backlog"), d.data.folder),
    )
    check_result("predict_stream", d)


def test_throttled_backlog_waits_between_batches_and_can_be_stopped(deployment):
    d = deployment
    ledger = deployment.tables.table(backlog.LEDGER)
    d.deliver(0)
    run_config = StreamRunConfig(d.run.checkpoint, trigger_interval="10 minutes")
    job = backlog.drain(
        d.activity, d.data.model, d.data.movies, d.output, d.tables, run_config
    )
    try:
        wait_until(ledger.exists)
        time.sleep(3)
    finally:
        job.stop()
    assert collect_sorted_rows(ledger.read(), "batch_no", "n_messages") == [(1, 20)]


def test_partitioned_publish_resumes_in_order_and_rejects_out_of_order_message(
    spark, deployment
):
    d = deployment
    log = PartitionedLog(spark, f"{deployment.folder}/partitioned")
    for part, condition in enumerate(["msg_offset < 300", "msg_offset >= 300"]):
        d.data.predictions.read().where(condition).repartition(3).write.parquet(
            f"{d.folder}/prediction_topic/{part}"
        )
        predictions.publish_partitioned(d.published, log, d.run).wait()
        d.forget_last_commit()
    d.deliver(0)
    with pytest.raises(StreamingQueryException, match="comes after a later one"):
        predictions.publish_partitioned(d.published, log, d.run).wait()
    PROPERTY_CHECKS[QUERIES["publish_partitioned_predictions"]](
        log.read().toArrow().to_pandas(), d.data.folder
    )
    assert [
        row.send_position for row in log.read_partition(3, after_position=2).take(2)
    ] == [3, 4]


def test_daily_archive_partition_can_be_read_directly(spark, deployment):
    deployment.deliver(0)
    JOBS["archive_predictions"].start(deployment).wait()
    partition_df = spark.read.parquet(
        f"{deployment.archive.path}/index_name=predictions-2024.07.07"
    )
    assert_tables_equal(
        partition_df,
        deployment.archive.read()
        .where("index_name = 'predictions-2024.07.07'")
        .drop("index_name"),
    )


def test_running_job_switches_to_retrained_model_without_message_loss(deployment):
    d = deployment
    d.tables.table(MOVIES).create(d.data.movies)
    d.tables.table(RATINGS).create(d.data.ratings)
    d.store.save(d.data.model)
    output_table = d.tables.table(predicting.SCORED_EVENTS)
    run_config = StreamRunConfig(d.run.checkpoint, "100 milliseconds")
    job = learning.serve_and_retrain(
        d.activity, d.store, d.tables, run_config, retrain_interval="100 milliseconds"
    )
    try:
        d.deliver(0)
        wait_until(lambda: output_table.exists() and d.store.version() == 2)
        d.deliver(1, 2)
        wait_until(
            lambda: output_table.read().count() == d.data.activity.read().count()
        )
    finally:
        job.stop()
    assert collect_sorted_rows(
        output_table.read(), "msg_offset"
    ) == collect_sorted_rows(d.data.activity.read(), "msg_offset")
    # Some active users have ratings but no vector in the first model.
    assert {(1,), (2,)} <= set(
        collect_sorted_rows(output_table.read(), "model_version")
    )
    assert (
        output_table.read().where("model_version = 1 and status = 'cold_user'").count()
        > 0
    )
    assert (
        output_table.read().where("model_version > 1 and status = 'cold_user'").count()
        == 0
    )
