"""Tests for topics, the model store and scratch folders."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelwise.functions.messages import encode_predictions, published_predictions
from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.sources.commits import CommitLog
from reelwise.sources.files import Location, NumberedFolder
from reelwise.sources.models import ModelStore
from reelwise.sources.scratch import LOCAL_SCRATCH_VARIABLE, ScratchFolder, shared_root
from reelwise.sources.topics import FileTopic, KafkaTopic, open_topic
from tests.comparing import collect_sorted_rows

KEY_VALUE_SCHEMA = "msg_key string, msg_value string"


@pytest.fixture
def model(table):
    user_factors_df = table(VECTOR_SCHEMA, [(2**40, [0.1, 2.0])])
    movie_factors_df = table(VECTOR_SCHEMA, [(1, [3.0, -4.0])])
    return FactorModel(
        user_factors_df,
        movie_factors_df,
        2,
        "keep",
        "viewer",
        "film",
        {"iterations": 3},
    )


def test_file_topic_preserves_message_order_across_partitions_and_writes(
    spark, table, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    assert topic.read().isEmpty()
    df_with_empty_partitions = spark.range(0, 50, 1, 7).filter(
        "id not between 8 and 30"
    )
    topic.publish(
        df_with_empty_partitions.selectExpr("'' as msg_key", "string(id) as msg_value")
    )
    topic.publish(table(KEY_VALUE_SCHEMA, []))
    topic.publish(table(KEY_VALUE_SCHEMA, [(None, "last")]))
    expected_values = [*map(str, range(8)), *map(str, range(31, 50)), "last"]
    assert collect_sorted_rows(topic.read(), "msg_offset", "msg_value") == list(
        enumerate(expected_values, start=1)
    )


def test_publish_is_atomic_and_idempotent_per_token(
    spark, table, tmp_path, monkeypatch
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    message_df = table(KEY_VALUE_SCHEMA, [("k", "v")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "rename", lambda *_: 1 / 0)
        topic.publish(message_df, "batch-1")
    assert topic.read().isEmpty()
    for _ in range(2):
        topic.publish(message_df, "batch-1")
    assert collect_sorted_rows(topic.read(), "msg_offset", "msg_value") == [(1, "v")]


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark,
        "kafka://a.example:9092,b.example:9092/activity?kafka.security.protocol=SSL",
    )
    assert topic.read_options(batch_limit=20) == {
        "kafka.security.protocol": "SSL",
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "activity",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "20",
    }
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://a.example:9092")


def test_kafka_message_offsets_are_unique_and_ordered_per_partition(table):
    now = datetime(2024, 7, 1, tzinfo=UTC)
    rows = [
        (None, f"é{offset}.{partition}".encode(), partition, offset, now)
        for offset in (0, 1)
        for partition in (0, 9)
    ]
    records_df = table(
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        rows,
    )
    messages = collect_sorted_rows(
        KafkaTopic.as_messages(records_df), "msg_offset", "msg_value"
    )
    assert messages == [(0, "é0.0"), (9, "é0.9"), (65536, "é1.0"), (65545, "é1.9")]


def test_rescored_pair_stays_in_same_kafka_partition_so_latest_score_wins(spark):
    scores_df = spark.range(400).selectExpr(
        "id as sent",
        "id % 100 as user_id",
        "7L as movie_id",
        "float(400 - id) as prediction",
        "'T' as title",
    )
    messages_df = encode_predictions(
        scores_df.withColumn("genres", F.array(F.lit("A")))
    )
    records_df = open_topic(
        spark, "kafka://a.example:9092/predictions?partitions=2"
    ).as_records(messages_df)
    assert records_df.columns == ["partition", "key", "value"]
    assert collect_sorted_rows(records_df, "key", "value") == collect_sorted_rows(
        messages_df, "msg_key", "msg_value"
    )
    assert collect_sorted_rows(records_df.select("partition").distinct()) == [
        (0,),
        (1,),
    ]

    # Simulate a broker: offsets are independent per partition, and one partition is far ahead of the other.
    partition_window = Window.partitionBy("partition").orderBy("sent")
    offset = F.row_number().over(partition_window) + 1000 * F.col("partition")
    broker_df = records_df.join(
        messages_df, records_df.value == messages_df.msg_value
    ).withColumn("offset", offset.cast("bigint"))
    consumed_df = published_predictions(
        KafkaTopic.as_messages(broker_df.withColumn("timestamp", F.current_timestamp()))
    )
    latest_df = consumed_df.groupBy("user_id").agg(F.max_by("prediction", "msg_offset"))
    assert collect_sorted_rows(latest_df) == [
        (user_id, 100.0 - user_id) for user_id in range(100)
    ]
    with pytest.raises(ValueError, match="partitions=N"):
        open_topic(spark, "kafka://a.example:9092/predictions").as_records(messages_df)


def test_file_topic_reads_messages_per_file_from_uri(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/topic?messages_per_file=20")
    topic.publish(
        spark.range(0, 50, 1, 1).selectExpr("'' as msg_key", "string(id) as msg_value")
    )
    assert collect_sorted_rows(
        topic.read().groupBy("_metadata.file_name").count(), "count"
    ) == [(10,), (20,), (20,)]


def test_file_listing_on_write_does_not_grow_with_history(
    spark, table, tmp_path, monkeypatch
):
    commit_log = CommitLog(spark, str(tmp_path / "log"))
    writer_id = uuid4()
    topic = FileTopic(spark, f"{tmp_path}/topic")
    segments = NumberedFolder(Location(spark, f"{tmp_path}/topic"))
    versions = [*range(1, 300, 7), 9_999, 10_000, 1_000_001]
    for version in versions:
        Path(
            segments.place(f"{version:010d}-upto-{version}-{writer_id}.{version}").path
        ).mkdir(parents=True)
        with commit_log.commit(version, since=1, token=f"batch {version}"):
            pass
    assert [commit.version for commit in commit_log.history()] == versions

    listed_names, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: listed_names.extend(original_names(folder))
        or original_names(folder),
    )
    with commit_log.commit(1_000_002, since=1_000_002):
        topic.publish(table(KEY_VALUE_SCHEMA, [("k", "v")]), f"{writer_id}.1000002")
    assert [commit.version for commit in commit_log.live()] == [1_000_001, 1_000_002]
    assert not [
        name
        for name in listed_names
        if name[:10].isdigit() and 100 <= int(name[:10]) < 1_000_000
    ]
    assert collect_sorted_rows(topic.read(), "msg_offset") == [(1_000_002,)]


def test_model_round_trip_preserves_vectors_and_settings(spark, model, tmp_path):
    ModelStore(spark, str(tmp_path / "model")).save(model)
    loaded = ModelStore(spark, str(tmp_path / "model")).load()
    assert repr(loaded) == repr(model)
    assert (collect_sorted_rows(loaded.users), collect_sorted_rows(loaded.movies)) == (
        collect_sorted_rows(model.users),
        collect_sorted_rows(model.movies),
    )


def test_save_to_existing_folder_requires_overwrite_and_preserves_contents(
    spark, model, tmp_path
):
    (tmp_path / "notes.txt").write_text("not a model")
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        store.save(model)
    assert [store.save(model.noting(attempt=n), overwrite=True) for n in (1, 2)] == [
        1,
        2,
    ]
    assert (
        store.load().training["attempt"],
        store.load(version=1).training["attempt"],
    ) == (2, 1)
    assert (tmp_path / "notes.txt").exists()


def test_partially_written_model_cannot_be_loaded(spark, model, tmp_path):
    store = ModelStore(spark, str(tmp_path / "model"))
    failing_df = spark.range(2).withColumn(
        "features", F.expr("if(id = 1, raise_error('stopped'), array(1F, 2F))")
    )
    with pytest.raises(Exception, match="stopped"):
        store.save(FactorModel(model.users, failing_df, 2))
    with pytest.raises(FileNotFoundError):
        store.load()


def test_scratch_folder_uses_shared_root_and_deletes_only_its_own_files(spark):
    root = Path(urlparse(shared_root(spark)).path)
    with ScratchFolder(spark, "test") as outer:
        materialised_df = outer.keep(spark.range(3))
        with ScratchFolder(spark, "test") as inner:
            [file, *_] = [
                Path(urlparse(uri).path)
                for uri in inner.keep(materialised_df).inputFiles()
            ]
            assert file.exists() and file.is_relative_to(root)
        assert not file.exists()
        assert collect_sorted_rows(materialised_df) == [(0,), (1,), (2,)]
    assert root.exists()


def test_shared_root_never_uses_local_path_on_cluster(monkeypatch):
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, "/local")

    def resolve_root(master, **conf_overrides):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "hdfs:/w", **conf_overrides}
        return shared_root(SimpleNamespace(sparkContext=context, conf=conf))

    assert {
        resolve_root(master, **{"spark.checkpoint.dir": "hdfs:/s"})
        for master in ("yarn", "local[2]")
    } == {"hdfs:/s"}
    assert {resolve_root(master) for master in ("yarn", "local-cluster[2,1,1024]")} == {
        "hdfs:/w/reelwise-scratch"
    }
    assert resolve_root("local[2]") == "/local"
