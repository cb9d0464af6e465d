"""Tests for keyed tables: upsert conflict resolution and write atomicity."""

import random
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelwise.sources import tables as keyed_tables
from reelwise.sources.tables import RATINGS, TableSpec
from tests.comparing import collect_sorted_rows

NOTES = TableSpec("notes", "id bigint, note string", ("id",))


def at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000], ids=["shuffled", "broadcast"])
def test_upsert_prefers_latest_then_incoming_then_highest_rating(
    table, tables, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(keyed_tables, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    ratings = tables.table(RATINGS)
    ratings.create(
        table(RATINGS.schema, [(1, movie_id, 4.0, at(10)) for movie_id in range(1, 6)])
    )
    incoming_rows = [
        (1, 1, 5.0, at(9)),
        (1, 2, 1.0, at(10)),
        (1, 2, 2.0, at(10)),
        (1, 3, None, at(11)),
        (1, 4, 5.0, None),
    ]
    ratings.upsert(table(RATINGS.schema, [*incoming_rows, (2, 1, None, None)]))
    assert collect_sorted_rows(ratings.read()) == [
        (1, 1, 4.0, 10),
        (1, 2, 2.0, 10),
        (1, 3, None, 11),
        (1, 4, 4.0, 10),
        (1, 5, 4.0, 10),
        (2, 1, None, None),
    ]


def test_random_upserts_and_deletes_match_dict_semantics(table, tables, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MERGE_EVERY", 3)
    notes, expected, rng = tables.table(NOTES), {}, random.Random(3)
    for step in range(14):
        updates, deleted_keys = {
            key: f"note {step}" for key in rng.sample(range(12), 3)
        }, rng.sample(range(12), 3)
        deleted_keys_df = table("id bigint", zip(deleted_keys))
        notes.upsert(
            table(NOTES.schema, updates.items()),
            remove=deleted_keys_df,
            is_unique=step % 2 == 0,
        )
        expected = {
            key: note for key, note in expected.items() if key not in deleted_keys
        } | updates
    assert len(notes.log.live()) <= 5
    assert collect_sorted_rows(notes.read()) == sorted(expected.items())
    lookup_keys_df = table("id bigint", zip([0, 0, 1, 2, 3, 99]))
    assert collect_sorted_rows(notes.lookup(lookup_keys_df)) == sorted(
        row for row in expected.items() if row[0] < 4
    )
    notes.compact()
    assert len(notes.log.live()) == 1
    assert collect_sorted_rows(notes.read()) == sorted(expected.items())


def test_failed_write_leaves_table_unchanged(spark, table, tables):
    notes = tables.table(NOTES)
    notes.create(table(NOTES.schema, [(1, "old")]))
    failing_df = spark.range(0, 100, 1, 4).withColumn(
        "note", F.expr("if(id = 99, raise_error('stopped'), 'new')")
    )
    with pytest.raises(Exception, match="stopped"):
        notes.replace(failing_df)
    with pytest.raises(KeyboardInterrupt), notes.log.commit(2, since=1) as path:
        table(NOTES.schema, [(1, "written but never published")]).write.parquet(path)
        raise KeyboardInterrupt
    assert collect_sorted_rows(notes.read()) == [(1, "old")]
    notes.upsert(table(NOTES.schema, [(2, "new")]))
    assert collect_sorted_rows(notes.read()) == [(1, "old"), (2, "new")]


def test_reader_is_isolated_from_later_writes(table, tables):
    notes = tables.table(NOTES)
    notes.create(table(NOTES.schema, [(1, "old")]))
    snapshot_df = notes.read()
    notes.replace(snapshot_df.withColumn("note", F.lit("new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(notes.read())) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_conflicting_concurrent_commit_is_rejected(table, tables):
    notes = tables.table(NOTES)
    with pytest.raises(RuntimeError, match="another job"), notes.log.commit(1, since=1):
        tables.table(NOTES).upsert(table(NOTES.schema, [(1, "quicker")]))
    assert collect_sorted_rows(notes.read()) == [(1, "quicker")]


def test_deleting_obsolete_paths_preserves_current_rows_and_last_token(table, tables):
    notes = tables.table(NOTES)
    for token in ("first", "second"):
        notes.upsert(table(NOTES.schema, [(1, token)]), token=token)
    notes.compact(min_changes=2)
    assert notes.log.obsolete_paths() == []
    notes.compact()
    obsolete_paths = [Path(path) for path in notes.log.obsolete_paths()]
    assert all(path.exists() for path in obsolete_paths)
    folder_token_pairs = [
        (path.parent.name, path.name.rpartition("-")[2]) for path in obsolete_paths
    ]
    assert folder_token_pairs == [
        ("commits", "first"),
        ("commits", "second"),
        ("data", "first"),
        ("data", "second"),
    ]
    for path in obsolete_paths:
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert notes.has_applied("second") and collect_sorted_rows(notes.read()) == [
        (1, "second")
    ]


def test_table_can_be_opened_by_name_only_after_creation(tables):
    with pytest.raises(FileNotFoundError):
        tables.open("ratings")
    assert tables.table(RATINGS).read().isEmpty()
    tables.table(RATINGS).create()
    assert tables.open("ratings").spec == RATINGS


def test_legacy_table_without_manifests_supports_reads_and_writes(table, tables):
    notes = tables.table(NOTES)
    notes.create(table(NOTES.schema, [(9, "replaced")]))
    notes.replace(table(NOTES.schema, [(1, "old"), (2, "old")]))
    notes.upsert(table(NOTES.schema, [(2, "loaded")]), token="batch.1")
    for commit in notes.log.history():
        Path(commit.path, "_manifest.json").unlink()

    assert collect_sorted_rows(tables.open("notes").read()) == [
        (1, "old"),
        (2, "loaded"),
    ]
    notes.upsert(table(NOTES.schema, [(1, "replayed")]), token="batch.1")
    notes.upsert(table(NOTES.schema, [(2, "live")]), is_live=True)
    assert collect_sorted_rows(notes.read()) == [(1, "old"), (2, "live")]
    assert [notes.log.find(version) for version in range(6)] == [
        None,
        *notes.log.history(),
        None,
    ]
