from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from martsmith.session import run_concurrently
from martsmith.sources.folders import (
    materialize_measuring,
    create_scratch_folder,
    scratch_scope,
)
from martsmith.sources.store import Store
from martsmith.sources.table import SnapshotReader, Table
from martsmith.sources.watermarks import CONTROL, INITIAL_WATERMARK, Watermarks
from tests.support import create_df, collect_sorted_rows

NOTES = Table("notes", {"id": "int", "note": "string"}, key=("id",))


def make_notes_df(spark, *rows):
    return create_df(spark, NOTES.ddl, rows)


def test_missing_table_reads_as_empty(store):
    assert not store.exists(NOTES)
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    assert collect_sorted_rows(store.read(NOTES)) == []


@pytest.mark.parametrize("partition_by", [(), ("note",)])
def test_consecutive_appends_are_compacted_once_and_stay_ordered_with_upserts(
    spark, tmp_path, partition_by
):
    store = Store(spark, str(tmp_path), max_appends=3)
    table = replace(NOTES, partition_by=partition_by)
    for note_id in range(4):
        store.append(table, make_notes_df(spark, (note_id, "old")))
    snapshot_df = store.read(table)
    store.upsert(
        table,
        make_notes_df(spark, (0, "changed"), (1, "gone")),
        delete_if="note = 'gone'",
    )
    for note_id in (0, 5, 6, 7, 8, 9, 10):
        assert collect_sorted_rows(
            store.append(table, make_notes_df(spark, (note_id, "new")))
        ) == [(note_id, "new")]

    new_rows = [(note_id, "new") for note_id in range(5, 11)]
    assert collect_sorted_rows(store.read(table)) == [
        (0, "changed"),
        (0, "new"),
        (2, "old"),
        (3, "old"),
        *new_rows,
    ]
    assert collect_sorted_rows(snapshot_df) == [
        (note_id, "old") for note_id in range(4)
    ]
    assert sum("-merged-" in file for file in store.read(table).inputFiles()) == 3
    assert [
        "-append-" in folder for folder in store.superseded_folders(table.name)
    ] == [True] * 9


def test_failed_append_after_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), max_appends=2)
    for note_id in range(2):
        store.append(NOTES, make_notes_df(spark, (note_id, "kept")))
    with pytest.raises(Exception, match="power cut"):
        store.append(
            NOTES, spark.range(1).selectExpr("id", "raise_error('power cut') AS note")
        )
    store.append(NOTES, make_notes_df(spark, (2, "kept")))
    assert collect_sorted_rows(store.read(NOTES)) == [
        (note_id, "kept") for note_id in range(3)
    ]


def test_insert_absent_preserves_existing_rows(spark, store):
    store.insert_absent(NOTES, make_notes_df(spark, (1, "first")))
    inserted_df = store.insert_absent(
        NOTES, make_notes_df(spark, (1, "again"), (2, "new"))
    )
    assert collect_sorted_rows(inserted_df) == [(2, "new")]
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "first"), (2, "new")]


def test_append_allows_duplicate_keys_and_upsert_replaces_all_matching_rows(
    spark, store
):
    store.upsert(NOTES, make_notes_df(spark, (1, "a")))
    store.upsert(NOTES, make_notes_df(spark, (2, "b")))
    store.append(NOTES, make_notes_df(spark, (1, "c"), (2, "d")))
    assert collect_sorted_rows(store.read(NOTES)) == [
        (1, "a"),
        (1, "c"),
        (2, "b"),
        (2, "d"),
    ]
    store.upsert(NOTES, make_notes_df(spark, (1, "e")))
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "e"), (2, "b"), (2, "d")]


def test_edition_commits_atomically(spark, store):
    store.replace(NOTES, make_notes_df(spark, (1, "old")))
    with pytest.raises(OSError), store.edition() as transaction:
        transaction.replace(NOTES, make_notes_df(spark, (1, "abandoned")))
        raise OSError("power cut")
    with store.edition() as transaction:
        transaction.append(NOTES, make_notes_df(spark, (2, "new")))
        assert (
            len(collect_sorted_rows(transaction.read(NOTES))),
            collect_sorted_rows(store.read(NOTES)),
        ) == (2, [(1, "old")])
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "old"), (2, "new")]


@pytest.mark.parametrize("max_upserts", [1, 16])
def test_upserts_update_delete_and_reinsert_rows(spark, tmp_path, max_upserts):
    store = Store(spark, str(tmp_path), max_upserts)
    store.upsert(
        NOTES,
        make_notes_df(spark, (1, "a"), (2, "b"), (3, "c"), (9, "gone")),
        delete_if="note = 'gone'",
    )
    store.upsert(
        NOTES,
        make_notes_df(spark, (1, None), (2, "gone"), (3, "gone"), (4, "d")),
        delete_if="note = 'gone'",
    )
    store.upsert(NOTES, make_notes_df(spark, (2, "back")))
    store.insert_absent(NOTES, make_notes_df(spark, (4, "taken"), (5, "e")))
    assert collect_sorted_rows(store.read(NOTES)) == [
        (1, None),
        (2, "back"),
        (4, "d"),
        (5, "e"),
    ]


def test_replace_preserves_read_snapshot_and_superseded_folders(spark, store):
    store.replace(NOTES, make_notes_df(spark, (1, "old")))
    snapshot_df = store.read(NOTES)
    store.replace(NOTES, snapshot_df.withColumn("note", F.lit("new")))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read(NOTES)),
    ) == ([(1, "old")], [(1, "new")])
    assert [
        Path(folder).is_dir() for folder in store.superseded_folders(NOTES.name)
    ] == [True]


def test_snapshot_reader_ignores_writes_after_first_read(spark, store):
    reader = SnapshotReader(store)
    for row in ((1, "before"), (2, "during")):
        store.append(NOTES, make_notes_df(spark, row))
        assert collect_sorted_rows(reader.read(NOTES)) == [(1, "before")]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(NOTES, make_notes_df(spark, (1, "kept")))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id", "if(id = 7, raise_error('disk full'), 'x') AS note"
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(NOTES, failing_df)
    store.append(NOTES, make_notes_df(spark, (2, "later")))
    assert collect_sorted_rows(store.read(NOTES)) == [(1, "kept"), (2, "later")]


def test_partitioned_tables_handle_empty_writes_and_null_partitions(spark, store):
    partitioned_table = Table("by_note", NOTES.columns, partition_by=("note",))
    assert (
        collect_sorted_rows(store.append(partitioned_table, make_notes_df(spark))) == []
    )
    store.append(partitioned_table, make_notes_df(spark, (1, "a"), (2, None)))
    assert collect_sorted_rows(store.read(partitioned_table)) == [(1, "a"), (2, None)]


def test_failure_preserves_watermark_and_success_clears_failed_status(store):
    watermarks = Watermarks(store)
    noon = datetime(2018, 1, 1, 12)
    watermarks.record_success(NOTES, None, 0)
    assert watermarks.get(NOTES) == INITIAL_WATERMARK and not store.exists(CONTROL)
    watermarks.record_success(NOTES, noon, 5)
    watermarks.record_failure(NOTES)
    assert collect_sorted_rows(store.read(CONTROL), "watermark", "status") == [
        (noon, "FAILED")
    ]
    Watermarks(store).record_success(NOTES, None, 0)
    assert collect_sorted_rows(store.read(CONTROL), "watermark", "status") == [
        (noon, "SUCCESS")
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope(spark):
        scoped_folders = run_concurrently(
            spark, *[lambda: create_scratch_folder(spark, "test")] * 2
        )
    assert [
        Path(urlsplit(folder).path).exists()
        for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]


def test_metrics_are_collected_for_empty_dataframe(spark):
    empty_df = (
        spark.range(10)
        .groupBy("id")
        .count()
        .filter("count > 1")
        .join(spark.range(10), "id")
    )
    assert materialize_measuring(empty_df, "count(*)", "max(id)")[1] == [0, None]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
