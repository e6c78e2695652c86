"""Tests for stored tables: idempotent writes, failure recovery and on-disk layout."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import client, deletion, make_event, create_df, rows, same
from viewtally import schemas
from viewtally.clients.purge import purge_deleted_devices, store_events
from viewtally.clients.table import latest_records
from viewtally.ingest.archive import archive_events, open_archive
from viewtally.session import Scratch, get_shared_dir
from viewtally.sources.datasets import FileDataset
from viewtally.sources.files import Folder
from viewtally.sources.tables import DayPartitionedTable, KeyedTable, SnapshotTable

DAY_SECONDS = 86_400


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_append_is_idempotent_per_label(spark, tmp_path, file_format):
    output = FileDataset(str(tmp_path), schemas.EVENTS, file_format)
    events = create_df(spark, [make_event(1, 1.500_001, None, "m")])
    assert [output.append(events, label) for label in ("a", "a", "b")] == [
        True,
        False,
        True,
    ]
    assert rows(output.read(spark)) == rows(events) * 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(9).select((1 / (F.col("id") - 8)).alias("id")))
    assert rows(table.read()) == [(0,), (1,)]
    assert len(list(tmp_path.iterdir())) == 1


def test_upserts_are_order_independent_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), schemas.CLIENTS, latest_records, compact_after=2
    )
    changes = [
        client(5, "a", "C5"),
        deletion(9, "b"),
        client(3, "a", "C3"),
        client(4, "b", "C4"),
        client(6, "a", "C6"),
    ]
    for change in changes:
        table.upsert(create_df(spark, [change], schemas.CLIENTS))
    assert rows(table.read(), "record_key", "log_offset", "client.client_id") == [
        ("a", 6, "C6"),
        ("b", 9, None),
    ]


def test_archive_deduplicates_records(spark, tmp_path):
    archive = open_archive(spark, str(tmp_path))
    first_batch = [
        make_event(0, 10, "news", "a"),
        make_event(1, DAY_SECONDS + 10, None, "a"),
    ]
    second_batch = [
        make_event(2, 20, "film", "b", arrived=DAY_SECONDS + 30),
        make_event(3, DAY_SECONDS + 40, "film", None),
    ]
    for batch in (
        first_batch[:1],
        first_batch * 2,
        second_batch,
        first_batch + second_batch,
    ):
        archive_events(archive, create_df(spark, batch))
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    assert rows(archive.read(), "log_offset", "record_key", "event_day") == [
        (0, "news", monday),
        (1, None, tuesday),
        (2, "film", monday),
        (3, "film", tuesday),
    ]
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == [
        "event_day=2025-03-03",
        "event_day=2025-03-04",
    ]


def test_archive_ignores_staged_files_from_aborted_load(spark, tmp_path):
    events = create_df(spark, [make_event(0, 10, "news", "a")])
    events.write.parquet(str(tmp_path / "_staging-killed/rows/event_day=2025-03-03"))
    archive = open_archive(spark, str(tmp_path))
    archive_events(archive, events)
    assert archive.read().count() == 1


def test_rerun_completes_interrupted_purge(spark, tmp_path, monkeypatch):
    retained_events = [
        make_event(0, 0, "c", "back"),
        make_event(1, 0, "c", None, key="gone"),
        make_event(2, 2 * DAY_SECONDS, "c", "unlisted"),
    ]
    table = store_events(
        create_df(
            spark,
            [
                *retained_events,
                make_event(3, 0, "c", "gone"),
                make_event(4, DAY_SECONDS, "c", "gone"),
            ]
            * 2,
        ),
        str(tmp_path),
    )
    clients = create_df(
        spark,
        [
            client(0, "gone", "C1"),
            deletion(1, "gone"),
            deletion(2, "back"),
            client(3, "back", "C2"),
        ],
        schemas.CLIENTS,
    )
    original_move_to = Folder.move_to

    def fail_on_second_day(source, target):
        if target.path.startswith(f"{tmp_path}/event_day=2025-03-04"):
            raise OSError("interrupted")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Folder, "move_to", fail_on_second_day)
        purge_deleted_devices(table, clients)

    assert [
        rows_removed
        for _, rows_removed in rows(
            purge_deleted_devices(table, clients), "event_day", "rows_removed"
        )
    ] == [0, 2, 0]
    expected_df = create_df(spark, retained_events * 2)
    assert same(rows(table.read().drop("event_day")), rows(expected_df))
    assert same(
        rows(spark.read.parquet(str(tmp_path)), *expected_df.columns), rows(expected_df)
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == len(retained_events) * 2
    )


def test_purge_supersedes_but_does_not_delete_files_from_previous_run(spark, tmp_path):
    store_events(
        create_df(
            spark, [make_event(0, 0, "c", "gone"), make_event(1, 0, "c", "kept")]
        ),
        str(tmp_path),
    )
    table = open_archive(spark, str(tmp_path))
    purge_deleted_devices(
        table, create_df(spark, [deletion(0, "gone")], schemas.CLIENTS)
    )
    assert rows(spark.read.parquet(str(tmp_path)), "mac") == [("kept",)]
    [superseded_dir] = table.superseded()
    shutil.rmtree(superseded_dir)
    assert rows(table.read(), "mac") == [("kept",)]


def test_compaction_merges_small_parts_without_rewriting_large_part(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path / "keyed"),
        "id bigint",
        lambda df: df.distinct(),
        compact_after=3,
    )
    partitioned_table = DayPartitionedTable(
        spark, str(tmp_path / "days"), "id bigint", compact_after=3
    )
    for batch_df in [
        spark.range(50_000),
        *[spark.range(-i, 1 - i) for i in range(1, 13)],
    ]:
        keyed_table.upsert(batch_df)
        partitioned_table.append(
            batch_df.withColumn("event_day", F.lit(date(2025, 3, 3)))
        )
    for table, subdir, max_parts in (
        (keyed_table, "keyed", 7),
        (partitioned_table, "days/event_day=2025-03-03", 3),
    ):
        parts = sorted(path.name for path in (tmp_path / subdir).iterdir())
        assert len(parts) <= max_parts and parts[0].startswith("part=000000000000")
        assert sorted(rows(table.read(), "id")) == [(i,) for i in range(-12, 50_000)]


def test_day_partition_accepts_appends_after_overwrite(spark, tmp_path):
    archive = open_archive(spark, str(tmp_path))
    archive_events(
        archive,
        create_df(
            spark,
            [make_event(0, 0, "c", "gone"), make_event(1, DAY_SECONDS, "c", "kept")],
        ),
    )
    purge_deleted_devices(
        archive, create_df(spark, [deletion(0, "gone")], schemas.CLIENTS)
    )
    archive_events(archive, create_df(spark, [make_event(2, 5, "c", "late")]))
    assert rows(archive.read(), "mac") == [("kept",), ("late",)]
    assert rows(archive.read([date(2025, 3, 3), date(2030, 1, 1)]), "mac") == [
        ("late",)
    ]


def test_directory_is_removed_only_by_instance_that_created_it(spark, tmp_path):
    existing_dir = Folder(spark, str(tmp_path))
    existing_dir.create()
    existing_dir.remove_if_created()
    assert tmp_path.exists()

    with Scratch(spark, "test") as scratch:
        scratch_dir = Path(scratch.folder().path).parent
        assert scratch_dir.is_dir() and scratch_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_dir.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
