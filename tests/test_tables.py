"""Tests for streaming sink tables, scratch storage and file cleanup rules."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.sinks import batch_tables
from tallyhouse.sinks.batch_tables import TableSpec
from tallyhouse.sinks.compaction import compact_partitions
from tallyhouse.sinks.folders import Folder, create_scratch_folder
from tallyhouse.sinks.tables import materialize, short_lived_scratch, write_table
from tests.support import collect_sorted_rows


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def test_batch_writes_are_atomic_and_idempotent(spark, folder):
    table = TableSpec("numbers", "id bigint").under(folder)
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id < 7, id, raise_error('lost')) as id"
            ),
            0,
        )
    assert table.read().isEmpty()
    for _ in range(2):
        table.write(spark.range(2), 0)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.folder.path), "id")
        == [(0,), (1,)]
    )


def test_upserts_and_deletes_persist_across_snapshots(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_EVERY", 2)
    table = TableSpec("keyed", "id string, n int", key=("id",)).under(folder)
    batches = [
        "('a', 0, false), (null, 0, false)",
        "('b', 1, false)",
        "('a', 2, true)",
        "('b', 3, false)",
    ]
    for batch_id, values in enumerate(batches):
        table.write(spark.sql(f"from values {values} t(id, n, deleted)"), batch_id)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.snapshots.read(), "id", "n")
        == [(None, 0), ("b", 3)]
    )
    assert collect_sorted_rows(table.read(before=3)) == [(None, 0), ("b", 1)]
    assert collect_sorted_rows(
        table.rows_for(spark.sql("select string(null) as id"), before=4)
    ) == [(None, 0)]


def test_cleanup_deletes_only_superseded_batches_from_current_run(spark, folder):
    for batch_ids in ([0], [1, 2, 3, 4]):
        table = batch_tables.SnapshotTable(folder, spark.range(0).schema)
        for batch_id in batch_ids:
            table.write(spark.range(batch_id), batch_id)
    assert table.batch_ids() == [0, 3, 4]
    assert table.read().count() == 4


def test_write_and_lookup_do_not_list_earlier_batches(
    spark, folder, tmp_path, monkeypatch
):
    table = TableSpec("keyed", "id bigint", key=("id",)).under(folder)
    listed_folders = []
    original_names = Folder.names
    table.write(spark.range(5), 20_000)
    table.compact()
    for batch_id in range(20_000):
        (tmp_path / "keyed" / "changelog" / f"batch={batch_id}").mkdir()
    assert len(table.batch_ids()) == 20_001

    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed_folders.append(self.name) or original_names(self),
    )
    table.write(spark.range(5, 7), 20_001)
    assert collect_sorted_rows(table.rows_for(spark.range(4, 6), before=20_002)) == [
        (4,),
        (5,),
    ]
    assert "changelog" not in listed_folders


def test_lookup_prunes_buckets_by_key(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_tables, "BUCKET_BYTES", 1000)
    table = TableSpec("keyed", "id bigint", key=("id",)).under(folder)
    table.write(spark.range(5000), 0)
    table.compact()
    matched_df = table.rows_for(spark.range(2), before=1)
    assert collect_sorted_rows(matched_df) == [(0,), (1,)]
    assert len(matched_df.inputFiles()) <= 2 and len(table.read().inputFiles()) > 10


def test_compaction_rewrites_only_changed_partitions_and_deletes_only_current_run_files(
    spark, folder
):
    spec = TableSpec("facts", "id bigint, day bigint", partition_by=("day",))
    table = spec.under(folder)
    for batch_id in range(2):
        table.write(
            spark.range(4 * batch_id, 4 * batch_id + 4).selectExpr(
                "id", "id % 2 as day"
            ),
            batch_id,
        )
    with pytest.raises(SparkRuntimeException):
        table.rewrite(
            table.read().selectExpr(
                "if(id < 7, id, raise_error('interrupted')) as id", "day"
            ),
            through=1,
        )
    assert table.read().count() == 8
    assert compact_partitions(table) == [] and table.partitions() == []
    [unchanged_file] = [path for path in table.read().inputFiles() if "day=0" in path]

    reopened_table = spec.under(folder)
    reopened_table.write(spark.sql("select 8L as id, 1L as day"), 2)
    [superseded_path] = compact_partitions(reopened_table)
    assert superseded_path.endswith("batch=0/day=1") and Path(superseded_path).exists()
    assert collect_sorted_rows(reopened_table.read(), "id") == [
        (row_id,) for row_id in range(9)
    ]
    assert (
        len(reopened_table.read().inputFiles()) == 2
        and unchanged_file in reopened_table.read().inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with short_lived_scratch():
        path = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_write_table_overwrites_existing_table(spark, tmp_path):
    for num_days in (3, 2):
        written_df = write_table(
            spark.range(num_days).selectExpr("id as day", "'x' as text"),
            str(tmp_path),
            "t",
            ["day"],
        )
    assert collect_sorted_rows(written_df) == [(0, "x"), (1, "x")]


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(create_scratch_folder(spark).path).parent == Path(checkpoint_dir)
