"""Tests for table fault tolerance and storage locations."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from flightlake.errors import (
    UnmanagedDirectoryError,
    IncompleteTableError,
    CheckpointMismatchError,
    SetupError,
)
from flightlake.sources import catalog, files, workspace
from flightlake.sources.workspace import create_local_df
from flightlake.streaming import runs
from tests.rows import collect_row_counts


def create_partitioned_df(spark, *rows):
    return create_local_df(spark, rows, "part int, value long")


def create_failing_df(spark):
    error_expr = F.raise_error(F.concat(F.lit("made to fail "), "id")).cast("long")
    return spark.range(1).select(F.lit(1).alias("part"), error_expr.alias("value"))


def test_replace_preserves_column_order_and_null_partitions(spark, lake):
    table = lake.table("layer", "numbers")
    table.replace(create_partitioned_df(spark, (9, 9)), ["part"])
    table.replace(create_partitioned_df(spark, (1, 10), (None, 20)), ["part"])
    assert collect_row_counts(table.read()) == Counter([(1, 10), (None, 20)])


def test_previous_version_is_readable_during_and_after_failed_write(spark, lake):
    table = lake.table("layer", "numbers")
    with pytest.raises(Exception, match="made to fail"):
        table.replace(create_failing_df(spark))
    with pytest.raises(IncompleteTableError):
        table.read()
    assert not lake.tables()

    first_version_df = table.replace(
        create_partitioned_df(spark, (1, 10)), label="first"
    )
    table.draft(create_partitioned_df(spark, (9, 90)))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(create_failing_df(spark), label="second")
    assert table.label() == "first" and table.read().collect() == [(1, 10)]
    assert table.replace(create_partitioned_df(spark, (2, 20))).collect() == [(2, 20)]
    assert first_version_df.collect() == [(1, 10)]
    assert any(
        folder in first_version_df.inputFiles()[0] for folder in table.unused_folders()
    )
    assert not any(table.version() in folder for folder in table.unused_folders())


def test_truncated_manifest_is_ignored(spark, lake):
    table = lake.table("layer", "numbers")
    for value in (10, 20):
        table.replace(create_partitioned_df(spark, (1, value)))
    latest_manifest = Path(table.path, "_manifest_0.json")
    latest_manifest.write_text(latest_manifest.read_text()[:40])
    assert table.read().collect() == [(1, 10)]


def test_replace_partition_is_atomic(spark, lake):
    table = lake.table("layer", "numbers")
    table.replace(create_partitioned_df(spark, (1, 10), (2, 20), (None, 30)), ["part"])
    with pytest.raises(Exception, match="made to fail"):
        table.replace_partition(create_failing_df(spark), {"part": 1})
    assert table.read().count() == 3
    table.replace_partition(create_partitioned_df(spark, (1, 11)), {"part": 1})
    assert collect_row_counts(
        table.replace_partition(create_partitioned_df(spark), {"part": 2})
    ) == {(1, 11): 1, (None, 30): 1}


def test_multi_table_publish_is_atomic(spark, lake, monkeypatch):
    tables = [lake.table("layer", name) for name in "ab"]
    original_write_text = files.write_text

    def publish(value: int) -> None:
        lake.publish_together(
            {
                table: table.draft(create_partitioned_df(spark, (1, value)))
                for table in tables
            }
        )

    def fail_on_commit_marker(spark, path, text):
        if "_published" in path:
            raise InterruptedError
        original_write_text(spark, path, text)

    publish(10)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_on_commit_marker)
        publish(20)
    assert [table.read().first().value for table in tables] == [10, 10]
    publish(30)
    assert [table.read().first().value for table in tables] == [30, 30]


def test_upserts_survive_compaction_and_are_visible_in_sql(spark, lake, monkeypatch):
    monkeypatch.setattr(runs, "MAX_WRITES", 2)
    table = lake.table("keyed", "numbers")
    table.append(
        create_partitioned_df(spark, *((n, 0) for n in range(9000))), key=["part"]
    )
    [base_write] = table.manifest()["writes"]
    table.create_view()
    for value in (1, 2, 3):
        table.append(
            create_partitioned_df(spark, (0, value), (value, 7)).coalesce(1),
            label=str(value),
        )
        runs.compact_small_writes(table)
    assert table.label() == "3" and table.manifest()["writes"][:-1] == [base_write]
    for df in (table.read(), spark.table("keyed.numbers")):
        assert df.count() == 9000
        assert sorted(df.filter("value > 0").collect()) == [
            (0, 3),
            (1, 7),
            (2, 7),
            (3, 7),
        ]


def test_append_ignores_uncommitted_files(spark, lake):
    table = lake.table("layer", "numbers")
    table.replace(create_partitioned_df(spark, (1, 10)))
    table.draft_addition(create_partitioned_df(spark, (2, 20)))
    table.append(create_partitioned_df(spark, (2, 20)))
    assert collect_row_counts(table.read()) == Counter([(1, 10), (2, 20)])


def test_unmanaged_directory_is_not_overwritten(spark, lake):
    unmanaged_file = Path(lake.path("layer", "numbers"), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(UnmanagedDirectoryError):
        lake.table("layer", "numbers").replace(create_partitioned_df(spark))
    assert unmanaged_file.read_text() == "keep"


@pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
def test_unsafe_table_names_are_rejected(lake, name):
    with pytest.raises(ValueError):
        lake.table("layer", name)


def test_needs_batch_skips_replays_and_rejects_out_of_order_ids(spark, lake):
    table = lake.table("layer", "numbers")
    for out_of_order_id, next_batch_id in [(1, 0), (2, 1), (0, 2)]:
        with pytest.raises(CheckpointMismatchError):
            table.needs_batch(out_of_order_id)
        assert table.needs_batch(next_batch_id)
        table.append(create_partitioned_df(spark), label=str(next_batch_id))
        assert not table.needs_batch(next_batch_id)


def test_views_are_registered_by_layer_and_name(spark, lake):
    lake.table("shown", "filled").replace(
        create_partitioned_df(spark, (None, 10), (None, 20)), ["part"]
    )
    lake.table("shown", "vacant").replace(create_partitioned_df(spark), ["part"])
    assert catalog.register_views(lake) == ["shown.filled", "shown.vacant"]
    assert catalog.table_inventory(lake).collect() == [
        ("shown", "filled", 2),
        ("shown", "vacant", 0),
    ]
    for name, table in lake.tables().items():
        assert spark.table(name).dtypes == table.read().dtypes
        assert collect_row_counts(spark.table(name)) == collect_row_counts(table.read())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file_path] = workspace.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


@pytest.mark.parametrize("use", [workspace.shared_folder])
def test_cluster_does_not_fall_back_to_local_storage(use):
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(SetupError):
        use(cluster_session)
