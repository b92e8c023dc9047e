"""Test table write idempotency and crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forgelake.session import scoped_settings, create_small_df
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, scratch_folder, shared_folder
from forgelake.storage.tables import PartitionedTable
from forgelake.storage.versions import SnapshotTable, UpsertTable
from tests.builders import SimulatedCrash, list_parquet_files, stop
from tests.comparison import collect_tuples

SCHEMA = "day string, key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


@pytest.fixture
def table(lake, rows):
    partitioned_table = PartitionedTable(lake.marts / "values", SCHEMA, ["day"])
    partitioned_table.replace(
        rows(("mon", "a", 1), ("mon", "b", 1), ("tue", "c", 1)), [("mon",), ("tue",)]
    )
    return partitioned_table


def test_unwritten_table_reads_as_empty(lake):
    assert collect_tuples(lake.bronze.read()) == []


def test_replace_leaves_other_partitions_untouched(table, rows):
    unaffected_files = list_parquet_files(table.folder / "day=tue")
    table.replace(rows(("mon", "z", 9)), [("mon",)])
    assert sorted(collect_tuples(table.read())) == [("mon", "z", 9), ("tue", "c", 1)]
    assert list_parquet_files(table.folder / "day=tue") == unaffected_files


def test_replace_clears_partitions_with_no_input_rows(table, rows):
    table.replace(rows(), [("mon",), ("wed",)])
    assert collect_tuples(table.read()) == [("tue", "c", 1)]


def test_upsert_updates_and_inserts_idempotently(table, rows):
    for _ in range(2):
        table.upsert(rows(("mon", "a", 2), ("wed", "d", 2)), ["key"])
    assert sorted(collect_tuples(table.read(), "key", "value")) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 2),
    ]


def test_revision_recovers_from_crash_after_partition_is_dropped(
    table, rows, monkeypatch, tmp_path
):
    def drop_partition_and_crash(*args, **kwargs):
        Path((table.folder / "day=mon").path).rename(tmp_path / "dropped")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_overwrite", drop_partition_and_crash)
        table.upsert(rows(("mon", "a", 2)), ["key"])
    assert sorted(collect_tuples(table.read(), "key", "value")) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]

    table.upsert(rows(("mon", "b", 3)), ["key"])
    assert sorted(collect_tuples(table.folder.read_table(SCHEMA), "key", "value")) == [
        ("a", 2),
        ("b", 3),
        ("c", 1),
    ]


def test_revision_interrupted_before_commit_has_no_effect(table, rows, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_json", stop)
        table.revise(rows(), [("mon",)], "wipe")
    table.recover()
    assert table.read().count() == 3
    assert not table.has_change("wipe")


def test_snapshot_ignores_duplicate_and_uncommitted_versions(lake, rows, monkeypatch):
    snapshot = SnapshotTable(lake.marts / "snapshot", SCHEMA)
    snapshot.replace(rows(("mon", "a", 1)), 0)
    for version in (1, 1, 2):
        snapshot.replace(
            snapshot.read().withColumn("value", F.col("value") + 1), version
        )
    monkeypatch.setattr(Folder, "write_json", stop)
    with pytest.raises(SimulatedCrash):
        snapshot.replace(rows(), 3)
    assert (snapshot.version(), collect_tuples(snapshot.read())) == (
        2,
        [("mon", "a", 3)],
    )


def test_upsert_table_keeps_latest_row_per_key_across_compactions(lake, rows):
    upsert_table = UpsertTable(lake.marts / "keyed", SCHEMA, ["key"], fold_after=2)
    expected = {}
    for version, keys in enumerate(["ab", "bc", "a", "d", "b"]):
        upsert_table.upsert(rows(*[("mon", key, version) for key in keys]), version)
        upsert_table.upsert(rows(("mon", "repeat", 0)), version)
        expected |= dict.fromkeys(keys, version)
        assert sorted(collect_tuples(upsert_table.read(), "key", "value")) == sorted(
            expected.items()
        )


def test_glob_treats_special_characters_in_folder_name_as_literals(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "odd [name] {a,b}"))
    folder.write_json("note", {"é": 1})
    assert (folder.glob("n*"), folder.read_json("note")) == (["note"], {"é": 1})


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch_folder(spark) as scratch:
        assert materialize(spark.range(3), scratch).count() == 3
        assert scratch.path.startswith(shared_folder(spark).path)
    assert not scratch.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, applicationId="7"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://cluster/shared"}
    )
    assert shared_folder(configured_session).path == "hdfs://cluster/shared/forgelake-7"


def test_scoped_settings_respect_session_config_and_restore_it_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with scoped_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    with scoped_settings(spark, {configured_key: "1"}, override=True):
        assert spark.conf.get(configured_key) == "1"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
