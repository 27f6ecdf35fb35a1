"""Tests for table writes: partition isolation and recovery from interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from houselights.session import (
    run_in_parallel,
    materialise,
    get_shared_folder,
    short_lived_results,
)
from houselights.sources import tables
from houselights.sources.catalog import (
    append_to_catalog_table,
    read_catalog_table,
    replace_catalog_table,
)
from houselights.sources.json_files import read_objects
from houselights.sources.layouts import PERFORMANCE_BUCKET
from houselights.sources.tables import Table
from houselights.sources.workspace import Workspace
from tests.support import multiset, collect_rows

SCHEMA = "venue_id int, key string, value int"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, ["venue_id"])
    seeded_table.overwrite(
        frame((1, "a", 1), (1, None, 2), (2, "a", 3), (None, "a", 4))
    )
    return seeded_table


def files(table, folder=""):
    return set(Path(table.path, folder).rglob("part-*"))


def test_missing_table_reads_as_empty_or_raises_when_required(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"), SCHEMA)
    assert missing_table.read().dtypes == [
        ("venue_id", "int"),
        ("key", "string"),
        ("value", "int"),
    ]
    assert missing_table.read().isEmpty()
    assert read_objects(spark, missing_table.path).isEmpty()
    with pytest.raises(FileNotFoundError):
        missing_table.read(allow_missing=False)


@pytest.mark.parametrize("listable", [2000, 1])
def test_upsert_rewrites_only_affected_partitions(table, frame, monkeypatch, listable):
    monkeypatch.setattr(tables, "MAX_LISTED_PARTITIONS", listable)
    unaffected_files = files(table, "venue_id=2")
    for _ in range(2):
        table.upsert(
            frame((1, None, 20), (3, "b", 30), (None, "b", 40)), ["venue_id", "key"]
        )

    assert collect_rows(table.read(), "value") == multiset(1, 20, 3, 30, 4, 40)
    assert files(table, "venue_id=2") == unaffected_files
    assert not list(Path(table.path).parent.glob("**/*stag*"))


def test_append_and_partition_overwrite(table, frame):
    files_before = files(table)
    table.append(frame((1, "b", 5)))
    assert files_before < files(table)

    table.overwrite_partitions(frame((2, "z", 6)))
    assert collect_rows(table.read(), "value") == multiset(1, 2, 5, 6, 4)


def test_first_upsert_persists_initial_rows(spark, tmp_path, frame):
    seeded_table = Table(
        spark,
        str(tmp_path / "heir"),
        SCHEMA,
        ["venue_id"],
        initial=lambda: frame((1, "a", 1), (2, "a", 2)),
    )
    seeded_table.upsert(frame((2, "a", 20)), ["venue_id", "key"])
    assert collect_rows(
        Table(spark, seeded_table.path, SCHEMA, ["venue_id"]).read(), "value"
    ) == multiset(1, 20)


def test_replace_deletes_keys_without_replacement_rows(table, frame, spark):
    unaffected_files = files(table, "venue_id=1")
    keys_df = spark.sql("VALUES (2), (3), (4), (NULL) AS (venue_id)")
    table.replace(frame((3, "b", 5)), keys_df)
    assert collect_rows(table.read(), "value") == multiset(1, 2, 5)
    assert files(table, "venue_id=1") == unaffected_files


def stop_a_rewrite(table, frame, changed):
    """Interrupt a rewrite after the old rows are deleted and the new ones are partially written."""
    original_write = Table._write

    def interrupted_write(self, _df, mode, overwrite_mode):
        original_write(self, frame((1, "fragment", 0)), mode, overwrite_mode)
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", interrupted_write)
        table.rewrite(changed)


def stop_an_update(table, _frame, changed):
    """Simulate Spark being killed between deleting a partition and committing its replacement."""
    partition_df = changed.where("venue_id = 1")
    partition_df.write.partitionBy("venue_id").parquet(
        f"{table.path}/.spark-staging-killed"
    )
    shutil.rmtree(f"{table.path}/venue_id=1")


@pytest.mark.parametrize("stop", [stop_a_rewrite, stop_an_update])
def test_write_interrupted_after_delete_loses_no_data(table, frame, tmp_path, stop):
    def get_file_mtimes():
        return {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*")}

    stop(table, frame, table.read().union(frame((1, "b", 5))))
    mtimes_after_interrupt = get_file_mtimes()
    assert collect_rows(table.read(), "value") == multiset(1, 2, 3, 4, 5)
    dry_run_workspace = Workspace(table.spark, "", str(tmp_path), save=False)
    dry_run_table = dry_run_workspace.table("table", SCHEMA, partition_by=["venue_id"])
    dry_run_table.upsert(frame((1, "b", 7)), ["venue_id", "key"])
    assert collect_rows(dry_run_table.read(), "value") == multiset(1, 2, 3, 4, 7)
    assert get_file_mtimes() == mtimes_after_interrupt

    table.upsert(frame((1, "b", 6)), ["venue_id", "key"])
    assert collect_rows(table.read(), "value") == multiset(1, 2, 3, 4, 6)
    assert collect_rows(table.spark.read.parquet(table.path), "value") == multiset(
        1, 2, 3, 4, 6
    )


@pytest.mark.parametrize("stop", [stop_a_rewrite, stop_an_update])
def test_table_can_be_rewritten_from_itself_after_interrupted_write(table, frame, stop):
    stop(table, frame, table.read().union(frame((1, "b", 5))))
    table.rewrite(table.read().where("value > 1"))
    assert collect_rows(table.read(), "value") == multiset(2, 3, 4, 5)


def test_recovery_uses_latest_interrupted_rewrite(table, frame, monkeypatch):
    stop_a_rewrite(table, frame, table.read().where("value > 1"))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_retire", lambda *_args: None)
        stop_a_rewrite(table, frame, table.read().where("value > 2"))
    table.upsert(frame((1, "b", 5)), ["venue_id", "key"])
    assert collect_rows(table.read(), "value") == multiset(3, 4, 5)


def test_read_during_rewrite_returns_all_rows_without_side_effects(
    table, frame, monkeypatch
):
    original_write, read_results = Table._write, []

    def read_then_write(self, *args):
        read_results.append(
            collect_rows(
                Table(table.spark, table.path, SCHEMA, ["venue_id"]).read(), "value"
            )
        )
        original_write(self, *args)

    monkeypatch.setattr(Table, "_write", read_then_write)
    table.rewrite(table.read().union(frame((1, "b", 5))))
    assert (
        read_results
        == [collect_rows(table.read(), "value")]
        == [multiset(1, 2, 3, 4, 5)]
    )


def test_rewrite_with_failing_query_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="lost executor"):
        table.rewrite(
            table.read().where("assert_true(value < 3, 'lost executor') IS NULL")
        )
    assert collect_rows(table.read(), "value") == multiset(1, 2, 3, 4)


def test_table_is_readable_with_success_markers_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    unmarked_table = Table(session, str(tmp_path / "unmarked"), "id bigint")
    unmarked_table.overwrite(session.range(2))
    assert collect_rows(unmarked_table.read()) == multiset(0, 1)


def test_reads_exclude_derived_partition_columns(spark, tmp_path):
    ids_df = spark.sql("VALUES ('1'), ('01'), ('900000'), ('tour') AS (performance_id)")
    bucketed_table = Table(
        spark, str(tmp_path / "buckets"), ids_df.schema, [PERFORMANCE_BUCKET]
    )
    bucketed_table.overwrite(ids_df)

    assert collect_rows(bucketed_table.read()) == collect_rows(ids_df)
    assert collect_rows(
        bucketed_table.read_partitions(ids_df.where("performance_id = '1'"))
    ) == multiset("1", "01")


def test_replace_catalog_table_discards_previous_rows(spark, tmp_path, frame):
    for value in (1, 2):
        replace_catalog_table(
            "values_by_venue", frame((1, "a", value)), str(tmp_path / "it's named")
        )
        append_to_catalog_table(
            "values_by_venue",
            frame((2, "b", value * 10)).select("value", "key", "venue_id"),
        )
    assert collect_rows(
        read_catalog_table(spark, "values_by_venue", [("value", ">", 0)], ["value"])
    ) == multiset(2, 20)


def test_short_lived_results_deletes_only_results_materialised_in_scope(spark, frame):
    outer_df = materialise(frame((1, "a", 1)))
    with short_lived_results(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialise(outer_df))
        paths = [Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()]
        assert paths and all(path.exists() for path in paths)

    assert not any(path.exists() for path in paths)
    assert collect_rows(outer_df) == multiset((1, "a", 1))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))
