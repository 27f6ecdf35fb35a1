"""Test that every job runs on a fresh, empty installation and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from houselights.__main__ import jobs
from houselights.plans.events.soonest import upcoming_day_and_week
from houselights.plans.events.views import (
    events_filtered_scan,
    production_partition_keys,
)
from tests.support import PipelineHarness, get_physical_plan


@pytest.fixture(scope="module")
def empty_run(spark, tmp_path_factory):
    """Return a future for each job's rows, and the plans of all DataFrames written or returned."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.codegen.wholeStage", False)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    optional_tables = (
        "stored_events",
        "stored_productions",
        "stored_casts",
        "seen_times",
    )
    site = PipelineHarness(session, tmp_path_factory.mktemp("empty")).land(
        **dict.fromkeys(optional_tables, ())
    )
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    def run_job(job):
        result_df = site.run(job, store_dir=None)
        plans.append(get_physical_plan(result_df))
        return result_df.collect()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        futures = {name: pool.submit(run_job, job) for name, job in jobs().items()}
    return futures, plans


@pytest.mark.parametrize("name", jobs())
def test_empty_input_returns_no_rows(empty_run, name):
    futures, _ = empty_run
    assert futures[name].result() == []


@pytest.mark.parametrize(
    "step",
    ["CartesianProduct", "NestedLoopJoin", "Broadcast", "HashJoin", "BatchEvalPython"],
)
def test_plans_avoid_cross_joins_forced_hash_joins_and_row_wise_udfs(empty_run, step):
    _, plans = empty_run
    assert not [plan for plan in plans if step in plan]


def test_only_partial_aggregates_are_shuffled_to_single_partition(empty_run):
    _, plans = empty_run
    exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", "\n".join(plans))
    assert exchange_inputs and all(
        "Aggregate(keys=[]" in node for node in exchange_inputs
    )


def test_time_range_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(upcoming_day_and_week(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp_ns", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    scan_df = events_filtered_scan(
        spark, sample_dir, {"one": [("slug", "=", "a")]}, ["title"]
    )
    assert (
        "EqualTo(slug,a)], ReadSchema: struct<title:string,slug:string>"
        in get_physical_plan(scan_df)
    )


def test_partition_keys_are_read_from_file_paths_only(spark, sample_dir):
    plan = get_physical_plan(production_partition_keys(spark, sample_dir))
    assert "ReadSchema: struct<venue_id:bigint,file_path:string>" in plan
