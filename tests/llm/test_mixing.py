"""Tests for source mixing: hand-computed targets, sampling rate optimality and rounding."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from houselights.llm import mixing
from houselights.llm.queries import mix_report, rotating_weights
from tests.llm.corpus import sort_rows, land, table, add_conflicting_columns
from tests.support import get_physical_plan

WEIGHTS = {"web": 1, "books": 3, "news": 2, "rare": 4, None: 0.5}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    sources = (
        ["web"] * 900 + ["books"] * 250 + ["news"] * 200 + ["rare", "unwanted"] * 10
    )
    rows = [
        (doc_id, "word " * int(rng.lognormvariate(4, 1)), "en", source)
        for doc_id, source in enumerate(sources + [None] * 60)
    ]
    rows += [
        (-1, None, None, "web"),
        (-2, " ", "en", "blank"),
        rows[0],
        (None, "a b", "en", "web"),
    ]
    return add_conflicting_columns(
        table(spark, [*rows, (-3, "long " * 20_000, "en", "web")])
    )


@pytest.fixture(scope="module")
def planned(documents):
    return mixing.plan_mix(documents, WEIGHTS).collect()


def test_budget_above_source_cap_is_redistributed_by_weight(spark):
    rows = [
        ("a", 5, 5.0),
        ("b", 12, 2.0),
        ("c", 83, 1.0),
        ("d", 80, 3.0),
        ("e", 20, 0.0),
    ]
    sources = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )

    def compute_targets(budget_share):
        targets_df = mixing.with_targets(sources, budget_share, max_copies=2)
        return dict(targets_df.select("source", "target").collect())

    assert compute_targets(0.5) == {"a": 10, "b": 24, "c": 16.5, "d": 49.5, "e": 0}
    assert compute_targets(9) == {"a": 10, "b": 24, "c": 166, "d": 160, "e": 0}


@pytest.mark.parametrize("source", ["web", "books", "news", None])
def test_sampling_rates_are_exponential_in_size_and_meet_target(planned, source):
    rows = [row for row in planned if row.source == source and row.size]
    shortest_doc = min(rows, key=lambda row: row.size)
    tilt = math.log(shortest_doc.rate) / shortest_doc.size
    expected = [min(3, math.exp(min(tilt * row.size, 2))) for row in rows]
    assert tilt and [row.rate for row in rows] == pytest.approx(expected, abs=1e-9)
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        rows[0].target, rel=1e-5
    )
    assert sum(row.copies * row.size for row in rows) == pytest.approx(
        rows[0].target, rel=0.01
    )


def test_copy_count_is_floor_or_ceil_of_sampling_rate(planned):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        for row in planned
    )
    assert {row.copies for row in planned if row.source == "rare"} == {3}
    assert {
        row.copies for row in planned if row.source == "unwanted" or not row.size
    } == {0}


def test_mix_matches_plan_regardless_of_partitioning(documents, planned):
    mixed_df = mixing.mix_sources(documents.repartition(7), WEIGHTS)
    expected = Counter(row.doc_id for row in planned for _ in range(row.copies))
    assert mixed_df.columns == documents.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_mix_report_assigns_weights_in_source_order_with_nulls_last(spark, tmp_path):
    sizes = {"B": 2, "a": 40, "é": 20, None: 4}
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    report_df = mix_report(spark, land(tmp_path, documents=table(spark, rows)))
    assert sort_rows(
        report_df.select("doc_id", "size", "source_size", "target", "taken")
    ) == [
        (0, 2, 2, 6, 6),
        (1, 40, 40, 32, 40),
        (2, 20, 20, 16, 20),
        (3, 4, 4, 12, 12),
    ]
    assert "Python" not in get_physical_plan(report_df)


def test_targets_are_met_with_high_source_cardinality(spark):
    documents = spark.range(150_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "IF(id % 3 = 0, 'hot', string(id % 30000)) AS source",
    )
    plan_df = mixing.plan_mix(
        documents, rotating_weights, size=expr("1 + doc_id * 7 % 997")
    )
    relative_error = F.abs(
        F.sum(col("rate") * col("size")) / F.max("target") - 1
    ).alias("miss")
    n_sources, max_error = (
        plan_df.groupBy("source")
        .agg(relative_error)
        .agg(count("*"), F.max("miss"))
        .first()
    )
    assert n_sources == 20_001 and max_error < 1e-5


@pytest.mark.parametrize("size_power", [0, 0.5])
def test_lower_size_power_retains_more_long_documents_when_downsampling(
    spark, size_power
):
    documents = spark.range(4000).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source"
    )
    size = expr("IF(doc_id % 2 = 0, 100, 1600)")
    plan_df = mixing.plan_mix(
        documents, {"web": 1}, 0.25, size=size, size_power=size_power
    )
    agg_exprs = avg("rate").alias("rate"), avg("copies").alias("copies")
    short_stats, long_stats = (
        plan_df.groupBy("size").agg(*agg_exprs).orderBy("size").collect()
    )
    assert long_stats.rate == pytest.approx(short_stats.rate ** (16**size_power))
    assert (short_stats.copies, long_stats.copies) == pytest.approx(
        (short_stats.rate, long_stats.rate), abs=0.05
    )
    assert 100 * short_stats.copies + 1600 * long_stats.copies == pytest.approx(
        1700 / 4, rel=0.01
    )
