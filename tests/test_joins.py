"""Tests for null-key handling and AQE skew-join optimisation in the join operators."""

import pytest
from pyspark.sql import functions as F

from houselights.operators.joins import (
    absent_from,
    join_lookup,
    join_nulls_equal,
    present_in,
    with_presence,
)
from tests.support import multiset, get_physical_plan, collect_rows

# Lower the thresholds so Spark plans a few hundred KB as it would hundreds of GB by default.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = spark.sql("VALUES (1), (2), (NULL) AS (key)")
    right_df = spark.sql("VALUES (1, 'a'), (1, 'b'), (NULL, 'c') AS (key, tag)")
    non_null_key_rows = (1, "a"), (1, "b"), (2, None)

    assert collect_rows(
        join_nulls_equal(left_df, right_df, ["key"], "left")
    ) == multiset(*non_null_key_rows, (None, "c"))
    assert collect_rows(join_lookup(left_df, right_df, ["key"], "left")) == multiset(
        *non_null_key_rows, (None, None)
    )
    assert collect_rows(present_in(left_df, right_df, ["key"])) == multiset(1)
    assert collect_rows(absent_from(left_df, right_df, ["key"])) == multiset(2, None)
    assert collect_rows(with_presence(left_df, right_df, ["key"], "found")) == multiset(
        (1, True), (2, False), (None, False)
    )


@pytest.mark.parametrize(
    "join", [join_nulls_equal, join_lookup, present_in, absent_from]
)
def test_skew_join_optimisation_applies_between_aggregations(spark, join):
    session = spark.newSession()
    for setting, value in SMALL_CLUSTER_CONF.items():
        session.conf.set(setting, value)
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 2000) AS key", "xxhash64(id) AS value"
    )
    key_counts_df = skewed_df.where("key < 1000").groupBy("key").count()
    result_df = (
        join(skewed_df, key_counts_df, ["key"]).groupBy("key").agg(F.max("value"))
    )

    assert len(result_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(result_df)
