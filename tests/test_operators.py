"""Tests for the generic operators, mostly against Python on random rows with nulls and duplicates."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, hour, lit, try_to_date

from houselights.functions.times import parse_date
from houselights.operators import bitsets, keyed, series
from houselights.operators.filters import select_where
from houselights.operators.runs import (
    collapse_runs,
    find_consecutive_blocks,
    drop_alternate_consecutive,
)
from houselights.operators.schema import (
    SchemaError,
    enforce_schema,
    count_conversion_failures,
    raise_on_failures,
)
from houselights.operators.skew import drop_nearby_repeats, hot_rows
from tests.support import at, multiset, timestamp_at_hour, collect_rows


@pytest.fixture(scope="module")
def histories():
    """Return sorted (time, value) pairs per key. Key 1 is skewed; key 5 has multi-hour runs."""
    rng = random.Random(1)
    long_runs = [
        (timestamp_at_hour(number / 2), None if number < 9 else 1)
        for number in range(14)
    ]
    return {5: long_runs} | {
        key: [
            (timestamp_at_hour(minute / 60), rng.choice([0, 0, 0, 1, None]))
            for minute in sorted(rng.sample(range(400), size))
        ]
        for key, size in ((1, 150), (2, 20), (3, 1), (None, 5))
    }


@pytest.fixture(scope="module")
def observations(spark, histories):
    rows = [(key, *record) for key, history in histories.items() for record in history]
    return spark.createDataFrame(
        rows + rows[::3], "key int, time timestamp_ntz, value int"
    )


@pytest.fixture(
    params=[1000, 100, 0], ids=["no key hot", "one key hot", "all keys hot"]
)
def hot(request, observations):
    return hot_rows(observations, ["key"], limit=request.param)


def test_hot_rows_matches_only_skewed_keys(observations):
    assert hot_rows(observations, ["key"]) is None
    assert set(
        collect_rows(observations.where(hot_rows(observations, ["key"], 100)), "key")
    ) == {1}


def test_drop_nearby_repeats_keeps_one_row_per_key_and_partition(spark):
    duplicates_df = spark.range(1000, numPartitions=2).selectExpr(
        "id", "nullif(id % 2, 1) AS key"
    )
    assert collect_rows(drop_nearby_repeats(duplicates_df, "key"), "id") == multiset(
        0, 1, 500, 501
    )


def test_bitsets_round_trip_arbitrary_ids(spark):
    ids = [*range(-70, 130), 10**12, 2**63 - 1, -(2**63)]
    rows = [(key, number) for key in (1, None) for number in ids] + [(2, 1)]
    df = spark.createDataFrame(rows * 2, "key int, id bigint")
    is_even = expr("IF(id % 2 = 0, true, NULL)")
    packed_df = bitsets.pack(df, ["key"], "id", {"every": lit(True), "even": is_even})
    duplicates_df = packed_df.drop("even").union(packed_df.drop("even"))

    assert collect_rows(
        bitsets.unpack(bitsets.merge(duplicates_df, "every"), "every", "id")
    ) == multiset(*rows)
    even_count = sum(number % 2 == 0 for number in ids)
    assert collect_rows(
        packed_df.groupBy("key").agg(bitsets.set_size("even"))
    ) == multiset((1, even_count), (None, even_count), (2, 0))


def test_collapse_runs(observations, histories, hot):
    expected = Counter()
    for key, history in histories.items():
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(history, lambda record: record[1])
        ]
        padded = [(None, [None]), *runs, (None, [None])]
        for prev_run, (value, times), next_run in zip(
            padded, runs, padded[2:], strict=False
        ):
            neighbours = prev_run[0], prev_run[1][-1], next_run[0], next_run[1][0]
            expected[key, value, times[0], times[-1], len(times), *neighbours] += 1

    assert (
        collect_rows(collapse_runs(observations, ["key"], "time", "value", hot))
        == expected
    )


def test_with_next_observation(observations, histories, hot):
    expected = Counter(
        (key, *record, *next_record)
        for key, history in histories.items()
        for record, next_record in zip(
            history, [*history[1:], (None, None)], strict=True
        )
    )
    result_df = series.with_next_observation(observations, ["key"], "time", hot)
    assert (
        collect_rows(result_df, "key", "time", "value", "next.time", "next.value")
        == expected
    )


def test_row_numbers_continue_across_slices(observations, histories):
    numbered_df = series.with_row_number(
        observations.distinct(), ["key"], ["time"], hour("time"), "place"
    )
    assert collect_rows(numbered_df, "key", "time", "place") == Counter(
        (key, time, row_number)
        for key, history in histories.items()
        for row_number, (time, _) in enumerate(history, 1)
    )


def test_as_of_join(spark, observations, histories):
    probe_times = [timestamp_at_hour(minute / 60) for minute in range(-5, 600, 7)]
    probes = [(key, as_of) for key in (1, 2, 3, 4, None) for as_of in probe_times] * 2
    probes_df = spark.createDataFrame(
        [*probes, (1, None)], "key int, asked timestamp_ntz"
    )

    def get_latest_time(key, as_of):
        return max(
            (time for time, _ in histories.get(key, []) if key and time <= as_of),
            default=None,
        )

    expected = multiset(
        *[(*probe, get_latest_time(*probe)) for probe in probes], (1, None, None)
    )
    assert (
        collect_rows(
            series.as_of_join(probes_df, observations, ["key"], "asked", "time")
        )
        == expected
    )


@pytest.mark.parametrize("width", [1, 4, 4096])
def test_consecutive_blocks_continue_across_slices(spark, width):
    numbers = sorted(random.Random(7).sample(range(200), 160)) + [
        10**18 - 2,
        10**18 - 1,
    ]
    blocks = [
        [number for _, number in block]
        for _, block in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0])
    ]
    rows = [(key, number, 2) for key in ("a", None) for number in numbers]
    df = spark.createDataFrame(rows, "key string, n bigint, price int")

    assert collect_rows(
        find_consecutive_blocks(df, ["key"], "n", "price", width)
    ) == Counter(
        (key, block[0], block[-1], len(block), 2 * len(block))
        for key in ("a", None)
        for block in blocks
    )


def test_drop_alternate_consecutive_matches_greedy_descending_scan(spark):
    rng = random.Random(2)
    groups = [
        [5, 4, 3, 2],
        *[sorted(rng.sample(range(14), 8), reverse=True) for _ in range(100)],
    ]
    expected = []
    for key, numbers in enumerate(groups):
        for number in numbers:
            if expected[-1:] != [(key, number + 1)]:
                expected.append((key, number))

    rows = [(key, number) for key, numbers in enumerate(groups) for number in numbers]
    result_df = drop_alternate_consecutive(
        spark.createDataFrame(rows, "key int, n int"), ["key"], "n"
    )
    assert collect_rows(result_df) == multiset(*expected)


def test_first_per_key_sorts_nulls_last_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 9), (1, 3), (None, 2), (None, 1), (2, None)], "key int, n int"
    )
    assert collect_rows(keyed.first_per_key(df, ["key"], ["n"])) == multiset(
        (1, 3), (None, 1), (2, None)
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (None, [1, 2, 3]),
        ([("name", "!=", "a_b")], [2]),
        ([("name", "not in", [])], [1, 2]),
        ([("n", ">", 1), ("n", "<=", 2)], [2]),
        ({"name": "c"}, [2]),
        ({"name": ["c", "a_b"], "n": 1}, [1]),
        ({"name": []}, []),
    ],
)
def test_filters(spark, filters, expected):
    df = spark.sql("VALUES (1, 'a_b'), (2, 'c'), (3, NULL) AS (n, name)")
    assert collect_rows(select_where(df, filters, ["n"])) == multiset(*expected)


def test_filters_by_dataframe_and_replaces_underscores_only_in_filtered_columns(spark):
    df = spark.sql("VALUES ('x_y', 'a_b'), ('z', 'c'), ('z', NULL) AS (other, name)")
    names_df = spark.sql("VALUES ('a_b'), ('a_b'), (NULL)")
    assert collect_rows(
        select_where(df, [("name", "in", names_df)], spaced=True)
    ) == multiset(("x_y", "a b"))
    assert collect_rows(select_where(df, [("name", "not in", names_df)])) == multiset(
        ("z", "c")
    )
    with pytest.raises(ValueError, match="like"):
        select_where(df, [("name", "like", "a%")])


def test_enforce_schema_supports_all_rule_types(spark):
    df = spark.sql(
        """VALUES ('1', 'Slips', '2024-01-02'), ('x', 'Pit', '03/01/2024'), (NULL, NULL, '?')
        AS (n, zone, day)"""
    )
    rules = {
        "n": "int",
        "zone": {"Slips": "Upper"},
        "day": [parse_date, lambda value: try_to_date(value, "dd/MM/yyyy")],
        "absent": "bigint",
    }
    typed_df = enforce_schema(df, rules)
    failure_counts_df = count_conversion_failures(typed_df, rules)

    assert collect_rows(typed_df, *rules) == multiset(
        (1, "Upper", at("2024-01-02").date(), None),
        (None, "Pit", at("2024-01-03").date(), None),
        (None,) * 4,
    )
    assert dict(failure_counts_df.collect()) == {
        "n": 1,
        "zone": 0,
        "day": 1,
        "absent": 0,
    }
    with pytest.raises(SchemaError, match="'day': 1"):
        raise_on_failures(failure_counts_df)
