"""Create a fuzzed copy of the sample tables by injecting synthetic edge-case values.

Only the invariants the jobs rely on are preserved: required columns are non-null, landing IDs are
unique, and rows with the same poll and seat key are exact duplicates.
"""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from houselights.plans.seats.polls import POLL_KEY, POLL_SEAT_KEY, POLL_ZONE_KEY
from tests.support import to_epoch_nanos

REQUIRED_COLUMNS = {
    "seat_polls": [*POLL_SEAT_KEY, "venue_id"],
    "zone_prices": POLL_ZONE_KEY,
    "zone_listings": POLL_KEY,
    "seat_map_marks": ["venue_id"],
    "api_payloads": ["venue_id", "payload_type", "fetched_at"],
    "site_pages": ["venue_id", "page_kind", "page_url", "fetched_at"],
    "stored_events": ["venue_id", "production_id"],
    "stored_productions": ["venue_id", "file_path"],
    "stored_casts": ["venue_id", "performance_id", "is_replacing", "source_url"],
    "store_documents": ["venue_id", "doc_name", "written_at"],
    "seen_times": ["venue_id", "viewer_id"],
    "task_requests": ["venue_id", "requested_at"],
}
UNIQUE_KEY_COLUMNS = {"payload_id", "page_id", "doc_id", "request_id"}

EDGE_CASE_STRINGS = [
    *("", " ", "\n", "\r\n", "\xa0", "a\0b", "\u2028x", "\x1c x\x1f", "\uffff", "İ"),
    *("%", "%FF", "a+b", "..", "/", "=", r"\N", '"', "'", "__HIVE_DEFAULT_PARTITION__"),
    *("0", "007", "-1", "9" * 18, "9" * 19, "null", "[]", "[ 1 ,2]", "soonest_0"),
    *(
        "Text",
        "syos-",
        "Main Stage",
        "House Chorus ",
        "\N{PERFORMING ARTS}" * 25,
        "é" * 400,
    ),
]
VALUES_BY_TYPE = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.bool_(): [True, False],
    pa.int64(): [0, -1, 1, 4, 2**31, 10**18, 2**63 - 1, -(2**63)],
    pa.float64(): [*map(float, ("nan", "inf", "-inf")), -12.5, -0.5, 0.0, 10_000_000.5],
    pa.timestamp("us"): [
        datetime(1900, 1, 1),
        datetime(2024, 3, 31, 1, 30),
        datetime(2200, 1, 1),
    ],
}
EDGE_CASE_EPOCH_NANOS = [
    0,
    -500,
    -1501,
    499,
    500,
    2**62,
    -(2**62),
    to_epoch_nanos("2024-10-27 01:30"),
]
JSON_VALUES = [
    *(
        None,
        5,
        -1,
        2.5,
        True,
        False,
        "5",
        "true",
        [],
        {},
        [None],
        [[1]],
        {"data": None},
    ),
    *(
        "2024-10-27T01:30:00+01:00",
        "2024-10-27T01:30:00.123456Z",
        "2024-02-30T10:00:00Z",
    ),
]

# Fraction of values affected by each type of mutation.
MUTATION_RATE = 0.01


def _fuzz_json(value, rng):
    if rng.random() < MUTATION_RATE:
        return rng.choice(rng.choice([JSON_VALUES, JSON_VALUES, EDGE_CASE_STRINGS]))
    if isinstance(value, list):
        return [_fuzz_json(item, rng) for item in value]
    if isinstance(value, dict):
        retained_keys = [key for key in value if rng.random() > MUTATION_RATE]
        return {key: _fuzz_json(value[key], rng) for key in retained_keys}
    return value


def _fuzz_body(body, rng):
    try:
        return json.dumps(_fuzz_json(json.loads(body), rng), ensure_ascii=False)
    except ValueError:
        return body


def _fuzz_column(field, values, is_required, rng):
    if field.name in UNIQUE_KEY_COLUMNS:
        return values
    if field.name == "polled_at":
        # Shift whole polls consistently across tables. Per-row shifts would supersede every latest poll.
        replacements = dict(enumerate(VALUES_BY_TYPE[field.type]))
        return [replacements.get(value.second, value) for value in values]
    edge_cases = (
        EDGE_CASE_EPOCH_NANOS
        if field.name == "timestamp_ns"
        else VALUES_BY_TYPE.get(field.type, values)
    )
    value_pools = [edge_cases, values] if is_required else [edge_cases, values, [None]]
    fuzzed = [
        (
            rng.choice(rng.choice(value_pools))
            if rng.random() < MUTATION_RATE * len(value_pools)
            else value
        )
        for value in values
    ]
    if field.name == "body":
        return [body and _fuzz_body(body, rng) for body in fuzzed]
    return fuzzed


def fuzz_tables(source_dir: str, target_dir: Path, seed: int) -> None:
    """Copy the landing tables, injecting edge cases, resampled values, nulls and duplicate rows."""
    rng = random.Random(seed)
    for name, required_columns in REQUIRED_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        columns = [
            _fuzz_column(
                field,
                table[field.name].to_pylist(),
                field.name in required_columns,
                rng,
            )
            for field in table.schema
        ]
        rows = pa.table(columns, schema=table.schema).to_pylist()
        if name == "seat_polls":
            first_row_by_key = {}
            rows = [
                first_row_by_key.setdefault(tuple(map(row.get, POLL_SEAT_KEY)), row)
                for row in rows
            ]
        if UNIQUE_KEY_COLUMNS.isdisjoint(table.column_names):
            rows += rng.choices(rows, k=len(rows) // 20)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
