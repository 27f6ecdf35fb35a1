"""Test helpers and builders for small landing tables. All names, titles and payloads are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from urllib.parse import quote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from houselights.domain import EVENT_URL
from houselights.functions.times import datetime_to_epoch_micros
from houselights.sources.schemas import LANDING_SCHEMAS, OPTIONAL_INPUTS
from houselights.sources.workspace import Workspace

_ids = count(1)


@cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(LANDING_SCHEMAS[table]))


class PipelineHarness:
    """A test landing directory and store. Required tables start empty; optional ones are absent."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.data = base_dir / "data"
        self.store = base_dir / "store"
        for table in LANDING_SCHEMAS.keys() - OPTIONAL_INPUTS:
            (self.data / f"{table}.parquet").mkdir(parents=True)

    def land(self, **tables):
        """Append a Parquet file to each given landing table. Omitted columns are null."""
        for table, rows in tables.items():
            table_dir = self.data / f"{table}.parquet"
            table_dir.mkdir(exist_ok=True)
            arrow_table = pa.Table.from_pylist(list(rows), _arrow_schema(table))
            pq.write_table(arrow_table, table_dir / f"{next(_ids):08}.parquet")
        return self

    def run(self, job, *args, **kwargs):
        """Run a job against the landing tables and the store."""
        kwargs.setdefault("store_dir", str(self.store))
        return job(self.spark, str(self.data), *args, **kwargs)

    @property
    def work(self):
        return Workspace(self.spark, str(self.data), str(self.store))

    def stored(self, name):
        """Read a Parquet table from the store."""
        return self.spark.read.parquet(str(self.store / name))

    def files(self, name):
        """Return the data file paths of a table in the store."""
        return set((self.store / name).rglob("part-*"))


def collect_rows(df, *columns):
    """Collect rows into a multiset of tuples, or of scalars for a single column."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return Counter(tuple(row) if len(row) > 1 else row[0] for row in rows)


def multiset(*items):
    """Build a multiset to compare with the result of :func:`collect_rows`."""
    return Counter(items)


def get_physical_plan(df):
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage in the block."""
    sc = spark.sparkContext
    tag = f"block-{next(_ids)}"
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query over the landing tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"memory_limit": "2GB"}) as conn:
        for table in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        return conn.sql(query).to_arrow_table()


def normalize_arrow_rows(table):
    """Return Arrow rows as a multiset, rounding floats as sums and means depend on summation order."""
    columns = [column.to_pylist() for column in table.columns]
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in zip(*columns, strict=True)
    )


def at(iso_string):
    return datetime.fromisoformat(iso_string)


def timestamp_at_hour(hours):
    """Return the timestamp the given number of hours after 2024-10-01 00:00."""
    return datetime(2024, 10, 1) + timedelta(hours=hours)


def to_epoch_nanos(iso_string):
    return datetime_to_epoch_micros(at(iso_string)) * 1000


def _serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def event(performance_id, start, title="Tides", **overrides):
    return {
        "venue_id": 1,
        "production_id": 10,
        "performance_id": performance_id,
        "event_type": "event",
        "title": title,
        "location_name": "Main Stage",
        "timestamp_ns": start and to_epoch_nanos(start),
        **overrides,
    }


def production(title, production_id, day, time_of_day, performance_id, **overrides):
    partition_path = f"title={title}/productionId={production_id}/date={day}/time={quote(time_of_day)}"
    path = f"{partition_path}/performanceId={performance_id}/0.parquet"
    return {"venue_id": 1, "file_path": path, **overrides}


def cast(performance_id, artist_name, role_name="Lead", **overrides):
    return {
        "performance_id": performance_id,
        "venue_id": 1,
        "role_name": role_name,
        "artist_name": artist_name,
        "is_replacing": False,
        "source_url": "https://tickets.example/",
        **overrides,
    }


def payload(payload_type, body, fetched=0, **overrides):
    return {
        "payload_id": next(_ids),
        "venue_id": 1,
        "payload_type": payload_type,
        "fetched_at": timestamp_at_hour(fetched),
        "body": _serialize_body(body),
        **overrides,
    }


def make_calendar_entry(production_id, title, *dates, locations=("1",), **attributes):
    """Build a calendar entry with the slug ``p<production_id>``."""
    performances = [{"date": date, "performanceType": "standard"} for date in dates]
    base_attributes = {
        "title": title,
        "slug": f"p{production_id}",
        "performances": performances,
    }
    return {
        "type": "event",
        "id": production_id,
        "attributes": base_attributes | attributes,
        "relationships": {
            "locations": {
                "data": [
                    {"id": location_id, "type": "locations"}
                    for location_id in locations
                ]
            },
            "tags": {"data": [{"id": "opera", "type": "tags"}]},
        },
    }


def calendar(*entries, **overrides):
    location_names = {"1": "Main Stage", "2": "Studio"}
    included = [
        {"type": "locations", "id": location_id, "attributes": {"title": name}}
        for location_id, name in location_names.items()
    ]
    return payload("events", {"data": entries, "included": included}, **overrides)


def make_cast_payload(performance_id, *members, **overrides):
    """Build a cast payload from (entry ID, name, role) tuples."""
    included = [
        {
            "type": "accountCast",
            "id": entry_id,
            "attributes": {"name": name, "role": role},
        }
        for entry_id, name, role in members
    ]
    body = {"data": [{"id": str(performance_id)}], "included": included}
    return payload("cast", body, performance_id=performance_id, **overrides)


def page(kind, url, html, fetched=0):
    return {
        "page_id": next(_ids),
        "venue_id": 1,
        "page_kind": kind,
        "page_url": url,
        "fetched_at": timestamp_at_hour(fetched),
        "html": html,
    }


def make_cast_list_url(performance_id):
    return f"{EVENT_URL}72/tides/cast-list/{performance_id}"


def index(*performance_ids):
    items = "".join(
        f'<li><a href="{make_cast_list_url(perf_id)}">Cast</a>'
        for perf_id in performance_ids
    )
    return f"<ul>{items}</ul>"


def section(role, name):
    cells = f'<div class="cast-role">{role}</div><div class="cast-name">{name}</div>'
    return f'<div class="cast-section">{cells}</div>'


def make_state_script(*activities):
    """Build a script tag that embeds (activity ID, date) pairs as the initial page state."""
    state = {
        "activities": [
            {"id": activity_id, "date": date} for activity_id, date in activities
        ]
    }
    return f'<script>__INITIAL_STATE__="{quote(json.dumps(state), safe="+")}"</script>'


def make_production_page(production_id, *activities):
    return page(
        "production",
        f"{EVENT_URL}p{production_id}-dates",
        make_state_script(*activities),
    )


def document(name, body, written=0, venue_id=1):
    return {
        "doc_id": next(_ids),
        "venue_id": venue_id,
        "doc_name": name,
        "written_at": timestamp_at_hour(written),
        "body": _serialize_body(body),
    }


def make_request(request_id, performance_ref, **overrides):
    return {
        "request_id": request_id,
        "venue_id": 1,
        "requested_at": timestamp_at_hour(0),
        "task_name": "seats",
        "performance_ref": performance_ref,
        **overrides,
    }


def make_visit(viewer_id, seen_minute):
    return {"viewer_id": viewer_id, "venue_id": 1, "seen_minute": seen_minute}


def seat(seat_id, status=0, polled=0, **overrides):
    """Build a seat poll row for seat ``A<seat_id>`` in zone 1."""
    return {
        "performance_id": 1,
        "polled_at": timestamp_at_hour(polled),
        "venue_id": 1,
        "seat_id": seat_id,
        "section_id": 1,
        "seat_row": "A",
        "seat_number": str(seat_id),
        "screen_id": 1,
        "zone_id": 1,
        "seat_status_id": status,
        **overrides,
    }


def price(amount_gbp, zone_id=1, polled=0, **overrides):
    return {
        "performance_id": 1,
        "polled_at": timestamp_at_hour(polled),
        "zone_id": zone_id,
        "price": amount_gbp,
        "is_enabled": True,
        **overrides,
    }


def zone(name, zone_id=1, polled=0):
    info = {
        "description": name,
        "zone_group": {"id": zone_id, "alias_description": name},
    }
    return {
        "performance_id": 1,
        "polled_at": timestamp_at_hour(polled),
        "zone_id": zone_id,
        "zone_info": info,
    }


def mark(mark_id, zone_name, cx="1", cy="2"):
    return {
        "venue_id": 1,
        "mark_id": mark_id,
        "zone_name": zone_name,
        "cx": cx,
        "cy": cy,
    }
