"""Flatten nested calendar payloads into events and detect changes between consecutive payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_date,
)

from houselights.domain import EVENT_URL
from houselights.functions.text import whole_number
from houselights.functions.times import (
    date_label,
    local_date,
    local_time,
    parse_instant,
    to_epoch_nanos,
)
from houselights.operators.keyed import first_per_key
from houselights.operators.series import with_running_aggregates
from houselights.plans.landing.screening import (
    read_latest_valid_payloads,
    validate_payloads,
)
from houselights.sources.payloads import (
    entries,
    included,
    filter_by_type,
    select_valid_payloads,
    with_verdict,
)
from houselights.sources.workspace import Workspace

EVENT_KEY = ["venue_id", "event_type", "production_id", "location_name", "starts_utc"]

# The order in which a payload lists its events.
LISTING_ORDER = ["entry_no", "performance_no", "location_no"]


def explode_event_listings(parsed: DataFrame) -> DataFrame:
    """Explode parsed calendars to one row per performance and location, keeping duplicates.

    Cancelled entries, non-numeric production ids and invalid dates are dropped. An entry without
    locations gets a single null location.
    """
    locations = F.filter(included("events"), lambda item: item["type"] == "locations")
    lookup_columns = {
        "place_ids": locations["id"],
        "place_names": locations["attributes"]["title"],
    }
    with_lookup = parsed.withColumns(lookup_columns)
    location_name = expr(
        "get(place_names, int(array_position(place_ids, location_id)) - 1)"
    )
    return (
        entries(
            with_lookup,
            "events",
            ["payload_id", "venue_id", "fetched_at", *lookup_columns],
        )
        .withColumn("production_id", whole_number("production_id"))
        .where("production_id IS NOT NULL AND is_cancelled IS NOT TRUE")
        .select(
            "*",
            posexplode_outer("locations.data.id").alias("location_no", "location_id"),
        )
        .withColumn("location_name", location_name)
        .select("*", posexplode("performances").alias("performance_no", "performance"))
        .withColumns(
            {
                "performance_type": col("performance.performanceType"),
                "starts_utc": parse_instant("performance.date"),
            }
        )
        .where("starts_utc IS NOT NULL")
        .drop(
            *lookup_columns, "locations", "performances", "performance", "is_cancelled"
        )
    )


def build_calendar_events(parsed: DataFrame) -> DataFrame:
    """Build deduplicated events with local times and URLs from one parsed payload per venue."""
    events = first_per_key(
        explode_event_listings(parsed), EVENT_KEY, LISTING_ORDER
    ).drop(*LISTING_ORDER)
    return events.withColumns(
        {
            "local_date": local_date("starts_utc"),
            "local_time": local_time("starts_utc"),
            "day_name": date_label(local_date("starts_utc"), "EEEE"),
            "timestamp_ns": to_epoch_nanos("starts_utc"),
            "event_url": concat(lit(EVENT_URL), "slug", lit("-dates")),
        }
    )


def read_latest_calendars(
    work: Workspace, payloads: DataFrame | None = None
) -> DataFrame:
    """Read and parse each venue's latest valid calendar, reporting invalid payloads."""
    return read_latest_valid_payloads(work, "events", "venue_id", payloads)


def read_latest_calendar_events(
    work: Workspace, payloads: DataFrame | None = None
) -> DataFrame:
    """Return the events in the calendars from :func:`read_latest_calendars`."""
    return build_calendar_events(read_latest_calendars(work, payloads))


def _pair_consecutive_payloads(headers: DataFrame) -> DataFrame:
    """Return two rows for each pair of consecutive payloads of a venue, keyed by ``later_id``.

    ``is_later`` is true for the later payload of the pair and false for the earlier one.
    """
    aggregates = {"previous": (F.max, struct("fetched_at", "payload_id"))}
    with_previous = with_running_aggregates(
        headers,
        ["venue_id"],
        ["fetched_at", "payload_id"],
        to_date("fetched_at"),
        earlier=aggregates,
    )
    return with_previous.where("previous IS NOT NULL").selectExpr(
        "payload_id AS later_id",
        "stack(2, payload_id, true, previous.payload_id, false) AS (payload_id, is_later)",
    )


def diff_calendars(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the performances added, removed or retitled in each parsed calendar.

    Payloads are ordered using their `headers`, which avoids parsing them just to sort them.
    """
    performance_key = ["venue_id", "production_id", "starts_utc"]
    events = first_per_key(
        explode_event_listings(parsed), ["payload_id", *EVENT_KEY], LISTING_ORDER
    )
    comparisons = (
        events.join(_pair_consecutive_payloads(headers), "payload_id")
        .groupBy("later_id", *performance_key)
        .agg(
            expr("bool_or(NOT is_later) AS was_listed"),
            expr("bool_or(is_later) AS is_listed"),
            expr("min(title) FILTER (WHERE NOT is_later) AS old_title"),
            expr("min(title) FILTER (WHERE is_later) AS new_title"),
        )
    )
    change_kind = """CASE WHEN NOT was_listed THEN 'added' WHEN NOT is_listed THEN 'removed'
        WHEN old_title IS DISTINCT FROM new_title THEN 'retitled' END"""
    return comparisons.selectExpr(
        "later_id AS payload_id",
        "production_id",
        "starts_utc",
        "venue_id",
        f"{change_kind} AS change_kind",
        "old_title",
        "new_title",
    ).where("change_kind IS NOT NULL")


def events_normalise(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Flatten each venue's latest valid calendar into one row per performance and location."""
    return read_latest_calendar_events(Workspace(spark, data_dir, **settings)).select(
        *EVENT_KEY,
        "title",
        "slug",
        "performance_type",
        "local_date",
        "local_time",
        "day_name",
        "event_url",
    )


def listing_changes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build a change log from each venue's consecutive calendars.

    A cancellation appears as a removal, and a rescheduled performance as a removal and an addition.
    """
    work = Workspace(spark, data_dir, **settings)
    parsed = select_valid_payloads(
        with_verdict(filter_by_type(work.landed("api_payloads"), "events"))
    )
    return diff_calendars(parsed, validate_payloads(work, "events"))
