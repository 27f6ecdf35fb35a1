"""Dashboard lookups for a performance: its heading, details and previous/next links."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    substring,
    to_date,
)

from houselights.domain import BOOKING_URL, SEAT_MAP_URL, SETTLING_PERIOD
from houselights.functions.text import DIGITS, matches, whole_number
from houselights.functions.times import (
    date_label,
    local_date,
    local_time,
    to_local,
    twelve_hour_text,
)
from houselights.operators.joins import join_lookup
from houselights.operators.keyed import first_per_key, to_sort_keys
from houselights.operators.series import with_neighbours
from houselights.plans.events.selection import read_current_events, starts_at_or_after
from houselights.plans.tasks.requests import read_seats_requests
from houselights.sources.workspace import Workspace

_ID_OR_LIST_PATTERN = rf"{DIGITS}|\[ *{DIGITS}(?: *, *{DIGITS})*+ *\]"


def link_adjacent_performances(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return recent and upcoming performances with the previous and next ids by venue and title."""
    performances = (
        events.where(starts_at_or_after(as_of - SETTLING_PERIOD))
        .dropna(subset=["title", "performance_id"])
        .groupBy("venue_id", "title", "performance_id")
        .agg(F.min(to_local("starts_utc")).alias("starts_local"))
    )
    linked = with_neighbours(
        performances,
        ["venue_id", "title"],
        ["starts_local", "performance_id"],
        to_date("starts_local"),
    )
    label = concat(
        date_label("starts_local", "EEE MMMM d, "), twelve_hour_text("starts_local")
    )
    return linked.select(
        *performances.columns,
        col("previous.performance_id").alias("previous_id"),
        col("next.performance_id").alias("next_id"),
        label.alias("date_label"),
    )


def look_up_performances(requests: DataFrame, productions: DataFrame) -> DataFrame:
    """Look up each requested performance's title, date and time, ignoring leading zeros in ids."""
    numeric_ids = regexp_extract_all("performance_ref", lit("[0-9]+"), 0).cast(
        "array<bigint>"
    )
    requested_ids = requests.where(
        matches("performance_ref", _ID_OR_LIST_PATTERN)
    ).select("request_id", explode(array_distinct(numeric_ids)).alias("number"))
    detail_columns = ["performance_id", "title", "local_date", "local_time"]
    lookup = productions.select(
        whole_number("performance_id").alias("number"), *detail_columns
    ).distinct()
    sort_keys = to_sort_keys(["local_date", "local_time", "performance_id", "title"])
    return requested_ids.join(lookup, "number").select(
        "request_id",
        row_number()
        .over(Window.partitionBy("request_id").orderBy(*sort_keys))
        .alias("line_no"),
        *detail_columns,
        date_label("local_date", "MMM d, yyyy").alias("date_label"),
    )


def build_performance_cards(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Build a heading with booking links for each request for a single performance id."""
    earliest_events = first_per_key(events, ["performance_id"], ["starts_utc", "title"])
    lookup = earliest_events.withColumn("performance_ref", col("performance_id"))
    card_columns = {
        "date_label": date_label(local_date("starts_utc"), "EEEE, MMMM d, yyyy"),
        "time_label": substring(local_time("starts_utc"), 1, 5),
        "booking_url": concat(lit(BOOKING_URL), "performance_id"),
        "seat_map_url": concat(lit(SEAT_MAP_URL), "performance_id"),
    }
    return (
        requests.where(matches("performance_ref", DIGITS))
        .transform(join_lookup, lookup, ["performance_ref"], "left")
        .withColumns(card_columns)
        .select(
            "request_id",
            isnotnull("performance_id").alias("is_found"),
            "title",
            *card_columns,
        )
    )


def performance_prev_next(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Link the performances of each title for previous/next navigation."""
    work = Workspace(spark, data_dir, **settings)
    return link_adjacent_performances(read_current_events(work), work.as_of)


def performance_info_lookup(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Look up each requested performance, or list of performances, in the productions table."""
    work = Workspace(spark, data_dir, **settings)
    return look_up_performances(read_seats_requests(work), work.productions.read())


def performance_card_lookup(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build the dashboard's heading for each requested performance."""
    work = Workspace(spark, data_dir, **settings)
    return build_performance_cards(read_seats_requests(work), work.events.read())
