"""End-to-end processing of seats calls, from a request to its performance's stored hall map.

Each call uses the latest poll at or before its request time, with its own status filter. Each
performance keeps the map of its latest successful call, regardless of processing order or batching.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct

from houselights.domain import FREE
from houselights.functions.text import parse_canonical_int, whole_number
from houselights.operators.joins import join_lookup, present_in, with_presence
from houselights.operators.keyed import first_per_key, latest_per_key
from houselights.operators.series import as_of_join
from houselights.plans.seats.hall import (
    stored_labels,
    stored_positions,
    stored_statuses,
    view_url,
)
from houselights.plans.seats.hall_map import (
    mapped_seats,
    build_price_bands,
    build_stage_outlines,
)
from houselights.plans.seats.polls import PERFORMANCE_SEAT_KEY, POLL_KEY
from houselights.plans.seats.priced import (
    Responses,
    count_dropped_seats,
    build_priced_seats,
    with_status,
)
from houselights.plans.seats.zones import summarise_performance_zones
from houselights.plans.tasks.requests import (
    read_seats_calls,
    build_single_call,
    with_available_statuses,
)
from houselights.session import run_in_parallel, materialise
from houselights.sources.layouts import PERFORMANCE_BUCKET
from houselights.sources.tables import Table
from houselights.sources.workspace import Workspace

_PERFORMANCE_KEY = ["performance_id"]
_CALL_ORDER = ["requested_at", "request_id"]
_DETAIL_COLUMNS = ["title", "local_date", "local_time"]


class HallMaps(NamedTuple):
    """All that calls give, by performance. Each part is stored as ``served_maps/<part>``.

    Attributes:
        details: The call that made the map, its poll, and the performance's title, date and time.
        seats: Each seat with its place, price, status, colour, symbol and ``view_url``.
        prices: The poll's price rows.
        zones: The poll's zones.
        legend: The price bands.
        stage: The outline of the stage.
        labels: The row labels of the hall.
    """

    details: DataFrame
    seats: DataFrame
    prices: DataFrame
    zones: DataFrame
    legend: DataFrame
    stage: DataFrame
    labels: DataFrame

    def store(self, work: Workspace) -> None:
        """Replace these performances' stored maps, except those written by a later call.

        The details are written first, so after an interruption an older call cannot be mistaken
        for the latest, and retrying the same call completes its map.
        """

        def get_table(name: str) -> Table:
            schema = getattr(self, name).schema
            return work.table(
                f"served_maps/{name}", schema, partition_by=[PERFORMANCE_BUCKET]
            )

        call_order = struct(*_CALL_ORDER)
        stored_calls = (
            get_table("details")
            .read()
            .select(*_PERFORMANCE_KEY, call_order.alias("stored"))
        )
        joined_calls = self.details.join(stored_calls, _PERFORMANCE_KEY, "left")
        should_replace = isnull("stored") | (call_order >= col("stored"))
        keys_to_replace = materialise(
            joined_calls.where(should_replace).select(*_PERFORMANCE_KEY)
        )

        def replace_rows(name: str) -> None:
            get_table(name).replace(
                present_in(getattr(self, name), keys_to_replace, _PERFORMANCE_KEY),
                keys_to_replace,
            )

        replace_rows("details")
        run_in_parallel(
            work.spark, *[partial(replace_rows, name) for name in self._fields[1:]]
        )


def with_polls(
    calls: DataFrame, responses: Responses, positions: DataFrame
) -> DataFrame:
    """Add each call's ``polled_at``, and its ``failure``: ``no_poll``, ``no_seats`` or null."""
    polls = materialise(responses.seats.select(*POLL_KEY).distinct())
    calls_with_polls = materialise(
        as_of_join(calls, polls, _PERFORMANCE_KEY, "requested_at", "polled_at")
    )
    matched_responses = responses.of_polls(
        calls_with_polls.select(*POLL_KEY).distinct()
    )
    polls_with_seats = count_dropped_seats(matched_responses, positions).where(
        "kept > 0"
    )
    failure_sql = "CASE WHEN polled_at IS NULL THEN 'no_poll' WHEN NOT has_seats THEN 'no_seats' END"
    return with_presence(
        calls_with_polls, polls_with_seats, POLL_KEY, "has_seats"
    ).selectExpr(*calls_with_polls.columns, f"{failure_sql} AS failure")


def with_details(calls: DataFrame, productions: DataFrame) -> DataFrame:
    """Add the title, date and time from each performance's earliest row in `productions`."""
    details = productions.select(
        whole_number("performance_id").alias("performance_id"),
        col("performance_id").alias("written_id"),
        *_DETAIL_COLUMNS,
    )
    first_details = first_per_key(
        details, _PERFORMANCE_KEY, ["local_date", "local_time", "written_id", "title"]
    )
    return join_lookup(
        calls, first_details.drop("written_id"), _PERFORMANCE_KEY, "left"
    )


def serve_calls(work: Workspace, calls: DataFrame) -> HallMaps:
    """Store and return the map of each performance's latest successful call; report failures."""
    calls = materialise(
        with_available_statuses(calls).select(
            parse_canonical_int("performance_id").alias("performance_id"),
            *_CALL_ORDER,
            "available_statuses",
        )
    )
    # For a single call, this range predicate lets the scans skip all other performances' polls.
    in_requested_range = col("performance_id").between(
        *calls.agg(F.min("performance_id"), F.max("performance_id")).first()
    )
    responses = Responses(
        *[df.where(in_requested_range) for df in Responses.landed(work)]
    )
    loaders = [
        partial(loader, work)
        for loader in (stored_positions, stored_statuses, stored_labels)
    ]
    positions, statuses, labels = run_in_parallel(work.spark, *loaders)

    checked_calls = materialise(with_polls(calls, responses, positions))
    work.report(
        "failed_calls",
        checked_calls.where("failure IS NOT NULL").drop("available_statuses"),
    )
    latest_calls = latest_per_key(
        checked_calls.where("failure IS NULL"), _PERFORMANCE_KEY, *_CALL_ORDER
    )
    details = materialise(
        with_details(latest_calls.drop("failure"), work.productions.read())
    )

    matched_responses = responses.of_polls(details.select(*POLL_KEY))
    matched_responses = Responses(
        matched_responses.seats.select("*", view_url()),
        *map(materialise, matched_responses[1:]),
    )
    legend = build_price_bands(matched_responses.prices)
    is_available = expr("array_contains(available_statuses, seat_status_id)")
    seats = materialise(
        build_priced_seats(matched_responses, positions, keep=["view_url"])
        .transform(
            join_lookup, details.select(*POLL_KEY, "available_statuses"), POLL_KEY
        )
        .transform(with_status, statuses, is_available)
        .transform(mapped_seats, legend, col("is_available"))
        .drop("available_statuses")
    )
    maps = HallMaps(
        details,
        seats,
        matched_responses.prices.distinct(),
        summarise_performance_zones(matched_responses.listings),
        legend,
        build_stage_outlines(seats),
        seats.select(*_PERFORMANCE_KEY, "venue_id").distinct().join(labels, "venue_id"),
    )
    maps.store(work)
    return maps


def seats_calls_publish(
    spark: SparkSession,
    data_dir: str,
    performance_ref: str | None = None,
    venue_id: int | None = None,
    available_statuses: Collection[int] = (FREE,),
    **settings,
) -> DataFrame:
    """Serve all landed seats calls, or the one for `performance_ref`, and return the maps' seats.

    Each map is stored with its details, prices, zones, legend, stage and row labels. A call without
    a poll or without priced seats is reported and does not modify any map.
    """
    work = Workspace(spark, data_dir, **settings)
    if performance_ref is None:
        calls = read_seats_calls(work)
    else:
        calls = build_single_call(
            work, performance_ref, venue_id, statuses=available_statuses
        )
    maps = serve_calls(work, calls)
    headings = maps.details.join(maps.stage, POLL_KEY, "left")
    return join_lookup(maps.seats, headings, POLL_KEY).selectExpr(
        *PERFORMANCE_SEAT_KEY,
        "request_id",
        "polled_at",
        *_DETAIL_COLUMNS,
        "seat_name",
        "zone_name",
        "status_label",
        "x",
        "y",
        "price_label",
        "colour_no",
        "middle_x AS stage_x",
        "label_y AS stage_y",
    )
