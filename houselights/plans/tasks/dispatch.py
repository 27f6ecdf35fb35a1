"""Entry point that validates each call, resolves its performance and routes it to a task."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from houselights.domain import FREE
from houselights.functions.text import whole_number
from houselights.operators.joins import join_lookup
from houselights.plans.seats.current import read_latest_responses
from houselights.plans.seats.polls import POLL_KEY
from houselights.plans.seats.priced import build_priced_seats
from houselights.plans.tasks.events_task import events_task_run
from houselights.plans.tasks.requests import (
    TaskRefused,
    route_requests,
    read_seats_calls,
    build_single_call,
    wanted_statuses,
)
from houselights.plans.tasks.seats_calls import serve_calls
from houselights.plans.tasks.seats_task import seats_task_run
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Workspace


def answer_requests(calls: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each accepted request's seat count and lowest price for its requested statuses.

    `inventory` holds the ``seats`` count and lowest ``price`` by status, for one poll per
    performance. Both results are null if the performance has no poll in `inventory`.
    """
    accepted_requests = calls.select(
        "request_id",
        "status_filter",
        whole_number("performance_id").alias("performance_id"),
    )
    return (
        join_lookup(
            accepted_requests,
            inventory.select(*POLL_KEY).distinct(),
            ["performance_id"],
            "left",
        )
        .transform(wanted_statuses)
        .transform(join_lookup, inventory, [*POLL_KEY, "seat_status_id"], "left")
        .groupBy("request_id", *POLL_KEY)
        .agg(
            expr(
                "IF(polled_at IS NULL, NULL, coalesce(sum(seats), 0)) AS seats_on_offer"
            ),
            F.min("price").alias("lowest_price"),
        )
    )


def run_task(
    spark: SparkSession,
    data_dir: str,
    task_name: str,
    performance_ref: str | None = None,
    venue_id: int | None = None,
    available_statuses: Collection[int] = (FREE,),
    **settings,
) -> DataFrame:
    """Run the ``events`` or ``seats`` task for one call, or raise :class:`TaskRefused`.

    `performance_ref` is an id, or ``soonest`` together with a `venue_id`. In `settings`, ``as_of``
    sets the reference time and ``save=False`` leaves the store unchanged. The seats task returns
    the seats from all of the performance's polls and replaces that performance's served map.
    """
    if task_name == "events":
        return events_task_run(spark, data_dir, **settings)
    if task_name != "seats":
        raise TaskRefused("unknown_task", task_name, performance_ref)
    work = Workspace(spark, data_dir, **settings)
    call = build_single_call(
        work, performance_ref, venue_id, statuses=available_statuses
    )
    (performance_id,) = call.select(whole_number("performance_id")).first()
    if performance_id is None:
        raise TaskRefused("bad_reference", task_name, performance_ref)
    serve_calls(work, call)
    return seats_task_run(
        spark, data_dir, available_statuses, performance_id, **settings
    )


def task_requests_dispatch(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Route all landed requests. Invalid ones get a rejection reason without failing the batch."""
    work = Workspace(spark, data_dir, **settings)
    routed_requests = route_requests(work, work.landed("task_requests"))
    return routed_requests.select("request_id", "venue_id", "outcome", "performance_id")


def seats_requests_answer(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the current available seat count and lowest price for all landed seats requests.

    Each performance's latest poll is priced once, regardless of how many viewers request it.
    """
    work = Workspace(spark, data_dir, **settings)

    def build_inventory() -> DataFrame:
        by_status = build_priced_seats(*read_latest_responses(work)).groupBy(
            *POLL_KEY, "seat_status_id"
        )
        return materialise(
            by_status.agg(count("price").alias("seats"), F.min("price").alias("price"))
        )

    return answer_requests(
        *run_in_parallel(spark, lambda: read_seats_calls(work), build_inventory)
    )
