"""Request parsing and task routing."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from houselights.domain import DASHBOARD_STATUSES, FREE
from houselights.functions.text import DIGITS, cast_if_matches, trim, whole_number
from houselights.operators.joins import join_lookup
from houselights.plans.events.soonest import build_soonest_lists, parse_soonest_count
from houselights.session import materialise
from houselights.sources.schemas import LANDING_SCHEMAS
from houselights.sources.workspace import Workspace

# A negated filter selects from status ids 0 to this value, inclusive.
MAX_STATUS_ID = 19


class TaskRefused(ValueError):
    """Raised when no task can run a call. ``reason`` is its :func:`route_requests` outcome."""

    def __init__(self, reason: str, task_name: str | None, performance_ref: str | None):
        super().__init__(
            f"{reason}: task {task_name!r}, performance {performance_ref!r}"
        )
        self.reason = reason


def read_seats_requests(work: Workspace) -> DataFrame:
    """Read the landed requests for the seats task."""
    return work.landed("task_requests").where("task_name = 'seats'")


def route_requests(work: Workspace, requests: DataFrame) -> DataFrame:
    """Add each request's routing ``outcome``, and the ``performance_id`` for the seats task.

    The outcome is ``run_events``, ``run_seats``, ``unknown_task``, ``bad_reference`` or
    ``list_refused``. Lists are rejected because the seats task handles one performance at a time.
    """
    soonest_by_venue = (
        build_soonest_lists(work, requests.where("task_name = 'seats'"))
        .groupBy("venue_id")
        .agg(count("*"), min_by("performance_id", "position_no"))
        .toDF("venue_id", "listed", "first_id")
    )
    outcome_sql = """CASE
        WHEN task_name = 'events' THEN 'run_events'
        WHEN task_name IS DISTINCT FROM 'seats' THEN 'unknown_task'
        WHEN startswith(performance_ref, '[') OR (wanted > 1 AND listed > 1) THEN 'list_refused'
        WHEN number IS NOT NULL OR (wanted > 0 AND listed > 0) THEN 'run_seats'
        ELSE 'bad_reference' END"""
    parsed_ref_columns = {
        "number": whole_number("performance_ref").cast("string"),
        "wanted": parse_soonest_count(),
    }
    return (
        join_lookup(requests, soonest_by_venue, ["venue_id"], "left")
        .withColumns(parsed_ref_columns)
        .withColumn("outcome", expr(outcome_sql))
        .selectExpr(
            *requests.columns,
            "outcome",
            "IF(outcome = 'run_seats', coalesce(number, first_id), NULL) AS performance_id",
        )
    )


def read_seats_calls(work: Workspace) -> DataFrame:
    """Read the landed requests that the seats task accepts, each with its ``performance_id``."""
    return route_requests(work, read_seats_requests(work)).where(
        "outcome = 'run_seats'"
    )


def build_single_call(
    work: Workspace,
    performance_ref: str | None,
    venue_id: int | None = None,
    viewer_id: int | None = None,
    statuses: Collection[int] = (FREE,),
) -> DataFrame:
    """Build one call at ``work.as_of``, with the same schema as :func:`read_seats_calls`.

    `performance_ref` is an id, or ``soonest`` together with a `venue_id`. Raises
    :class:`TaskRefused` if the seats task does not accept the call.
    """
    values = {
        "request_id": 0,
        "venue_id": venue_id,
        "viewer_id": viewer_id,
        "requested_at": work.as_of.isoformat(),
        "task_name": "seats",
        "performance_ref": performance_ref,
        "status_filter": ",".join(map(str, statuses or (FREE,))),
    }
    columns = [
        lit(values[field.name]).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(LANDING_SCHEMAS["task_requests"])
    ]
    call = materialise(route_requests(work, work.spark.range(1).select(*columns)))
    if (outcome := call.select("outcome").first().outcome) != "run_seats":
        raise TaskRefused(outcome, "seats", performance_ref)
    return call


def with_status_ids(requests: DataFrame) -> DataFrame:
    """Parse the user-entered ``status_filter`` into ``status_ids`` and an ``is_negated`` flag.

    Invalid comma-separated tokens are skipped, and a filter with no valid tokens defaults to the
    dashboard's statuses. Any negative number turns the whole list into an exclusion list.
    """
    tokens = split(coalesce("status_filter", lit("")), ",")
    parsed_ids = transform(
        tokens, lambda token: cast_if_matches(trim(token), f"[+-]?{DIGITS}", "bigint")
    )
    complement_ids = expr(
        f"array_except(sequence(0L, {MAX_STATUS_ID}L), transform(typed, id -> abs(id)))"
    )
    status_ids = (
        when(col("is_negated"), complement_ids)
        .when(size("typed") > 0, col("typed"))
        .otherwise(lit(list(DASHBOARD_STATUSES)).cast("array<bigint>"))
    )
    return (
        requests.withColumn("typed", array_compact(parsed_ids))
        .withColumn("is_negated", expr("exists(typed, id -> id < 0)"))
        .withColumn("status_ids", status_ids)
        .drop("typed")
    )


def with_available_statuses(requests: DataFrame) -> DataFrame:
    """Add each request's distinct ``available_statuses``, defaulting to "free" if empty."""
    statuses_sql = (
        f"IF(size(status_ids) = 0, array({FREE}L), array_distinct(status_ids))"
    )
    return with_status_ids(requests).selectExpr(
        *requests.columns, f"{statuses_sql} AS available_statuses"
    )


def wanted_statuses(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per ``seat_status_id`` that it treats as available."""
    return with_available_statuses(requests).selectExpr(
        *requests.columns, "explode(available_statuses) AS seat_status_id"
    )


def status_filter_parse(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Parse the status filters entered by viewers into lists of seat status ids."""
    parsed_requests = with_status_ids(
        read_seats_requests(Workspace(spark, data_dir, **settings))
    )
    formatted_ids = array_join(col("status_ids").cast("array<string>"), ", ")
    return parsed_requests.select(
        "request_id", formatted_ids.alias("status_ids"), "is_negated"
    )
