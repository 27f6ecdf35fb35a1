"""Event filters shared by several jobs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc

from houselights.domain import MAIN_STAGE, REHEARSAL_TITLE, SETTLING_PERIOD
from houselights.functions.times import instant, local_date, to_epoch_nanos
from houselights.sources.layouts import START_QUARTER
from houselights.sources.workspace import Workspace


def starts_at_or_after(cutoff: datetime) -> Column:
    """Return whether an event starts at or after `cutoff`."""
    return col("starts_utc") >= instant(cutoff)


def starts_after(cutoff: datetime) -> Column:
    """Return whether an event starts after `cutoff`."""
    return col("starts_utc") > instant(cutoff)


def read_current_events(work: Workspace, horizon: timedelta | None = None) -> DataFrame:
    """Read recent and upcoming events up to an optional `horizon`, pruning partitions by quarter."""
    start = work.as_of - SETTLING_PERIOD
    end = work.as_of + horizon if horizon else datetime.max
    quarter_bounds = (
        trunc(local_date(instant(bound)), "quarter") for bound in (start, end)
    )
    events = work.events.read(within=col(START_QUARTER.name).between(*quarter_bounds))
    # Landed files only have the nanosecond timestamp, whose statistics allow row group skipping.
    nanos = col("timestamp_ns")
    min_nanos = to_epoch_nanos(instant(start - timedelta(seconds=1)))
    return events.where(
        nanos.isNull() | (nanos >= min_nanos) | min_nanos.isNull()
    ).where(starts_at_or_after(start) & ~starts_after(end))


def on_main_stage() -> Column:
    """Return whether an event is on the main stage."""
    return col("location_name") == MAIN_STAGE


def is_public_performance() -> Column:
    """Match bookable main-stage events that are not rehearsals. The title may be null."""
    is_rehearsal = col("title").eqNullSafe(REHEARSAL_TITLE)
    return on_main_stage() & ~is_rehearsal & isnotnull("performance_id")


def past_performances(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each venue's public performances whose cast is final, with their earliest start."""
    past_events = events.where(
        is_public_performance() & ~starts_at_or_after(as_of - SETTLING_PERIOD)
    )
    return past_events.groupBy("venue_id", "performance_id").agg(
        F.min("starts_utc").alias("starts_utc")
    )
