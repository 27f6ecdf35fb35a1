"""Streaming job that emits an alert whenever an unavailable seat becomes available again.

Nearly all polls arrive in order and only require each seat's latest observation. Alerts are
recomputed from the bitset-encoded observation log only for seats with late-arriving polls, so the
cost of an in-order batch does not grow with the size of the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from houselights.domain import DASHBOARD_STATUSES
from houselights.operators.bitsets import unpack
from houselights.operators.joins import absent_from, present_in
from houselights.operators.skew import hot_rows
from houselights.plans.seats.history import build_status_runs
from houselights.plans.seats.polls import (
    PERFORMANCE_SEAT_KEY,
    POLL_KEY,
    POLL_SEAT_KEY,
    build_seat_bitsets,
)
from houselights.session import run_in_parallel, materialise
from houselights.sources.layouts import PERFORMANCE_BUCKET
from houselights.sources.workspace import Workspace
from houselights.streaming.runner import for_each_batch

_SEAT_KEY_SCHEMA = "performance_id bigint, seat_id bigint, section_id bigint"
_OBSERVATION_SCHEMA = (
    f"{_SEAT_KEY_SCHEMA}, polled_at timestamp_ntz, seat_status_id bigint"
)
_ALERT_SCHEMA = f"""
    {_SEAT_KEY_SCHEMA}, released_at timestamp_ntz, previous_polled_at timestamp_ntz,
    previous_status_id bigint"""
_LOG_ENTRY_SCHEMA = """
    performance_id bigint, polled_at timestamp_ntz, seat_status_id bigint, section_id bigint,
    word_no bigint, seats bigint"""


def release_alerts(observations: DataFrame) -> DataFrame:
    """Return one alert per change in a seat's dashboard status from unavailable to available."""
    is_available, was_available = (
        col(status_col).isin(*DASHBOARD_STATUSES)
        for status_col in ("seat_status_id", "previous_value")
    )
    status_runs = build_status_runs(
        observations, hot_rows(observations, PERFORMANCE_SEAT_KEY)
    )
    return status_runs.where(is_available & ~was_available).selectExpr(
        *PERFORMANCE_SEAT_KEY,
        "first_at AS released_at",
        "previous_at AS previous_polled_at",
        "previous_value AS previous_status_id",
    )


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return each seat's latest observation, with its earliest poll time as ``since``."""
    return observations.groupBy(*PERFORMANCE_SEAT_KEY).agg(
        F.max("polled_at").alias("polled_at"),
        max_by("seat_status_id", "polled_at").alias("seat_status_id"),
        F.min("polled_at").alias("since"),
    )


class AlertTables:
    """The alerts table and its state tables: the observation log and latest observation per seat."""

    def __init__(self, work: Workspace):
        table_options = {"partition_by": [PERFORMANCE_BUCKET]}
        self.alerts = work.table("release_alerts", _ALERT_SCHEMA, **table_options)
        self._log = work.table("observation_log", _LOG_ENTRY_SCHEMA, **table_options)
        self._last = work.table(
            "last_observations",
            _OBSERVATION_SCHEMA,
            initial=lambda: _get_latest_observations(
                unpack(self._log.read(), "seats", "seat_id")
            ),
            **table_options,
        )

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Process a micro-batch of observations. The first batch needs no prior state.

        The latest observations are updated last. A batch replayed before that update produces the
        same alerts, and a batch replayed after it is treated as late data.
        """
        bitsets_df = build_seat_bitsets(
            batch_df, [*POLL_KEY, "seat_status_id"], seats=lit(True)
        )
        if not self.alerts.exists():
            run_in_parallel(
                batch_df.sparkSession,
                lambda: self._log.append(bitsets_df),
                lambda: self.alerts.overwrite(release_alerts(batch_df)),
            )
            return

        self._last.create()
        self._log.append(bitsets_df)
        updates_df = materialise(_get_latest_observations(batch_df))
        start_times_df = updates_df.select(*PERFORMANCE_SEAT_KEY, "since")
        previous_df = materialise(
            self._last.read_partitions(updates_df).join(
                start_times_df, PERFORMANCE_SEAT_KEY
            )
        )
        late_seats_df = previous_df.where("polled_at >= since")
        combined_df = (
            previous_df.drop("since")
            .unionByName(self._history(late_seats_df))
            .unionByName(batch_df)
        )
        alerts_df = materialise(release_alerts(combined_df))
        self.alerts.update(
            alerts_df,
            lambda existing_df: absent_from(
                existing_df, late_seats_df, PERFORMANCE_SEAT_KEY
            )
            .union(alerts_df)
            .distinct(),
        )
        self._last.update(
            updates_df,
            lambda existing_df: _get_latest_observations(
                existing_df.union(updates_df.drop("since"))
            ),
        )

    def _history(self, seats: DataFrame) -> DataFrame:
        """Return all logged observations for the given seats."""
        log_df = present_in(self._log.read_partitions(seats), seats, ["performance_id"])
        return present_in(
            unpack(log_df, "seats", "seat_id"), seats, PERFORMANCE_SEAT_KEY
        )


def stream_seat_release_alerts(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Maintain a table of seat release alerts. Late polls may change an alert's timestamp."""
    work = Workspace(spark, data_dir, **settings)
    tables = AlertTables(work)
    polls = work.stream("seat_polls").where("seat_status_id IS NOT NULL")
    observations = polls.select(*POLL_SEAT_KEY, "seat_status_id")
    for_each_batch(work, "release_alerts", observations, tables.take)
    return tables.alerts.read()
