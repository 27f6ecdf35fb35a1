"""The events task: builds all stored event and cast outputs from the landed calendars."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from houselights.plans.casts.seen import (
    publish_seen_casts,
    publish_seen_events,
    count_seen_cast_rows,
)
from houselights.plans.casts.upkeep import extend_casts
from houselights.plans.events.board import Board
from houselights.plans.events.merge import save_events
from houselights.plans.events.productions import PRODUCTION_KEY, plan_refresh
from houselights.plans.events.snapshots import publish_snapshot
from houselights.plans.events.soonest import get_soonest_performances
from houselights.session import run_in_parallel
from houselights.sources.workspace import Journal, Workspace


def _count_by_venue(
    venues: DataFrame, outputs: dict[str, DataFrame], precomputed_counts: DataFrame
) -> DataFrame:
    """Return each venue's row count per output, followed by its `precomputed_counts` totals."""
    tagged_dfs = [
        df.select("venue_id", lit(1).alias(name)) for name, df in outputs.items()
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*tagged_dfs, precomputed_counts],
    )
    totals = [F.sum(name).alias(name) for name in unioned_df.drop("venue_id").columns]
    return venues.join(
        unioned_df.groupBy("venue_id").agg(*totals), "venue_id", "left"
    ).fillna(0)


def _run(work: Workspace, record: Journal) -> DataFrame:
    refresh = plan_refresh(work, record)
    venues = refresh.venues
    fresh_events = record("fresh_events", refresh.events())

    def save_and_resolve_visits() -> DataFrame:
        save_events(work, record, fresh_events)
        return publish_seen_events(work)

    def update_events_and_casts() -> DataFrame:
        update_casts = partial(extend_casts, work, fresh_events)
        seen_events, _ = run_in_parallel(
            work.spark, save_and_resolve_visits, update_casts
        )
        publish_seen_casts(work, seen_events)
        return seen_events

    seen_events, *_ = run_in_parallel(
        work.spark,
        update_events_and_casts,
        lambda: publish_snapshot(work, fresh_events, venues),
        lambda: refresh.apply(work),
        lambda: work.soonest.replace(
            get_soonest_performances(fresh_events, work.as_of), venues
        ),
        lambda: Board.of(work, fresh_events).publish(work, venues),
    )
    outputs = {
        "snapshot_rows": fresh_events,
        "production_rows": work.productions.read(columns=PRODUCTION_KEY).distinct(),
        "event_rows": work.events.read(),
        "soonest_rows": work.soonest.read(),
        "title_rows": work.title_colours.read(),
    }
    seen_cast_counts = count_seen_cast_rows(seen_events, work.casts.read()).drop(
        "performance_id"
    )
    return _count_by_venue(venues, outputs, seen_cast_counts)


def events_task_run(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Run the events task and return each output's row count per refreshed venue.

    Once the new calendar has its performance ids, the tables, snapshot and board are updated in
    parallel. The only dependencies are seen events on the events table, and seen casts on seen
    events and casts. A run after an interruption produces the same state as uninterrupted runs.
    """
    work = Workspace(spark, data_dir, **settings)
    return work.journalled("events", partial(_run, work))
