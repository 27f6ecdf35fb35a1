"""Build each venue's board: a colour-coded timeline and event lists for the next day and week.

A board shows the events currently in the calendar. The events table retains cancelled events, so
the events task builds boards from the latest calendar, and the dashboard uses the snapshot.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from houselights.domain import MAIN_STAGE
from houselights.operators.joins import join_lookup
from houselights.plans.events.productions import preview_events
from houselights.plans.events.snapshots import read_served_events
from houselights.plans.events.soonest import get_upcoming_events
from houselights.plans.events.timeline import (
    build_axis_ticks,
    resolve_timeline_colours,
    build_legend_entries,
    build_timeline_bars,
)
from houselights.session import run_in_parallel, materialise
from houselights.sources.layouts import VENUE_BUCKET
from houselights.sources.workspace import Workspace

FEEDS = ("dashboard", "task")

_TITLE_KEY = ["venue_id", "title"]
_EVENT_COLUMNS = ["venue_id", "performance_id", "title", "location_name", "starts_utc"]
_BAR_COLUMNS = ["bar_start_utc", "bar_end_utc", "legend_no", "kept_colour", "colour"]


class Board(NamedTuple):
    """Board data for a set of venues. Each field is named after its output table."""

    timeline: DataFrame
    timeline_legend: DataFrame
    timeline_axes: DataFrame
    upcoming: DataFrame
    title_colours: DataFrame

    @classmethod
    def of(cls, work: Workspace, events: DataFrame) -> "Board":
        """Build boards from `events` and the stored colours. `events` is read several times."""
        bars = build_timeline_bars(events, work.as_of)
        return cls(
            bars,
            build_legend_entries(bars),
            build_axis_ticks(bars, work.as_of),
            get_upcoming_events(events, work.as_of),
            resolve_timeline_colours(work, events),
        )

    def publish(self, work: Workspace, venues: DataFrame) -> None:
        """Overwrite the boards and title colours of `venues`, including those with no events."""

        def replace_venue_rows(name: str, df: DataFrame) -> None:
            table = work.table(name, df.schema, partition_by=[VENUE_BUCKET])
            (work.title_colours if df is self.title_colours else table).replace(
                df, venues
            )

        run_in_parallel(
            work.spark,
            *[partial(replace_venue_rows, *item) for item in self._asdict().items()],
        )

    def panels(self) -> DataFrame:
        """Return one row per event and ``panel`` it appears in: ``timeline``, ``day`` or ``week``."""
        bars = (
            self.timeline.transform(
                join_lookup, self.timeline_legend, _TITLE_KEY, "left"
            )
            .transform(join_lookup, self.title_colours, _TITLE_KEY, "left")
            .withColumns({"panel": lit("timeline"), "location_name": lit(MAIN_STAGE)})
        )
        upcoming = self.upcoming.selectExpr("horizon AS panel", *_EVENT_COLUMNS)
        return bars.select("panel", *_EVENT_COLUMNS, *_BAR_COLUMNS).unionByName(
            upcoming, allowMissingColumns=True
        )


def events_board_publish(
    spark: SparkSession, data_dir: str, feed: str | None = None, **settings
) -> DataFrame:
    """Build each venue's timeline and lists for the next day and week, for one or both feeds.

    The ``task`` feed reads the latest calendar and publishes the boards, as the events task does.
    The ``dashboard`` feed reads the snapshot and does not modify any table.
    """
    if feed not in (None, *FEEDS):
        raise ValueError(f"The feed must be one of {FEEDS}, not {feed!r}.")
    work = Workspace(spark, data_dir, **settings)
    boards = {}
    # Build the dashboard feed first so that both feeds start from the same stored colours.
    if feed != "task":
        boards["dashboard"] = Board.of(
            work, materialise(read_served_events(work.read_only()))
        )
    if feed != "dashboard":
        venues, calendar_events = preview_events(work)
        boards["task"] = Board.of(work, materialise(calendar_events))
        boards["task"].publish(work, venues)
    feed_panels = [
        boards[name].panels().select(lit(name).alias("feed"), "*") for name in boards
    ]
    return reduce(DataFrame.union, feed_panels)
