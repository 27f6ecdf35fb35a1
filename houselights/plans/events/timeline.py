"""Build the data for each venue's timeline chart: bars, legend, axes and title colours."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, row_number, substring, when

from houselights.domain import SETTLING_PERIOD
from houselights.functions.times import (
    add_hours,
    date_label,
    instant,
    local_date,
    local_midnight,
    local_time,
)
from houselights.operators.series import with_row_number, text_range_bucket
from houselights.plans.events.selection import (
    read_current_events,
    on_main_stage,
    starts_at_or_after,
)
from houselights.session import materialise
from houselights.sources.documents import parse_palettes
from houselights.sources.layouts import VENUE_BUCKET
from houselights.sources.workspace import Workspace

# Date axis padding before the as-of time and after the last bar.
AXIS_LEAD = timedelta(hours=6)
AXIS_TAIL_HOURS = 24

# Margin at each end of a bar, so that bars on consecutive days do not touch.
BAR_MARGIN_HOURS = 1


def _filter_timeline_events(events: DataFrame, as_of: datetime) -> DataFrame:
    return events.where(on_main_stage() & starts_at_or_after(as_of - SETTLING_PERIOD))


def build_timeline_bars(events: DataFrame, as_of: datetime) -> DataFrame:
    """Build one bar per recent or upcoming main-stage event, bounded by local midnights."""
    event_date = local_date("starts_utc")
    day_start = local_midnight(event_date)
    day_end = when(day_start == col("starts_utc"), day_start).otherwise(
        local_midnight(date_add(event_date, 1))
    )
    return _filter_timeline_events(events, as_of).select(
        "venue_id",
        "performance_id",
        "title",
        "event_url",
        "starts_utc",
        add_hours(day_start, BAR_MARGIN_HOURS).alias("bar_start_utc"),
        add_hours(day_end, -BAR_MARGIN_HOURS).alias("bar_end_utc"),
        local_time("starts_utc").alias("local_time"),
        date_label(event_date, "EEEE, MMM d, yyyy").alias("date_label"),
    )


def build_legend_entries(bars: DataFrame) -> DataFrame:
    """Number each venue's titles, ordered by first bar and then by title."""
    titles = (
        bars.dropna(subset="title")
        .groupBy("venue_id", "title")
        .agg(
            F.min("bar_start_utc").alias("first_bar_utc"), count("*").alias("bar_count")
        )
    )
    numbered = with_row_number(
        titles, ["venue_id"], ["title"], col("first_bar_utc"), "legend_no"
    )
    return numbered.select(
        "venue_id", "title", "legend_no", "first_bar_utc", "bar_count"
    )


def build_axis_ticks(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Return each venue's distinct times of day (at most 86,400) with its date range."""
    venue_window = Window.partitionBy("venue_id")
    times = bars.groupBy("venue_id", "local_time").agg(
        F.max("bar_end_utc").alias("last_end")
    )
    return times.select(
        "venue_id",
        "local_time",
        substring("local_time", 1, 5).alias("tick_label"),
        row_number().over(venue_window.orderBy("local_time")).alias("tick_no"),
        instant(as_of - AXIS_LEAD).alias("range_start_utc"),
        add_hours(F.max("last_end").over(venue_window), AXIS_TAIL_HOURS).alias(
            "range_end_utc"
        ),
    )


def assign_colours(
    titles: DataFrame, stored_colours: DataFrame, palette: DataFrame
) -> DataFrame:
    """Preserve stored title colours and assign unused palette colours to new titles.

    New titles are sorted by name and assigned colours in palette order until none remain.
    """
    title_colours = materialise(
        titles.join(
            stored_colours.withColumnRenamed("colour", "kept_colour"),
            ["venue_id", "title"],
            "left",
        )
    )
    used_colours = title_colours.selectExpr(
        "venue_id", "kept_colour AS colour"
    ).distinct()
    palette_rank = row_number().over(
        Window.partitionBy("venue_id").orderBy("palette_no")
    )
    unused_colours = palette.join(
        used_colours, ["venue_id", "colour"], "left_anti"
    ).withColumn("turn", palette_rank)
    unassigned = title_colours.where("kept_colour IS NULL")
    new_titles = with_row_number(
        unassigned, ["venue_id"], ["title"], text_range_bucket("title"), "turn"
    )
    columns = ["venue_id", "title", "kept_colour IS NULL AS is_new", "kept_colour"]
    return (
        new_titles.join(unused_colours, ["venue_id", "turn"], "left")
        .selectExpr(*columns, "colour")
        .union(
            title_colours.where("kept_colour IS NOT NULL").selectExpr(
                *columns, "kept_colour"
            )
        )
    )


def resolve_timeline_colours(work: Workspace, events: DataFrame) -> DataFrame:
    """Resolve the colour of each title on the timeline, reusing stored colours."""
    titles = (
        _filter_timeline_events(events, work.as_of)
        .select("venue_id", "title")
        .dropna()
        .distinct()
    )
    palette = parse_palettes(work.landed("store_documents"))
    return materialise(assign_colours(titles, work.title_colours.read(), palette))


def events_timeline(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the bars of each venue's timeline."""
    work = Workspace(spark, data_dir, **settings)
    bars = build_timeline_bars(read_current_events(work), work.as_of)
    return work.publish("timeline", bars, partition_by=[VENUE_BUCKET])


def timeline_legend(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Order the titles of each venue's timeline by their first bar."""
    work = Workspace(spark, data_dir, **settings)
    return build_legend_entries(
        build_timeline_bars(read_current_events(work), work.as_of)
    )


def timeline_axes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the date range and time ticks of each venue's timeline."""
    work = Workspace(spark, data_dir, **settings)
    return build_axis_ticks(
        build_timeline_bars(read_current_events(work), work.as_of), work.as_of
    )


def title_colours_persist(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Persist a stable colour for each timeline title and remove titles no longer shown."""
    work = Workspace(spark, data_dir, **settings)
    colours = resolve_timeline_colours(work, read_current_events(work))
    work.title_colours.rewrite(colours)
    return colours
