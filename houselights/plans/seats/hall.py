"""Reference data for each hall: seat positions, label positions and seat statuses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    regexp_extract,
    when,
)

from houselights.domain import SEAT_VIEW_URL
from houselights.functions.text import DIGITS, plain_decimal
from houselights.operators.joins import absent_from, join_lookup, present_in
from houselights.operators.keyed import first_per_key
from houselights.plans.landing.screening import read_latest_valid_payloads
from houselights.plans.seats.polls import PERFORMANCE_SEAT_KEY, seat_name
from houselights.session import run_in_parallel, materialise
from houselights.sources.payloads import entries, filter_by_type
from houselights.sources.tables import Table
from houselights.sources.workspace import Workspace

LABEL_MARK = "Text"

# Icons are positioned by their corner; these are the offsets from the corner to the centre.
ICON_CENTRE_X, ICON_CENTRE_Y = 4.9, 5.35

# Subtracted from a label's captured y coordinate to get its plot position.
LABEL_Y_OFFSET = 1.5

# Options for a lossless CSV round trip of whitespace, quotes, line breaks, nulls and empty strings.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SCHEMAS = {
    "seat_positions": "zone_name string, seat_name string, x double, y double, seat_id bigint",
    "label_positions": "label_text string, x double, y double, plot_y double",
    "seat_statuses": "seat_status_id bigint, status_code string, status_label string",
}

_VENUE_SEAT_KEY = ["venue_id", "seat_id"]
_IS_VALID_MARK = "mark_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"


def _with_coordinates(marks: DataFrame) -> DataFrame:
    return marks.withColumns({"x": plain_decimal("cx"), "y": plain_decimal("cy")})


def get_last_known_seats(seat_polls: DataFrame) -> DataFrame:
    """Return the most recently polled row, number and screen for each venue and seat.

    A hash aggregation first collapses each performance's polls, leaving few rows to sort.
    """
    group_cols = [
        "venue_id",
        *PERFORMANCE_SEAT_KEY,
        "seat_row",
        "seat_number",
        "screen_id",
    ]
    observations = seat_polls.groupBy(*group_cols).agg(
        F.max("polled_at").alias("polled_at")
    )
    return first_per_key(
        observations,
        _VENUE_SEAT_KEY,
        [desc("polled_at"), "performance_id", "section_id"],
    )


def view_url() -> Column:
    """Build the URL of the image that shows the view from a polled seat."""
    filename_expr = (
        "replace(concat(seat_number, '-', seat_row, '-', string(screen_id)), ' ', '_')"
    )
    return concat(lit(SEAT_VIEW_URL), expr(filename_expr), lit(".jpg")).alias(
        "view_url"
    )


def _get_seat_centres(marks: DataFrame) -> DataFrame:
    """Return the centre of each valid seat mark. Only icons have a seat id; they are unnamed."""
    seats = (
        _with_coordinates(marks)
        .where(_IS_VALID_MARK)
        .where(col("mark_id") != LABEL_MARK)
    )
    is_icon = col("mark_id").contains("syos-")
    seat_id = regexp_extract(
        "mark_id", rf"\Asyos-custom-icon-({DIGITS})\z", 1
    ).try_cast("bigint")
    row_and_number = expr(
        "concat(split_part(mark_id, '-', 3), split_part(mark_id, '-', 2))"
    )
    return seats.select(
        "venue_id",
        "zone_name",
        when(~is_icon, row_and_number).alias("seat_name"),
        when(is_icon, col("x") + ICON_CENTRE_X).otherwise(col("x")).alias("x"),
        when(is_icon, col("y") + ICON_CENTRE_Y).otherwise(col("y")).alias("y"),
        seat_id.alias("seat_id"),
    )


def _resolve_icon_names(centres: DataFrame, seat_polls: DataFrame) -> DataFrame:
    icons = centres.where("seat_id IS NOT NULL")
    known_seats = get_last_known_seats(present_in(seat_polls, icons, _VENUE_SEAT_KEY))
    named_icons = join_lookup(icons, known_seats, _VENUE_SEAT_KEY, "left").withColumn(
        "seat_name", seat_name()
    )
    return centres.where("seat_id IS NULL").union(named_icons.select(*centres.columns))


def seat_positions(marks: DataFrame, seat_polls: DataFrame) -> DataFrame:
    """Return each valid seat mark's name and centre. Icon names are looked up in polls by id."""
    return _resolve_icon_names(_get_seat_centres(marks), seat_polls)


def label_positions(marks: DataFrame) -> DataFrame:
    """Return the text and position of each valid label mark."""
    labels = _with_coordinates(marks.where(col("mark_id") == LABEL_MARK)).where(
        _IS_VALID_MARK
    )
    return labels.selectExpr(
        "venue_id", "zone_name AS label_text", "x", "y"
    ).withColumn("plot_y", col("y") - LABEL_Y_OFFSET)


def seat_statuses(parsed: DataFrame) -> DataFrame:
    """Extract the statuses from one parsed payload per venue, with labels such as ``4 (BSKT)``."""
    statuses = entries(parsed, "seat_statuses", ["venue_id"]).dropna(
        subset="seat_status_id"
    )
    return first_per_key(
        statuses, ["venue_id", "seat_status_id"], ["entry_no"]
    ).selectExpr(
        "venue_id",
        "seat_status_id",
        "status_code",
        "concat(string(seat_status_id), ' (', coalesce(status_code, 'None'), ')') AS status_label",
    )


def _table(work: Workspace, name: str) -> Table:
    return work.table(name, f"venue_id bigint, {_SCHEMAS[name]}")


def _upsert_by_venue(table: Table, updates: DataFrame) -> DataFrame:
    """Upsert by venue, replacing all rows of each venue in `updates`, and read the table back."""
    updates = materialise(updates)
    if not updates.isEmpty():
        table.upsert(updates, ["venue_id"])
    return table.read()


def load_positions(work: Workspace, marks: DataFrame | None = None) -> DataFrame:
    """Store the seat positions from `marks` (default: landed marks) and report invalid marks."""
    marks = work.landed("seat_map_marks") if marks is None else marks
    invalid_marks = (
        _with_coordinates(marks).where(f"NOT ({_IS_VALID_MARK})").select(*marks.columns)
    )
    table = _table(work, "seat_positions")
    run_in_parallel(
        work.spark,
        lambda: table.rewrite(seat_positions(marks, work.landed("seat_polls"))),
        lambda: work.report("unsound_marks", invalid_marks),
    )
    return table.read().drop("seat_id")


def load_labels(work: Workspace, marks: DataFrame) -> DataFrame:
    """Overwrite the stored label positions with those from `marks`."""
    table = _table(work, "label_positions")
    table.rewrite(label_positions(marks))
    return table.read()


def load_statuses(work: Workspace) -> DataFrame:
    """Store the seat statuses from each venue's latest valid payload."""
    parsed = read_latest_valid_payloads(work, "seat_statuses", "venue_id")
    return work.publish("seat_statuses", seat_statuses(parsed))


def stored_positions(work: Workspace) -> DataFrame:
    """Return the stored seat positions, backfilling any missing venues first.

    Also resolves the icon names of venues that were stored before their first poll.
    """
    table = _table(work, "seat_positions")
    if (stored := table.content()) is None:
        return load_positions(work)
    icons_by_venue = stored.where("seat_id IS NOT NULL").groupBy("venue_id")
    unresolved_venues = icons_by_venue.agg(count("seat_name").alias("names")).where(
        "names = 0"
    )
    new_centres = _get_seat_centres(
        absent_from(work.landed("seat_map_marks"), stored, ["venue_id"])
    )
    pending = materialise(
        new_centres.union(present_in(stored, unresolved_venues, ["venue_id"]))
    )
    if not pending.isEmpty():
        resolved = materialise(_resolve_icon_names(pending, work.landed("seat_polls")))
        stored = _upsert_by_venue(
            table, present_in(resolved, resolved.subtract(stored), ["venue_id"])
        )
    return stored.drop("seat_id")


def stored_labels(work: Workspace) -> DataFrame:
    """Return the stored label positions, backfilling any missing venues first."""
    table = _table(work, "label_positions")
    marks = absent_from(work.landed("seat_map_marks"), table.read(), ["venue_id"])
    return _upsert_by_venue(table, label_positions(marks))


def stored_statuses(work: Workspace) -> DataFrame:
    """Return the stored seat statuses, backfilling any missing venues first."""
    table = _table(work, "seat_statuses")
    if (stored := table.content()) is None:
        return load_statuses(work)
    payloads = absent_from(work.landed("api_payloads"), stored, ["venue_id"])
    if filter_by_type(payloads, "seat_statuses").isEmpty():
        return stored
    parsed = read_latest_valid_payloads(work, "seat_statuses", "venue_id", payloads)
    return _upsert_by_venue(table, seat_statuses(parsed))


def seat_positions_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load named seat positions from landed marks for the seats task, and export a CSV copy."""
    work = Workspace(spark, data_dir, **settings)
    positions = load_positions(work)
    work.publish("seat_positions_csv", positions, format="csv", options=CSV_OPTIONS)
    return positions


def text_positions_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build and store the hall map's row labels from the landed text marks."""
    work = Workspace(spark, data_dir, **settings)
    return load_labels(work, work.landed("seat_map_marks"))


def seat_statuses_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Store each venue's seat statuses with their labels, for the seats task."""
    return load_statuses(Workspace(spark, data_dir, **settings))


def seat_view_urls(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List each venue's seats with the URLs of their seat-view images."""
    seats = get_last_known_seats(
        Workspace(spark, data_dir, **settings).landed("seat_polls")
    )
    return seats.select(*_VENUE_SEAT_KEY, seat_name(), view_url())
