"""Typed views and filtered scans of the events and productions tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from houselights.domain import MAIN_STAGE, REHEARSAL_TITLE
from houselights.functions.text import cast_if_matches
from houselights.functions.times import (
    from_epoch_millis,
    from_epoch_nanos,
    parse_date,
    parse_folder_time,
    parse_time,
    time_text,
)
from houselights.functions.urls import register_form_decode
from houselights.operators.filters import Filters
from houselights.operators.schema import (
    Rules,
    enforce_schema,
    count_conversion_failures,
    raise_on_failures,
)
from houselights.sources.catalog import register_external_table
from houselights.sources.production_paths import (
    with_partition_values,
    with_partition_keys,
)
from houselights.sources.workspace import Workspace

EVENTS_TABLE = "houselights_event_folders"
EVENTS_VIEW = "houselights_events"
PRODUCTIONS_VIEW = "houselights_productions"

SCAN_COLUMNS = (
    "venue_id",
    "production_id",
    "performance_id",
    "title",
    "location_name",
    "day_name",
    "event_type",
)


def _parse_epoch_millis(text: Column) -> Column:
    return from_epoch_millis(cast_if_matches(text, "[0-9]{1,13}", "bigint"))


# Dates and times have been stored in several formats. Parsers are tried in the order listed.
EVENT_RULES: Rules = {
    "date": [parse_date, lambda text: _parse_epoch_millis(text).cast("date")],
    "time": [
        parse_folder_time,
        parse_time,
        lambda text: time_text(_parse_epoch_millis(text)),
    ],
    "production_id": "bigint",
    "performance_id": "string",
    "season_id": "string",
}


def build_standard_scans(casts: DataFrame) -> dict[str, Filters]:
    """Return scan filters for public performances with a cast, weekend festivals and all events."""
    return {
        "triples": [
            ("location_name", "=", MAIN_STAGE),
            ("title", "!=", REHEARSAL_TITLE),
            ("performance_id", "in", casts.select("performance_id")),
        ],
        "map": {"day_name": ["Saturday", "Sunday"], "event_type": "festival"},
        "none": None,
    }


def events_filtered_scan(
    spark: SparkSession,
    data_dir: str,
    scans: Mapping[str, Filters] | None = None,
    columns: Sequence[str] = SCAN_COLUMNS,
    allow_missing: bool = True,
    **settings,
) -> DataFrame:
    """Read the events table with named filters, defaulting to :func:`build_standard_scans`.

    Each filter is pushed down into a separate scan. With `allow_missing`, a missing table is
    treated as empty.
    """
    work = Workspace(spark, data_dir, **settings)
    scan_results = [
        work.events.read(
            filters, columns, spaced=True, allow_missing=allow_missing
        ).select(lit(name).alias("spec_name"), "*")
        for name, filters in (scans or build_standard_scans(work.casts.read())).items()
    ]
    return reduce(DataFrame.union, scan_results)


def events_schema_enforce(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = EVENT_RULES,
    strict: bool = False,
    **settings,
) -> DataFrame:
    """Parse the events table's dates and times, and report conversion failures per column.

    With `strict`, any failure raises an error after the report is written.
    """
    work = Workspace(spark, data_dir, **settings)
    events = work.events.read().withColumnsRenamed(
        {"date_text": "date", "time_text": "time"}
    )
    typed_events = enforce_schema(events, rules)
    failures = work.report(
        "event_schema_failures", count_conversion_failures(typed_events, rules)
    )
    if strict:
        raise_on_failures(failures)
    return typed_events.selectExpr(
        "venue_id",
        "production_id",
        "performance_id",
        "date AS local_date",
        "time AS local_time",
        "season_id",
        "date_failed",
        "time_failed",
    )


def events_external_view(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Expose the events table to SQL users, without copying it.

    Writes the table's directories if they are missing, registers them as an external table and
    creates a typed view on top. Rerun to register new partitions in the catalog.
    """
    work = Workspace(spark, data_dir, **settings)
    work.events.create()
    register_external_table(EVENTS_TABLE, work.events)
    spark.table(EVENTS_TABLE).select(
        "venue_id",
        "production_id",
        "performance_id",
        expr("nullif(title, '') AS title"),
        expr("nullif(location_name, '') AS location_name"),
        parse_date("date_text").alias("local_date"),
        parse_folder_time("time_text").alias("local_time"),
        "starts_utc",
    ).createOrReplaceTempView(EVENTS_VIEW)
    return spark.table(EVENTS_VIEW)


def productions_view(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Expose the landed productions as a SQL view, decoding form-urlencoded values."""
    register_form_decode(spark)
    productions = Workspace(spark, data_dir, **settings).landed("stored_productions")
    encoded_columns = ("title", "time_text", "location_name")
    decoded = with_partition_values(productions).withColumns(
        {name: expr(f"form_decode({name})") for name in encoded_columns}
    )
    decoded.select(
        "venue_id",
        "title",
        col("production_id").try_cast("bigint"),
        parse_date("date_text").alias("local_date"),
        parse_folder_time("time_text").alias("local_time"),
        "performance_id",
        "location_name",
        from_epoch_nanos("timestamp_ns", round_to_micros=1_000_000).alias("starts_utc"),
    ).createOrReplaceTempView(PRODUCTIONS_VIEW)
    return spark.table(PRODUCTIONS_VIEW)


def production_partition_keys(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """List the partition keys of the landed productions, using only their file paths."""
    productions = Workspace(spark, data_dir, **settings).landed("stored_productions")
    return with_partition_keys(
        productions.select("venue_id", "file_path").distinct()
    ).selectExpr(
        "venue_id",
        "file_path",
        "title",
        "production_id",
        "local_date",
        "local_time",
        "performance_id",
        "concat(string(production_id), '-', string(local_date), '-', local_time) AS slot_key",
    )
