"""Maintain the casts table: incremental loads, backfills and tracking of missing casts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from houselights.functions.text import trim
from houselights.functions.times import local_month
from houselights.operators.filters import Filters
from houselights.operators.joins import absent_from, present_in, with_presence
from houselights.plans.casts.announced import CAST_COLUMNS, read_announced_casts
from houselights.plans.casts.historic import PAGE_CASTS_TABLE, scrape_page_casts
from houselights.plans.events.selection import past_performances
from houselights.session import run_in_parallel, materialise
from houselights.sources.catalog import (
    append_to_catalog_table,
    read_catalog_table,
    replace_catalog_table,
)
from houselights.sources.workspace import Workspace

PAYLOAD_CASTS_TABLE = "payload_casts"
CASTS_TABLE = "houselights_casts"

STAND_IN_FILTERS = (("is_replacing", "=", True), ("role_name", "!=", "Conductor"))
STAND_IN_COLUMNS = (
    "performance_id",
    "venue_id",
    "role_name",
    "artist_name",
    "replaced_name",
    "season_id",
)

_VENUE_PERFORMANCE_KEY = ["venue_id", "performance_id"]


def find_performances_without_cast(
    performances: DataFrame, casts: DataFrame
) -> DataFrame:
    """Return the performances that have no cast rows at any venue."""
    return absent_from(performances, casts, ["performance_id"])


def extend_casts(work: Workspace, events: DataFrame) -> DataFrame:
    """Append and return the casts of past events that are neither stored nor known to be missing.

    Also trims stored artist names. Only affected partitions are rewritten.
    """
    work.casts.recover()
    stored_casts = work.casts.read()
    pending_performances = find_performances_without_cast(
        past_performances(events, work.as_of), stored_casts
    ).join(work.missing_casts.read(), _VENUE_PERFORMANCE_KEY, "left_anti")
    new_casts = materialise(
        read_announced_casts(work, materialise(pending_performances))
    )
    untrimmed_casts = stored_casts.where(col("artist_name") != trim("artist_name"))
    work.casts.update(
        new_casts.unionByName(untrimmed_casts),
        lambda df: df.withColumn("artist_name", trim("artist_name")).unionByName(
            new_casts
        ),
    )
    return new_casts


def backfill_casts(work: Workspace, refresh: bool) -> DataFrame:
    """Return casts from pages, falling back to payloads for past performances they do not cover.

    Each source has its own table, which is only built if it is missing or `refresh` is set. Both
    are stored unfiltered, so each stays valid when the as-of time or the other source changes.
    """

    def read_or_build(table_name, build):
        existing = None if refresh else work.published(table_name)
        return build(work) if existing is None else existing

    def publish_payload_casts(work: Workspace) -> DataFrame:
        return work.publish(PAYLOAD_CASTS_TABLE, read_announced_casts(work))

    page_casts, payload_casts = run_in_parallel(
        work.spark,
        lambda: read_or_build(PAGE_CASTS_TABLE, scrape_page_casts),
        lambda: read_or_build(PAYLOAD_CASTS_TABLE, publish_payload_casts),
    )
    unmatched_performances = find_performances_without_cast(
        past_performances(work.events.read(), work.as_of), page_casts
    )
    return page_casts.unionByName(
        present_in(payload_casts, unmatched_performances, ["performance_id"]),
        allowMissingColumns=True,
    )


def compute_monthly_coverage(
    performances: DataFrame, casts: DataFrame, missing_casts: DataFrame
) -> DataFrame:
    """Count performances with a stored, known missing or pending cast per venue and local month."""
    return (
        performances.transform(with_presence, casts, ["performance_id"], "has_cast")
        .transform(with_presence, missing_casts, _VENUE_PERFORMANCE_KEY, "is_listed")
        .groupBy("venue_id", local_month("starts_utc").alias("month_start"))
        .agg(
            count("*").alias("performance_count"),
            expr("count_if(has_cast) AS cast_count"),
            expr("count_if(NOT has_cast AND is_listed) AS known_missing_count"),
            expr("count_if(NOT has_cast AND NOT is_listed) AS waiting_count"),
        )
    )


def past_casts_append(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Append the casts of performances that began over two days ago, and return the full table."""
    work = Workspace(spark, data_dir, **settings)
    new_casts = extend_casts(work, work.events.read())
    flagged_casts = with_presence(
        work.casts.read(), new_casts, ["performance_id"], "is_new"
    )
    return flagged_casts.select(*CAST_COLUMNS, "slug", "is_new")


def casts_backfill(
    spark: SparkSession, data_dir: str, refresh: bool = False, **settings
) -> DataFrame:
    """Overwrite the casts table with casts from pages, falling back to payloads.

    Pages and payloads parsed by an earlier backfill are only reprocessed if `refresh` is set.
    """
    work = Workspace(spark, data_dir, **settings)
    work.casts.rewrite(backfill_casts(work, refresh))
    origin = "IF(payload_id IS NULL, 'page', 'payload') AS origin"
    return work.casts.read().selectExpr(*CAST_COLUMNS, "slug", "season_id", origin)


def missing_casts_register(
    spark: SparkSession, data_dir: str, refresh: bool = False, **settings
) -> DataFrame:
    """Record past performances for which the backfill finds no cast, so later runs skip them.

    Their landed payloads are checked first, since the backfill's tables may be stale.
    """
    work = Workspace(spark, data_dir, **settings)
    performances = past_performances(work.events.read(), work.as_of)
    candidates = materialise(
        find_performances_without_cast(performances, backfill_casts(work, refresh))
    )
    missing_casts = materialise(
        find_performances_without_cast(
            candidates, read_announced_casts(work, candidates)
        )
    )
    work.missing_casts.rewrite(missing_casts)
    return missing_casts


def cast_coverage(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Report the casts table's coverage of past performances by venue and month."""
    work = Workspace(spark, data_dir, **settings)
    performances = past_performances(work.events.read(), work.as_of)
    return compute_monthly_coverage(
        performances, work.casts.read(), work.missing_casts.read()
    )


def casts_table_replace_append(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = STAND_IN_FILTERS,
    columns: Sequence[str] = STAND_IN_COLUMNS,
    table_name: str = CASTS_TABLE,
    **settings,
) -> DataFrame:
    """Load the casts into a catalog table and query it by name.

    The table is overwritten with casts from closed seasons, then the remaining casts are appended.
    By default the query returns stand-ins other than conductors.
    """
    work = Workspace(spark, data_dir, **settings)
    casts = work.casts.read()
    replace_catalog_table(
        table_name, casts.where("season_id IS NOT NULL"), work.path("catalog/casts")
    )
    append_to_catalog_table(table_name, casts.where("season_id IS NULL"))
    return read_catalog_table(spark, table_name, filters, columns)
