"""Build the dashboard's cast sheets, which show viewers where they have seen an artist before."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, month, size, year

from houselights.domain import ENSEMBLES
from houselights.functions.text import truncate, whole_number
from houselights.functions.times import date_label, local_date, to_epoch_micros
from houselights.operators.joins import join_lookup, present_in
from houselights.operators.runs import drop_alternate_consecutive
from houselights.plans.casts.announced import read_announced_casts
from houselights.plans.casts.names import publish_names, with_resolved_names
from houselights.plans.casts.seen import resolve_visits
from houselights.plans.landing.documents import parse_seen_cast_documents
from houselights.plans.tasks.requests import read_seats_requests
from houselights.session import materialise
from houselights.sources.workspace import Workspace

ROLE_WIDTH = 20

_VIEWER_ARTIST_KEY = ["viewer_id", "artist_name"]


def _filter_artist_rows(casts: DataFrame) -> DataFrame:
    """Drop cast rows whose artist is null or an ensemble."""
    return casts.where(~col("artist_name").isin(*ENSEMBLES))


def _part() -> list[Column]:
    """Return the artist name and truncated role columns."""
    return [col("artist_name"), truncate("role_name", ROLE_WIDTH).alias("role")]


def _visit_columns() -> list[Column]:
    """Return the viewer, title, start time and local month columns."""
    start_date = local_date("starts_utc")
    return [
        col("viewer_id"),
        col("title"),
        to_epoch_micros("starts_utc").alias("start"),
        (year(start_date) * 12 + month(start_date)).alias("month_no"),
        date_label(start_date, "yyyy/MM").alias("month"),
    ]


def build_sightings(viewer_events: DataFrame, casts: DataFrame) -> DataFrame:
    """Return one row per seen event and distinct (artist, truncated role) pair in its cast."""
    artist_roles = (
        _filter_artist_rows(casts).select("performance_id", *_part()).distinct()
    )
    visits = viewer_events.select("performance_id", *_visit_columns())
    return visits.join(artist_roles, "performance_id").drop("performance_id")


def sightings_from_seen_casts(seen_casts: DataFrame) -> DataFrame:
    """Convert already joined seen event and cast rows to the :func:`build_sightings` schema."""
    return _filter_artist_rows(seen_casts).select(*_visit_columns(), *_part())


def sightings_from_archive(archive: DataFrame) -> DataFrame:
    """Extract sightings from archived seen casts snapshots, using ``doc_key`` as the viewer ID."""
    visits = archive.withColumn("viewer_id", whole_number("doc_key"))
    return sightings_from_seen_casts(
        visits.dropna(subset=["viewer_id", "title", "starts_utc"])
    )


def build_history_notes(sightings: DataFrame) -> DataFrame:
    """Build a note per viewer and artist, with a line per title, role and month, newest first.

    In a run of consecutive months with the same title and role, every other month is dropped. Rows
    are shuffled once, by viewer and artist, which avoids skew from both frequent viewers and
    popular artists. Each collected array holds only one note's lines. A note is empty if all of
    its roles are null.
    """
    role_key = [*_VIEWER_ARTIST_KEY, "title", "role"]
    monthly_sightings = (
        sightings.repartition(*_VIEWER_ARTIST_KEY)
        .groupBy(*role_key, "month_no", "month")
        .agg(F.max("start").alias("start"))
    )
    line_expr = "concat(title, ' (', role, ') (', month, ')')"
    sorted_lines_expr = f"sort_array(collect_list(struct(-start, {line_expr} AS line)) FILTER (WHERE role IS NOT NULL))"
    return (
        drop_alternate_consecutive(monthly_sightings, role_key, "month_no")
        .groupBy(*_VIEWER_ARTIST_KEY)
        .agg(expr(f"array_distinct({sorted_lines_expr}.line) AS lines"))
        .select(
            *_VIEWER_ARTIST_KEY,
            array_join("lines", "\n").alias("seen_note"),
            size("lines").alias("line_count"),
        )
    )


def find_earlier_sightings(
    opened_casts: DataFrame, viewer_events: DataFrame, casts: DataFrame
) -> DataFrame:
    """For each artist in an opened cast, return the performances and roles the viewer has seen."""
    artist_roles = _filter_artist_rows(casts).select(
        "performance_id", "artist_name", "role_name", "is_replacing"
    )
    history = viewer_events.join(artist_roles.distinct(), "performance_id").selectExpr(
        *_VIEWER_ARTIST_KEY,
        "performance_id AS seen_performance_id",
        "title AS seen_title",
        "starts_utc AS seen_starts_utc",
        "role_name AS seen_role",
        "is_replacing AS seen_replacing",
    )
    billed_artists = opened_casts.select(
        "viewer_id", "performance_id", "artist_name"
    ).distinct()
    return (
        billed_artists.join(history, _VIEWER_ARTIST_KEY)
        .select("viewer_id", "performance_id", *history.columns[1:])
        .distinct()
    )


def build_cast_sheets(opened_casts: DataFrame, sightings: DataFrame) -> DataFrame:
    """Add ``is_seen`` and ``seen_note`` to the opened casts, building only the notes they need."""
    relevant_sightings = present_in(sightings, opened_casts, _VIEWER_ARTIST_KEY)
    return join_lookup(
        opened_casts,
        build_history_notes(relevant_sightings),
        _VIEWER_ARTIST_KEY,
        "left",
    ).selectExpr(
        *opened_casts.columns,
        "seen_note IS NOT NULL AS is_seen",
        "nullif(seen_note, '') AS seen_note",
    )


def _read_opened_casts(work: Workspace) -> DataFrame:
    """Read the distinct roles and artists last announced for each performance a viewer opened."""
    opened_performances = (
        read_seats_requests(work)
        .selectExpr("viewer_id", "performance_ref AS performance_id")
        .dropna()
    )
    roles = read_announced_casts(work, opened_performances).select(
        "performance_id", "role_name", "artist_name"
    )
    return (
        opened_performances.distinct()
        .join(roles.distinct(), "performance_id")
        .select("viewer_id", *roles.columns)
    )


def previously_seen_artists(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """For each performance that a viewer opened, list where they have seen its artists before."""
    work = Workspace(spark, data_dir, **settings)
    return find_earlier_sightings(
        _read_opened_casts(work), resolve_visits(work), work.casts.read()
    )


def seen_history_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build the "seen before" note for each viewer and artist."""
    work = Workspace(spark, data_dir, **settings)
    casts_with_roles = work.casts.read().where("role_name IS NOT NULL")
    return build_history_notes(build_sightings(resolve_visits(work), casts_with_roles))


def cast_sheet_with_seen_notes(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build the cast sheet for every opened performance, flagging artists the viewer has seen."""
    work = Workspace(spark, data_dir, **settings)
    sightings = build_sightings(resolve_visits(work), work.casts.read())
    return build_cast_sheets(materialise(_read_opened_casts(work)), sightings)


def cast_sheet_with_full_history(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build cast sheets from the full history, including name variants and archived visits.

    Artists are matched and displayed by canonical name. Visits that predate the events table come
    from the viewers' landed seen casts snapshots.
    """
    work = Workspace(spark, data_dir, **settings)
    name_mapping = publish_names(work)
    casts = with_resolved_names(work.casts.read(), name_mapping)
    archive = with_resolved_names(
        parse_seen_cast_documents(work.landed("store_documents")), name_mapping
    )
    opened_casts = with_resolved_names(
        _read_opened_casts(work), name_mapping
    ).distinct()
    sightings = build_sightings(resolve_visits(work), casts).unionByName(
        sightings_from_archive(archive)
    )
    return build_cast_sheets(materialise(opened_casts), sightings)
