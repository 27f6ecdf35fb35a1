"""Extract activities (bookable dates) from the state embedded in production pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    expr,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from houselights.functions.markup import find_script_containing
from houselights.functions.times import parse_instant, to_local
from houselights.functions.typed_json import (
    TEXT,
    TEXT_OR_INTEGER,
    from_document,
    record_array_type,
    with_document,
)
from houselights.functions.urls import percent_decode
from houselights.session import materialise
from houselights.sources.pages import get_latest_pages
from houselights.sources.workspace import Workspace

_STATE_VARIABLE = "__INITIAL_STATE__"
_ACTIVITIES_SCHEMA = record_array_type(id=TEXT_OR_INTEGER, date=TEXT)


def parse_page_states(pages: DataFrame) -> DataFrame:
    """Parse each page's distinct ``activities``, sorted by start time; null if parsing fails."""
    encoded_state = regexp_extract(
        find_script_containing("html", _STATE_VARIABLE),
        rf'{_STATE_VARIABLE}\s*=\s*"([^"]*)"',
        1,
    )
    activities = transform(
        from_document("activities", _ACTIVITIES_SCHEMA),
        lambda activity: struct(
            parse_instant(activity["date"]).alias("starts_utc"),
            activity["id"].alias("performance_id"),
        ),
    )
    valid_activities = F.filter(
        activities,
        lambda item: item["starts_utc"].isNotNull()
        & item["performance_id"].isNotNull(),
    )
    states = pages.select(
        "page_id", "page_url", percent_decode(encoded_state).alias("state")
    )
    return with_document(states, "state").select(
        "page_id",
        "page_url",
        sort_array(array_distinct(valid_activities)).alias("activities"),
    )


def explode_activities(states: DataFrame) -> DataFrame:
    """Explode :func:`parse_page_states` output to one row per activity, numbered from 1 per page."""
    return states.select(
        "page_url", posexplode("activities").alias("index", "activity")
    ).select(
        "page_url",
        "activity.performance_id",
        "activity.starts_utc",
        to_local("activity.starts_utc").alias("starts_local"),
        expr("index + 1 AS position_no"),
    )


def read_activities(work: Workspace, urls: DataFrame | None = None) -> DataFrame:
    """Read activities from the latest page for each URL, optionally restricted to `urls`.

    Pages without a parseable state are reported, with no fallback to older versions.
    """
    states = materialise(
        parse_page_states(
            get_latest_pages(work.landed("site_pages"), "production", urls)
        )
    )
    work.report(
        "pages_without_state", states.where("activities IS NULL").drop("activities")
    )
    return explode_activities(states)


def production_activities(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Read performance ids and start times from the latest page of every production."""
    return read_activities(Workspace(spark, data_dir, **settings))
