"""Schemas, validation and parsing for landed API responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode, when

from houselights.functions.text import trim
from houselights.functions.typed_json import (
    ARRAY,
    ARRAY_LENGTH,
    BOOLEAN,
    INTEGER,
    NUMBER,
    TEXT,
    Members,
    from_document,
    members,
    strict_string_type,
    with_document,
)
from houselights.sources.schemas import LINKS_SCHEMA

_LINKS_TYPE = strict_string_type(LINKS_SCHEMA)
_PERFORMANCES_TYPE = strict_string_type(
    "array<struct<date string, performanceType string>>"
)

# Entry schema per payload type, mapping each output column to its JSON path and type.
ENTRY_SCHEMAS: dict[str, Members] = {
    "events": {
        "event_type": ("type", TEXT),
        "production_id": ("id", TEXT),
        "title": ("attributes.title", TEXT),
        "slug": ("attributes.slug", TEXT),
        "is_cancelled": ("attributes.isCancelled", BOOLEAN),
        "performances": ("attributes.performances", _PERFORMANCES_TYPE),
        "source_type": ("attributes.sourceType", TEXT),
        "carousel_description": ("attributes.carouselDescription", TEXT),
        "run_start": ("attributes.startTime", TEXT),
        "run_end": ("attributes.endTime", TEXT),
        "is_hidden": ("attributes.isHiddenFromTicketsAndEvents", BOOLEAN),
        "locations": ("relationships.locations", _LINKS_TYPE),
        "tag_links": ("relationships.tags", _LINKS_TYPE),
        "booking_seasons": ("relationships.bookingSeasons", _LINKS_TYPE),
        "performance_times": ("relationships.performanceTimes", _LINKS_TYPE),
        "on_sale_dates": ("relationships.onSaleDates", _LINKS_TYPE),
        "run_links": ("relationships.runs", _LINKS_TYPE),
    },
    "cast": {"activity_id": ("id", TEXT)},
    "seats": {
        "seat_id": ("Id", INTEGER),
        "seat_row": ("SeatRow", TEXT),
        "seat_number": ("SeatNumber", TEXT),
        "screen_id": ("ScreenId", INTEGER),
        "zone_id": ("ZoneId", INTEGER),
        "section_id": ("SectionId", INTEGER),
        "seat_status_id": ("SeatStatusId", INTEGER),
    },
    "prices": {
        "zone_id": ("ZoneId", INTEGER),
        "price_type_id": ("PriceTypeId", INTEGER),
        "price": ("Price", NUMBER),
        "is_enabled": ("Enabled", BOOLEAN),
    },
    "zone_ids": {
        "zone_id": ("Zone.Id", INTEGER),
        "zone_description": ("Zone.Description", TEXT),
        "zone_group_id": ("Zone.ZoneGroup.Id", INTEGER),
        "zone_name": ("Zone.ZoneGroup.AliasDescription", TEXT),
    },
    "price_types": {
        "price_type_id": ("Id", INTEGER),
        "price_type_name": ("Description", TEXT),
    },
    "seat_statuses": {
        "seat_status_id": ("Id", INTEGER),
        "status_code": ("StatusCode", TEXT),
    },
}

# These payload types are JSON objects, with entries in ``data`` and related resources in
# ``included``. All other types are top-level arrays of entries.
INCLUDED_ATTRIBUTES = {
    "events": "title string",
    "cast": "name string, role string, slug string",
}

HEADER_COLUMNS = [
    "payload_id",
    "venue_id",
    "payload_type",
    "performance_id",
    "fetched_at",
]


def filter_by_type(payloads: DataFrame, *payload_types: str) -> DataFrame:
    """Return the payloads of the given types."""
    return payloads.where(col("payload_type").isin(*payload_types))


def with_verdict(payloads: DataFrame) -> DataFrame:
    """Parse and validate payloads, adding ``document``, ``entry_count`` and ``verdict`` columns.

    The verdict is ``unknown_type``, ``empty``, ``not_json``, ``wrong_shape``, ``no_prices`` or
    ``ok``. Only the last two are valid and have a non-null entry count.
    """
    payload_type = col("payload_type")
    count_col = col("entry_count")
    is_known = payload_type.isin(*ENTRY_SCHEMAS)
    is_object = payload_type.isin(*INCLUDED_ATTRIBUTES)
    has_included = from_document("included", ARRAY_LENGTH).isNotNull()
    data_length = when(has_included, from_document("data", ARRAY_LENGTH))
    entry_count = when(is_object, data_length).when(
        is_known, from_document("", ARRAY_LENGTH)
    )
    verdict = (
        when(~is_known, "unknown_type")
        .when((payload_type == "prices") & (count_col == 0), "no_prices")
        .when(count_col.isNotNull(), "ok")
        .when(isnotnull("document"), "wrong_shape")
        .when(trim("body") != "", "not_json")
        .otherwise("empty")
    )
    parsed_df = with_document(payloads, "body").withColumn("entry_count", entry_count)
    return parsed_df.withColumn("verdict", verdict)


def select_valid_payloads(validated_df: DataFrame) -> DataFrame:
    """Return the header columns and parsed ``document`` of payloads that passed validation."""
    return validated_df.where("entry_count IS NOT NULL").select(
        *HEADER_COLUMNS, "document"
    )


def select_invalid_payloads(validated_df: DataFrame) -> DataFrame:
    """Return the header columns and ``verdict`` of payloads that failed validation."""
    return validated_df.where("entry_count IS NULL").select(*HEADER_COLUMNS, "verdict")


def included(payload_type: str) -> Column:
    """Extract a parsed payload's ``included`` array as structs of type, id and attributes."""
    attributes = INCLUDED_ATTRIBUTES[payload_type]
    schema = f"array<struct<type string, id string, attributes struct<{attributes}>>>"
    return from_document("included", strict_string_type(schema))


def entries(
    parsed_df: DataFrame, payload_type: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode parsed payloads into one typed row per entry, with ``entry_no`` and `keep_cols`."""
    entry_array = from_document(
        "data" if payload_type in INCLUDED_ATTRIBUTES else "", ARRAY
    )
    entries_df = parsed_df.select(
        *keep_cols, posexplode(entry_array).alias("entry_no", "entry")
    )
    return entries_df.select(
        *keep_cols, "entry_no", *members("entry", ENTRY_SCHEMAS[payload_type])
    )
