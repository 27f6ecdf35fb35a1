"""Parse polls that landed as four raw JSON responses into priced seats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by

from houselights.functions.typed_json import with_document
from houselights.operators.keyed import first_per_key
from houselights.plans.seats.polls import SEAT_KEY, is_free, seat_name
from houselights.session import materialise
from houselights.sources.payloads import entries, filter_by_type, with_verdict
from houselights.sources.workspace import Workspace

RAW_POLL_KEY = ["venue_id", "performance_id", "fetched_at"]
RESPONSE_TYPES = ("seats", "prices", "zone_ids", "price_types")


def assemble_raw_polls(payloads: DataFrame) -> DataFrame:
    """Return each raw poll's latest parseable payload id per type, and any ``refusal`` reason."""
    filter_template = "FILTER (WHERE payload_type = '{}' AND entry_count IS NOT NULL)"
    latest_id_aggs = [
        expr(f"max(payload_id) {filter_template.format(name)} AS {name}")
        for name in RESPONSE_TYPES
    ]
    latest_empty_id = expr(
        "max(payload_id) FILTER (WHERE verdict = 'no_prices') AS last_empty"
    )
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN 'no readable {name}'" for name in RESPONSE_TYPES
    )
    return (
        with_verdict(
            filter_by_type(payloads, *RESPONSE_TYPES).dropna(subset="performance_id")
        )
        .groupBy(*RAW_POLL_KEY)
        .agg(*latest_id_aggs, latest_empty_id)
        .withColumn(
            "refusal",
            expr(f"CASE {when_clauses} WHEN prices = last_empty THEN 'no prices' END"),
        )
        .drop("last_empty")
    )


def parse_raw_seats(payloads: DataFrame, accepted_polls: DataFrame) -> DataFrame:
    """Parse the seats of the polls accepted by :func:`assemble_raw_polls`.

    Only seats with price rows and a zone are returned, each with its lowest enabled price.
    """

    def parse_response(payload_type: str) -> DataFrame:
        payload_ids = accepted_polls.select(col(payload_type).alias("payload_id"))
        accepted_payloads = filter_by_type(payloads, payload_type).join(
            payload_ids, "payload_id", "left_semi"
        )
        return entries(
            with_document(accepted_payloads, "body"), payload_type, RAW_POLL_KEY
        )

    zone_key = [*RAW_POLL_KEY, "zone_id"]
    prices = (
        parse_response("prices")
        .groupBy(*zone_key)
        .agg(expr("min(price) FILTER (WHERE is_enabled) AS price"))
    )
    zone_names = (
        parse_response("zone_ids")
        .groupBy(*zone_key)
        .agg(min_by("zone_name", "entry_no").alias("zone_name"))
    )
    seats = parse_response("seats").join(prices.join(zone_names, zone_key), zone_key)
    return first_per_key(
        seats, [*RAW_POLL_KEY, *SEAT_KEY], ["price", "entry_no"]
    ).select(
        *RAW_POLL_KEY,
        *SEAT_KEY,
        seat_name(),
        "zone_name",
        "price",
        is_free().eqNullSafe(True).alias("is_available"),
    )


def seats_from_raw_payloads(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Parse the raw responses of each poll into priced seats. Incomplete polls are reported."""
    workspace = Workspace(spark, data_dir, **settings)
    payloads = workspace.landed("api_payloads")
    polls = materialise(assemble_raw_polls(payloads))
    workspace.report(
        "refused_polls",
        polls.where("refusal IS NOT NULL").select(*RAW_POLL_KEY, "refusal"),
    )
    return parse_raw_seats(payloads, polls.where("refusal IS NULL"))
