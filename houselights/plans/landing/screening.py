"""Validate landed payloads and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from houselights.functions.typed_json import with_document
from houselights.operators.joins import join_lookup, join_nulls_equal
from houselights.operators.keyed import latest_per_key
from houselights.session import materialise
from houselights.sources.payloads import (
    HEADER_COLUMNS,
    filter_by_type,
    select_valid_payloads,
    select_invalid_payloads,
    with_verdict,
)
from houselights.sources.workspace import Workspace


def validate_payloads(work: Workspace, payload_type: str) -> DataFrame:
    """Report invalid payloads of the given type and return the headers of the valid ones."""
    validated = with_verdict(filter_by_type(work.landed("api_payloads"), payload_type))
    results = materialise(validated.drop("body", "document"))
    work.report(f"unreadable_{payload_type}_payloads", select_invalid_payloads(results))
    return results.where("entry_count IS NOT NULL").select(*HEADER_COLUMNS)


def _find_fallback_payloads(
    payloads: DataFrame, failed: DataFrame, key: str
) -> DataFrame:
    """Return the latest valid payload and any other invalid ones for each key in `failed`.

    Each invalid payload gets its own group, so a single pass over the bodies finds both.
    """
    candidates = join_lookup(
        payloads, failed.selectExpr(key, "payload_id AS failed_id"), [key]
    )
    validated = with_verdict(candidates.where("payload_id != failed_id")).drop(
        "document"
    )
    grouped = validated.withColumn(
        "failed_id", expr("IF(entry_count IS NULL, payload_id, NULL)")
    )
    return latest_per_key(grouped, [key, "failed_id"], "fetched_at", "payload_id").drop(
        "failed_id"
    )


def read_latest_valid_payloads(
    work: Workspace, payload_type: str, key: str, payloads: DataFrame | None = None
) -> DataFrame:
    """Parse the latest valid payload per key from `payloads`, defaulting to all landed payloads.

    The latest payload is identified from headers alone. Older bodies are parsed only for keys
    whose latest payload is invalid, and every invalid payload encountered is reported. Selected
    bodies are materialised as text, as reparsing is cheaper than storing the parsed form.
    """
    payloads = work.landed("api_payloads") if payloads is None else payloads
    payloads = filter_by_type(payloads, payload_type).where(isnotnull(key))
    latest_id_expr = expr(
        "max(struct(fetched_at, payload_id)).payload_id AS payload_id"
    )
    latest_ids = materialise(payloads.groupBy(key).agg(latest_id_expr).drop(key))
    latest_payloads = filter_by_type(work.landed("api_payloads"), payload_type).join(
        latest_ids, "payload_id", "semi"
    )
    validated = materialise(with_verdict(latest_payloads).drop("document"))
    if not select_invalid_payloads(validated).isEmpty():
        validated = validated.unionByName(
            materialise(
                _find_fallback_payloads(
                    payloads, select_invalid_payloads(validated), key
                )
            )
        )
    work.report(
        f"unreadable_{payload_type}_payloads", select_invalid_payloads(validated)
    )
    return select_valid_payloads(with_document(validated, "body"))


def with_route(payloads: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``route``: the payload type if valid, else ``unknown`` or ``failed``."""
    route = """CASE verdict
        WHEN 'ok' THEN payload_type WHEN 'unknown_type' THEN 'unknown' ELSE 'failed' END"""
    validated = with_verdict(payloads).drop("document")
    return validated.selectExpr(
        "*", "sha2(body, 256) AS body_digest", f"{route} AS route"
    )


def with_duplicate_flag(routed: DataFrame) -> DataFrame:
    """Flag duplicates of an earlier response as ``is_repeat``, comparing bodies by digest."""
    dedup_key = [
        "venue_id",
        "payload_type",
        "performance_id",
        "fetched_at",
        "body_digest",
    ]
    first_ids = routed.groupBy(*dedup_key).agg(F.min("payload_id").alias("first_id"))
    joined = join_nulls_equal(routed, first_ids, dedup_key)
    return joined.withColumn("is_repeat", expr("payload_id > first_id")).drop(
        "first_id"
    )


def payload_validation(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Validate each landed payload against its type's schema and partition the output by route.

    Valid payloads are partitioned by type, unknown types pass through unchanged, and failures
    are quarantined with their validation result. Bodies are parsed once and never shuffled.
    """
    work = Workspace(spark, data_dir, **settings)
    routed = with_route(work.landed("api_payloads"))
    published = work.publish("payloads", routed, partition_by=["route"], gather=False)
    return with_duplicate_flag(published).select(
        "payload_id", "payload_type", "verdict", "entry_count", "is_repeat"
    )
