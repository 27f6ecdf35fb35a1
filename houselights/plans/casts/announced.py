"""Parse announced casts from API payloads, substituting stand-ins for the artists they replace."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    replace,
    struct,
    transform,
    when,
)

from houselights.domain import CAST_API_URL
from houselights.functions.text import trim
from houselights.functions.typed_json import ARRAY_LENGTH, from_document, with_document
from houselights.operators.joins import present_in
from houselights.plans.landing.screening import (
    read_latest_valid_payloads,
    validate_payloads,
)
from houselights.sources.payloads import included, filter_by_type
from houselights.sources.workspace import Workspace

ROLE_COLUMNS = ["role_name", "artist_name", "is_replacing", "replaced_name"]
CAST_COLUMNS = ["performance_id", "venue_id", *ROLE_COLUMNS]

# Prefix that the site adds to a stand-in's role name.
_STAND_IN_MARKER = "R "


def _is_replaced(entry: Column) -> Column:
    return entry["id"].contains("replaced").eqNullSafe(True)


def _is_stand_in(entry: Column) -> Column:
    return entry["id"].contains("-replacement").eqNullSafe(True)


def _extract_cast_entries(parsed_payloads: DataFrame) -> DataFrame:
    """Return one row per original cast ``entry``, with its payload's ``slug`` and ``stand_ins``."""

    def filter_included(entry_type: str) -> Column:
        return F.filter("included", lambda entry: entry["type"] == entry_type)

    def parse_stand_in(entry: Column) -> Column:
        role = replace(entry["attributes"]["role"], lit(_STAND_IN_MARKER))
        return struct(role.alias("role"), entry["attributes"]["name"].alias("name"))

    original_cast = F.filter(
        "members", lambda entry: _is_replaced(entry) | ~_is_stand_in(entry)
    )
    return (
        parsed_payloads.where(from_document("data", ARRAY_LENGTH) > 0)
        .withColumn("included", included("cast"))
        .withColumn(
            "slug", get(filter_included("accountEvent"), 0)["attributes"]["slug"]
        )
        .withColumn("members", filter_included("accountCast"))
        .withColumn(
            "stand_ins", transform(F.filter("members", _is_stand_in), parse_stand_in)
        )
        .withColumn("entry", explode(original_cast))
    )


def cast_rows(parsed_payloads: DataFrame) -> DataFrame:
    """Flatten parsed cast payloads into casts table rows, skipping payloads with empty ``data``.

    A replaced entry produces one row per stand-in with the same role (ignoring the stand-in
    marker), or one row with a null artist if none match. Replaced entries and stand-ins are in the
    same payload, so matching them needs no shuffle.
    """
    matching_stand_ins = (
        "filter(stand_ins, cover -> cover.role <=> entry.attributes.role)"
    )
    names_expr = (
        f"IF(is_replacing, {matching_stand_ins}.name, array(entry.attributes.name))"
    )
    performance_id = col("performance_id").cast("string")
    return (
        _extract_cast_entries(parsed_payloads)
        .withColumn("is_replacing", _is_replaced(col("entry")))
        .withColumn("name", explode_outer(expr(names_expr)))
        .select(
            performance_id,
            "venue_id",
            col("entry.attributes.role").alias("role_name"),
            trim("name").alias("artist_name"),
            "is_replacing",
            when(col("is_replacing"), trim("entry.attributes.name")).alias(
                "replaced_name"
            ),
            concat(lit(CAST_API_URL), performance_id).alias("source_url"),
            "slug",
            lit(None).cast("string").alias("season_id"),
            "payload_id",
            "fetched_at",
        )
    )


def read_announced_casts(
    work: Workspace, performances: DataFrame | None = None
) -> DataFrame:
    """Read the cast from each performance's latest valid payload, reporting invalid payloads.

    If `performances` is given, only their payloads are parsed. It must have a string
    ``performance_id`` column.
    """
    payloads = work.landed("api_payloads")
    if performances is not None:
        keyed_payloads = payloads.withColumn(
            "id_text", col("performance_id").cast("string")
        )
        requested_ids = performances.selectExpr("performance_id AS id_text")
        payloads = present_in(keyed_payloads, requested_ids, ["id_text"]).drop(
            "id_text"
        )
    return cast_rows(
        read_latest_valid_payloads(work, "cast", "performance_id", payloads)
    )


def diff_first_and_last_casts(
    payloads: DataFrame, valid_headers: DataFrame
) -> DataFrame:
    """Return role-artist pairs that differ between a performance's first and last valid payloads.

    Those two payloads are selected from `valid_headers`, so intermediate versions are not parsed
    again. A performance is skipped if either version has no artists.
    """
    version = struct("fetched_at", "payload_id")
    first_last_ids = (
        valid_headers.dropna(subset="performance_id")
        .groupBy("performance_id")
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
        .where("oldest != newest")
        .selectExpr(
            "explode(array(oldest.payload_id, newest.payload_id)) AS payload_id"
        )
    )
    casts = cast_rows(
        with_document(payloads.join(first_last_ids, "payload_id", "left_semi"), "body")
    )
    performance_window = Window.partitionBy("performance_id")
    return (
        casts.dropna(subset="artist_name")
        .repartition("performance_id")
        .groupBy("performance_id", "role_name", "artist_name")
        .agg(F.min(version).alias("since"), F.max(version).alias("until"))
        .withColumn(
            "has_joined", col("since") > F.min("since").over(performance_window)
        )
        .withColumn("has_left", col("until") < F.max("until").over(performance_window))
        .where("has_joined OR has_left")
        .selectExpr(
            "CAST(performance_id AS BIGINT)",
            "role_name",
            "artist_name",
            "IF(has_joined, 'joined', 'left') AS change_kind",
        )
    )


def cast_payload_normalise(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Normalise each performance's latest valid cast payload into cast rows."""
    return read_announced_casts(Workspace(spark, data_dir, **settings)).select(
        *CAST_COLUMNS, "slug"
    )


def cast_changes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Show who has joined or left each performance since its cast was first announced."""
    work = Workspace(spark, data_dir, **settings)
    payloads = filter_by_type(work.landed("api_payloads"), "cast")
    return diff_first_and_last_casts(payloads, validate_payloads(work, "cast"))
