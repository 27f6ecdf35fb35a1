"""Datasets for the hall map: the price band legend, the seats and the stage outline."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from houselights.domain import DASHBOARD_STATUSES
from houselights.functions.text import pounds_label
from houselights.operators.joins import join_lookup
from houselights.operators.keyed import top_n_per_key
from houselights.plans.seats.current import read_latest_responses
from houselights.plans.seats.hall import stored_positions
from houselights.plans.seats.polls import PERFORMANCE_SEAT_KEY, POLL_KEY, offer_price
from houselights.plans.seats.priced import (
    Responses,
    derive_table_by_performance,
    build_priced_seats,
)
from houselights.sources.workspace import Workspace

# Price bands use colours 1 to 18 in descending price order. Seats that are not on offer are grey.
BAND_COLOURS = 18
GREY_COLOUR_INDEX = 0

# The seats at either end of the front row, and the y offsets from them to the stage edges and label.
FRONT_ZONE = "Orchestra Stalls"
FRONT_ROW_ENDS = ("A1", "A29")
STAGE_DEPTHS = {"far_y": 120, "near_y": 60, "label_y": 90}


def build_price_bands(prices: DataFrame) -> DataFrame:
    """Band each poll's offers by whole pounds. A band takes its cheapest ranked offer's colour."""
    offers = (
        prices.select(*POLL_KEY, offer_price().alias("price"))
        .dropna(subset="price")
        .distinct()
    )
    ranked_offers = top_n_per_key(
        offers, POLL_KEY, [desc("price")], BAND_COLOURS, "colour_no"
    )
    return (
        offers.unionByName(ranked_offers, allowMissingColumns=True)
        .groupBy(*POLL_KEY, pounds_label("price").alias("price_label"))
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max("colour_no").alias("colour_no"),
        )
    )


def mapped_seats(seats: DataFrame, bands: DataFrame, is_available: Column) -> DataFrame:
    """Add the price label, colour and symbol used to render each priced seat on the map."""
    return (
        seats.withColumn("price_label", when(is_available, pounds_label("price")))
        .transform(join_lookup, bands, [*POLL_KEY, "price_label"], "left")
        .selectExpr(
            *seats.columns,
            "coalesce(price_label, 'Not available') AS price_label",
            f"IF(price_label IS NULL, {GREY_COLOUR_INDEX}, colour_no) AS colour_no",
            "IF(price_label IS NULL, 'circle', 'circle-open') AS symbol",
        )
    )


def build_stage_outlines(seats: DataFrame) -> DataFrame:
    """Compute the stage outline for each poll with a priced seat at either end of the front row."""
    edge_seats = seats.where(
        (col("zone_name") == FRONT_ZONE) & col("seat_name").isin(*FRONT_ROW_ENDS)
    )
    return edge_seats.groupBy(*POLL_KEY).agg(
        count("*").alias("edge_seats"),
        F.min("x").alias("left_x"),
        F.max("x").alias("right_x"),
        avg("x").alias("middle_x"),
        *[
            (avg("y") + offset).alias(col_name)
            for col_name, offset in STAGE_DEPTHS.items()
        ],
    )


def price_band_legend(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rank each poll's prices into labelled colour bands for the hall map legend."""
    return build_price_bands(
        Workspace(spark, data_dir, **settings).landed("zone_prices")
    )


def hall_map_price_bands(
    spark: SparkSession,
    data_dir: str,
    available_statuses: Collection[int] = DASHBOARD_STATUSES,
    performance_id: int | None = None,
    **settings,
) -> DataFrame:
    """Publish the hall map from the latest poll of every performance, or only `performance_id`.

    With a persistent store, a map is only rebuilt if its poll, hall or available statuses changed.
    """
    workspace = Workspace(spark, data_dir, **settings)
    responses, positions = read_latest_responses(workspace, performance_id)
    output_cols = (
        "polled_at",
        "seat_name",
        "x",
        "y",
        "price_label",
        "colour_no",
        "symbol",
    )

    def build_maps(batch: Responses) -> DataFrame:
        seats = build_priced_seats(batch, positions)
        bands = build_price_bands(batch.prices)
        styled_seats = mapped_seats(
            seats, bands, col("seat_status_id").isin(*available_statuses)
        )
        return styled_seats.select(*PERFORMANCE_SEAT_KEY, *output_cols)

    maps = derive_table_by_performance(workspace, "hall_maps", responses, build_maps)
    if performance_id is None:
        return maps.refresh(lambda: responses.digests([positions], available_statuses))
    return maps.recompute(
        spark.range(performance_id, performance_id + 1).toDF("performance_id")
    )


def stage_box(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Position the stage on each poll's hall map, based on the two ends of the front row."""
    workspace = Workspace(spark, data_dir, **settings)
    edge_positions = stored_positions(workspace).where(
        col("seat_name").isin(*FRONT_ROW_ENDS)
    )
    return build_stage_outlines(
        build_priced_seats(Responses.landed(workspace), edge_positions)
    )
