"""Hall zones: the names the seats task recognises, and the zone catalogue for each performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from houselights.functions.text import lookup, replace_values
from houselights.sources.workspace import Workspace

# Sort order of the general zones, from the stage upwards.
ZONE_RANKS = {
    "Orchestra Stalls": 0,
    "Stalls Circle": 1,
    "Grand Tier": 2,
    "Balcony": 3,
    "Amphitheatre": 4,
    "WC Spaces": 6,
    "Companion Seat": 6,
}

# Maps each sub-zone to the general zone that contains it on the seat map.
GENERAL_ZONES = {
    "Slips": "Amphitheatre",
    "Grand Tier Boxes": "Grand Tier",
    "Balcony Boxes": "Balcony",
}

ZONE_NAME_FIELD = "zone_info.zone_group.alias_description"


def summarise_performance_zones(listings: DataFrame) -> DataFrame:
    """Return each performance's zones under every listed name, with the poll count for each."""
    group_cols = ["performance_id", "zone_id", "zone_group_id", "zone_name"]
    general_zone = replace_values("zone_name", GENERAL_ZONES)
    return (
        listings.dropna(subset="zone_id")
        .selectExpr(
            "*",
            "zone_info.zone_group.id AS zone_group_id",
            f"{ZONE_NAME_FIELD} AS zone_name",
        )
        .groupBy(*group_cols)
        .agg(
            count_distinct("polled_at").alias("poll_count"),
            F.max("polled_at").alias("last_polled_at"),
        )
        .select(
            *group_cols,
            general_zone.alias("zone_general"),
            lookup(general_zone, ZONE_RANKS).alias("zone_rank"),
            "poll_count",
            "last_polled_at",
        )
    )


def zone_catalog(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Flatten the zone listings into each performance's zones, with their order in the hall."""
    return summarise_performance_zones(
        Workspace(spark, data_dir, **settings).landed("zone_listings")
    )
