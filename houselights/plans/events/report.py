"""Per-production report of run dates and artist, audience and seat metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from houselights.operators.joins import join_lookup
from houselights.operators.keyed import first_per_key
from houselights.plans.casts.artists import get_artist_appearances
from houselights.plans.casts.seen import resolve_visits
from houselights.plans.events.productions import VENUE_PRODUCTION_KEY
from houselights.plans.seats.polls import (
    count_distinct_seats,
    filter_by_polls,
    is_free,
    get_latest_polls,
)
from houselights.plans.tasks.requests import read_seats_calls
from houselights.session import materialise
from houselights.sources.workspace import Workspace


def summarise_production_runs(events: DataFrame) -> DataFrame:
    """Return each production's most frequent title, first and last start, and performance count."""
    title_counts = (
        events.dropna(subset="title").groupBy(*VENUE_PRODUCTION_KEY, "title").count()
    )
    top_titles = first_per_key(
        title_counts, VENUE_PRODUCTION_KEY, [desc("count"), "title"]
    ).drop("count")
    runs = events.groupBy(*VENUE_PRODUCTION_KEY).agg(
        F.min("starts_utc").alias("first_starts_utc"),
        F.max("starts_utc").alias("last_starts_utc"),
        count_distinct("performance_id").alias("performance_count"),
    )
    return top_titles.join(runs, VENUE_PRODUCTION_KEY, "right")


def compute_production_metrics(
    events: DataFrame,
    casts: DataFrame,
    visits: DataFrame,
    calls: DataFrame,
    seat_polls: DataFrame,
) -> DataFrame:
    """Enrich :func:`summarise_production_runs` with metrics matched by performance id.

    Each table is aggregated to production level separately to avoid join fan-out.
    """
    production_lookup = materialise(
        events.select(*VENUE_PRODUCTION_KEY, "performance_id").dropna().distinct()
    )

    def agg_by_production(df: DataFrame, *aggregates: Column) -> DataFrame:
        joined = join_lookup(df.drop("venue_id"), production_lookup, ["performance_id"])
        return joined.groupBy(*VENUE_PRODUCTION_KEY).agg(*aggregates)

    request_counts = calls.groupBy("performance_id").count()
    latest_polls = filter_by_polls(seat_polls, get_latest_polls(seat_polls))
    seat_counts = count_distinct_seats(
        latest_polls, ["performance_id"], seats=lit(True), free=is_free()
    )
    metrics = [
        agg_by_production(
            get_artist_appearances(casts),
            count_distinct("artist_name").alias("artist_count"),
        ),
        agg_by_production(
            casts.where("is_replacing").select("performance_id").distinct(),
            count("*").alias("stand_in_count"),
        ),
        agg_by_production(visits, count_distinct("viewer_id").alias("viewer_count")),
        agg_by_production(request_counts, F.sum("count").alias("request_count")),
        agg_by_production(
            seat_counts.withColumn(
                "performance_id", col("performance_id").cast("string")
            ),
            F.sum("seats").alias("seat_count"),
            F.sum("free").alias("free_count"),
        ),
    ]
    runs = summarise_production_runs(events)
    return reduce(
        lambda acc, df: acc.join(df, VENUE_PRODUCTION_KEY, "left"), metrics, runs
    ).fillna(0)


def production_report(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Combine calendar, cast, visit, request and seat data to compare productions.

    Seat counts use each performance's latest poll. An id shared by two productions counts for both.
    """
    work = Workspace(spark, data_dir, **settings)
    return compute_production_metrics(
        work.events.read(),
        work.casts.read(),
        resolve_visits(work),
        read_seats_calls(work),
        work.landed("seat_polls"),
    )
