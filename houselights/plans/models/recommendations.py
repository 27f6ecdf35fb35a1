"""Popularity-based title recommendations for viewers.

An *item* is a title at a venue. A viewer's next item depends mostly on what has been playing
since their last visit, so items are scored by viewer count from that month onwards. Viewers with
the same last-visit month share one ranking per venue. Each viewer is joined only to its top
entries, which avoids a cross join of viewers and items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, struct

from houselights.functions.times import local_month
from houselights.operators.joins import join_lookup, with_presence
from houselights.operators.keyed import top_n_per_key
from houselights.operators.series import with_row_number, text_range_bucket
from houselights.plans.casts.seen import resolve_visits
from houselights.session import materialise
from houselights.sources.workspace import Workspace

MAX_SUGGESTIONS = 5

# Viewers with at least this many items get recommendations, and their latest item is held out.
MIN_ITEMS = 3

# Weight of visits before the ranking's reference month. Mainly acts as a tie-breaker.
EARLIER_VISIT_WEIGHT = 0.001

ITEM_KEY = ["venue_id", "title"]


def split_holdout_items(visits: DataFrame) -> DataFrame:
    """Return each viewer's distinct items with the ``month`` first seen and ``is_held_out``."""
    items = visits.groupBy("viewer_id", *ITEM_KEY).agg(
        F.min("starts_utc").alias("first_seen")
    )
    sort_key = struct("first_seen", *ITEM_KEY)
    viewers = items.groupBy("viewer_id").agg(
        (count("*") >= MIN_ITEMS).alias("is_advised"), F.max(sort_key).alias("latest")
    )
    return join_lookup(items, viewers, ["viewer_id"]).select(
        "viewer_id",
        *ITEM_KEY,
        local_month("first_seen").alias("month"),
        "is_advised",
        (col("is_advised") & (sort_key == col("latest"))).alias("is_held_out"),
    )


def build_viewer_profiles(training: DataFrame) -> DataFrame:
    """Return each eligible viewer's ``known_items`` count per venue and overall ``last_month``."""
    eligible = training.where("is_advised")
    last_months = eligible.groupBy("viewer_id").agg(F.max("month").alias("last_month"))
    return (
        eligible.groupBy("viewer_id", "venue_id")
        .agg(count("*").alias("known_items"))
        .transform(join_lookup, last_months, ["viewer_id"])
    )


def fit_rankings(training: DataFrame, venue_months: DataFrame) -> DataFrame:
    """Compute each item's ``score`` and rank (``place``) per given venue and ``last_month``.

    Model size scales with the number of items times the number of calendar months.
    """
    recent_visits = "sum(IF(month >= last_month, count, 0))"
    scores = (
        training.groupBy(*ITEM_KEY, "month")
        .count()
        .transform(
            join_lookup,
            venue_months.select("venue_id", "last_month").distinct(),
            ["venue_id"],
        )
        .groupBy(*ITEM_KEY, "last_month")
        .agg(
            expr(
                f"{recent_visits} + {EARLIER_VISIT_WEIGHT}D * (sum(count) - {recent_visits}) AS score"
            )
        )
    )
    ranking_key = ["venue_id", "last_month"]
    sort_bucket = struct(-col("score"), text_range_bucket("title"))
    return with_row_number(
        materialise(scores), ranking_key, ["title"], sort_bucket, "place"
    )


def recommend_items(
    rankings: DataFrame, profiles: DataFrame, training: DataFrame
) -> DataFrame:
    """Return the top unseen items for each viewer from :func:`build_viewer_profiles`.

    The top ``known_items + MAX_SUGGESTIONS`` candidates suffice even if all seen items rank first.
    """
    candidate_ranks = explode(
        expr(f"sequence(1, int(known_items) + {MAX_SUGGESTIONS})")
    )
    candidates = (
        profiles.withColumn("place", candidate_ranks)
        .join(rankings, ["venue_id", "last_month", "place"])
        .join(training, ["viewer_id", *ITEM_KEY], "left_anti")
    )
    top_items = top_n_per_key(
        candidates,
        ["viewer_id"],
        [desc("score"), *ITEM_KEY],
        MAX_SUGGESTIONS,
        "suggestion_no",
    )
    return top_items.select("viewer_id", "suggestion_no", *ITEM_KEY, "score")


def viewer_recommendations(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Recommend five titles to each eligible viewer, holding out their latest title.

    Saves the rankings as a table and reports the hit rate on the held-out titles.
    """
    work = Workspace(spark, data_dir, **settings)
    items = materialise(split_holdout_items(resolve_visits(work)))
    training = items.where("NOT is_held_out")
    profiles = build_viewer_profiles(training)
    rankings = work.publish("models/title_rankings", fit_rankings(training, profiles))
    suggestions = work.publish(
        "suggestions", recommend_items(rankings, profiles, training)
    )
    held_out = with_presence(
        items.where("is_held_out"), suggestions, ["viewer_id", *ITEM_KEY], "is_hit"
    )
    work.report(
        "suggestion_quality",
        held_out.selectExpr(
            "count(*) AS viewers",
            "count_if(is_hit) AS hits",
            "avg(double(is_hit)) AS hit_rate",
        ),
    )
    return suggestions
