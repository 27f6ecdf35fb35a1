"""Artist analytics across all casts: career summaries, stand-ins and the co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
)

from houselights.domain import ENSEMBLES
from houselights.functions.text import trim
from houselights.functions.times import local_month
from houselights.operators.graphs import connected_components, page_rank
from houselights.operators.joins import join_lookup
from houselights.operators.keyed import first_per_key
from houselights.operators.partners import SMALL_GROUP_THRESHOLD, Cooccurrences
from houselights.operators.series import with_row_number, text_range_bucket
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Workspace

MAX_PARTNERS = 5
PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error under 1%.
SKETCH_BITS = 14


def get_artist_appearances(casts: DataFrame) -> DataFrame:
    """Return cast rows with trimmed artist names, excluding ensembles and blank names."""
    trimmed = casts.withColumn("artist_name", trim("artist_name"))
    return trimmed.where(~col("artist_name").isin("", *ENSEMBLES))


def build_memberships(casts: DataFrame) -> DataFrame:
    """Build distinct artist (``member``) and performance (``group``) pairs for graph operators."""
    return materialise(
        get_artist_appearances(casts)
        .selectExpr("artist_name AS member", "performance_id AS group")
        .distinct()
    )


def summarise_careers(casts: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate each artist's performance, venue and stand-in counts, top role and date range."""
    appearances = get_artist_appearances(casts)
    start_ranges = events.groupBy("performance_id").agg(
        F.min("starts_utc").alias("first_start"),
        F.max("starts_utc").alias("last_start"),
    )
    performance_stats = (
        appearances.groupBy("artist_name", "performance_id")
        .agg(bool_or("is_replacing").alias("stood_in"))
        .transform(join_lookup, start_ranges, ["performance_id"], "left")
        .groupBy("artist_name")
        .agg(
            count("*").alias("performance_count"),
            count_if("stood_in").alias("stand_in_count"),
            F.min("first_start").alias("first_starts_utc"),
            F.max("last_start").alias("last_starts_utc"),
        )
    )
    venue_counts = appearances.groupBy("artist_name").agg(
        count_distinct("venue_id").alias("venue_count")
    )
    role_counts = (
        appearances.where("role_name IS NOT NULL")
        .groupBy("artist_name", col("role_name").alias("top_role"))
        .agg(count_distinct("performance_id").alias("times"))
    )
    top_roles = first_per_key(role_counts, ["artist_name"], [desc("times"), "top_role"])
    careers = performance_stats.join(venue_counts, "artist_name").join(
        top_roles, "artist_name", "left"
    )
    return careers.select(
        "artist_name",
        "performance_count",
        "venue_count",
        "stand_in_count",
        "top_role",
        "first_starts_utc",
        "last_starts_utc",
    )


def count_stand_in_pairs(casts: DataFrame) -> DataFrame:
    """Return each stand-in's performance count, share and rank per replaced artist."""
    pair_counts = materialise(
        casts.where("is_replacing")
        .select(
            trim("replaced_name").alias("replaced_name"),
            trim("artist_name").alias("stand_in_name"),
            "performance_id",
        )
        .where("replaced_name != '' AND stand_in_name != ''")
        .groupBy("replaced_name", "stand_in_name")
        .agg(count_distinct("performance_id").alias("performance_count"))
    )
    totals = pair_counts.groupBy("replaced_name").agg(
        F.sum("performance_count").alias("total")
    )
    sort_bucket = struct(-col("performance_count"), text_range_bucket("stand_in_name"))
    return (
        with_row_number(
            pair_counts, ["replaced_name"], ["stand_in_name"], sort_bucket, "cover_no"
        )
        .transform(join_lookup, totals, ["replaced_name"])
        .selectExpr(
            *pair_counts.columns, "performance_count / total AS cover_share", "cover_no"
        )
    )


def find_top_partners(
    memberships: DataFrame,
    top_n: int = MAX_PARTNERS,
    small_cast: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Find each artist's most frequent partners and the Jaccard similarity of their performances."""
    performance_counts = memberships.groupBy("member").count()
    return (
        Cooccurrences(memberships, small_cast)
        .top(top_n)
        .transform(join_lookup, performance_counts.toDF("member", "own"), ["member"])
        .transform(
            join_lookup, performance_counts.toDF("partner", "theirs"), ["partner"]
        )
        .selectExpr(
            "member AS artist_name",
            "partner_no",
            "partner AS partner_name",
            "shared AS shared_count",
            "shared / (own + theirs - shared) AS overlap",
        )
    )


def find_artist_components(memberships: DataFrame) -> DataFrame:
    """Label each artist with their connected component's size and first name in sort order."""
    components = materialise(connected_components(memberships))
    component_stats = components.groupBy("component").agg(
        F.min("member").alias("circle_name"), count("*").alias("circle_size")
    )
    return join_lookup(components, component_stats, ["component"]).selectExpr(
        "member AS artist_name", "circle_name", "circle_size"
    )


def compute_artist_pagerank(
    memberships: DataFrame, small_cast: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Compute each artist's PageRank and partner count in the graph of shared performances."""
    scores, partner_counts = run_in_parallel(
        memberships.sparkSession,
        lambda: page_rank(memberships, PAGERANK_ITERATIONS, PAGERANK_DAMPING),
        lambda: materialise(Cooccurrences(memberships, small_cast).counts()),
    )
    return scores.join(partner_counts, "member", "left").selectExpr(
        "member AS artist_name", "score", "coalesce(partner_count, 0) AS partner_count"
    )


def estimate_monthly_artists(casts: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate distinct artists per venue and month, merging the HLL sketches for rollup totals."""
    performance_months = events.where("starts_utc IS NOT NULL").select(
        "performance_id", "venue_id", local_month("starts_utc").alias("month_start")
    )
    grain = "CASE grouping_id() WHEN 0 THEN 'venue_month' WHEN 1 THEN 'month' ELSE 'all' END"
    return (
        get_artist_appearances(casts)
        .select("performance_id", "artist_name")
        .join(performance_months.distinct(), "performance_id")
        .groupBy("month_start", "venue_id")
        .agg(hll_sketch_agg("artist_name", SKETCH_BITS).alias("sketch"))
        .rollup("month_start", "venue_id")
        .agg(
            expr(grain).alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("artist_count"),
        )
        .select("grain", "venue_id", "month_start", "artist_count")
    )


def artist_careers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Summarise each artist's appearances across all stored casts."""
    work = Workspace(spark, data_dir, **settings)
    return summarise_careers(work.casts.read(), work.events.read())


def replacement_pairs(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count how often each stand-in replaced each artist."""
    return count_stand_in_pairs(Workspace(spark, data_dir, **settings).casts.read())


def artist_partnerships(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find each artist's five most frequent stage partners, in casts of any size."""
    return find_top_partners(
        build_memberships(Workspace(spark, data_dir, **settings).casts.read())
    )


def artist_circles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Group artists into connected components ("circles") linked by shared performances."""
    return find_artist_components(
        build_memberships(Workspace(spark, data_dir, **settings).casts.read())
    )


def artist_influence_rank(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Score each artist's centrality in the graph of shared performances."""
    return compute_artist_pagerank(
        build_memberships(Workspace(spark, data_dir, **settings).casts.read())
    )


def approx_artists_per_month(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Estimate the number of distinct artists by venue and month, by month, and overall."""
    work = Workspace(spark, data_dir, **settings)
    return estimate_monthly_artists(work.casts.read(), work.events.read())
