"""Predict a zone's price as the median over other performances, which minimises absolute error.

Performances are split into folds, and all predictions are out-of-fold. A zone with no price in
the other folds falls back to the median by description, then by name, then the overall median.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    percentile,
    rint,
)

from houselights.operators.joins import join_lookup
from houselights.plans.seats.polls import PERFORMANCE_ZONE_KEY, offer_price
from houselights.plans.seats.zones import ZONE_NAME_FIELD
from houselights.session import materialise
from houselights.sources.workspace import Workspace

NUM_FOLDS = 5

# Grouping levels for the medians, in fallback order from most to least specific.
LEVELS = ("zone", "description", "name", "overall")


def build_price_examples(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the minimum offer price per performance and zone, with its fold and grouping keys."""
    zone_attributes = (
        listings.selectExpr(
            *PERFORMANCE_ZONE_KEY, "zone_info.description", f"{ZONE_NAME_FIELD} AS name"
        )
        .distinct()
        .groupBy(*PERFORMANCE_ZONE_KEY)
        .agg(
            F.min("description").alias("description"),
            F.min(lower("name")).alias("name"),
        )
    )
    return (
        prices.groupBy(*PERFORMANCE_ZONE_KEY)
        .agg(F.min(offer_price()).alias("actual_price"))
        .dropna(subset="actual_price")
        .join(zone_attributes, PERFORMANCE_ZONE_KEY, "left")
        .selectExpr(
            "*",
            "string(zone_id) AS zone",
            "'' AS overall",
            f"pmod(hash(performance_id), {NUM_FOLDS}) AS fold",
        )
    )


def fit_medians(examples: DataFrame) -> DataFrame:
    """Compute the out-of-fold ``median`` price per ``fold``, ``level`` and ``group``.

    Fold -1 uses all examples and is intended for new performances. Medians are computed from
    counts of prices rounded to whole pounds, so even the overall group is a small histogram.
    """
    return (
        examples.unpivot(["fold", "actual_price"], list(LEVELS), "level", "group")
        .dropna(subset="group")
        .groupBy("fold", "level", "group", rint("actual_price").alias("pounds"))
        .count()
        .withColumn(
            "fold", explode(expr(f"array_remove(sequence(-1, {NUM_FOLDS - 1}), fold)"))
        )
        .groupBy("fold", "level", "group")
        .agg(percentile("pounds", 0.5, col("count")).alias("median"))
    )


def predict_prices(medians: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict each example's ``expected_price``, defaulting to 0 if no other fold has a price."""
    for level in LEVELS:
        level_medians = medians.where(col("level") == level).selectExpr(
            "fold", f"group AS {level}", f"median AS by_{level}"
        )
        examples = join_lookup(examples, level_medians, ["fold", level], "left")
    expected_price = coalesce(*[f"by_{level}" for level in LEVELS], lit(0.0))
    return examples.select(
        *PERFORMANCE_ZONE_KEY,
        "actual_price",
        expected_price.alias("expected_price"),
        "by_overall",
    )


def zone_price_model(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare actual and expected zone prices to identify cheap or expensive performances.

    Saves the medians as a table and reports their out-of-fold error.
    """
    work = Workspace(spark, data_dir, **settings)
    examples = materialise(
        build_price_examples(work.landed("zone_prices"), work.landed("zone_listings"))
    )
    medians = work.publish("models/zone_prices", fit_medians(examples))
    predictions = materialise(predict_prices(medians, examples))
    metrics = predictions.selectExpr(
        "count(*) AS examples",
        "avg(abs(actual_price - expected_price)) AS mean_absolute_error",
        "avg(abs(actual_price - by_overall)) AS error_of_overall_median",
    )
    work.report("zone_price_quality", metrics)
    return predictions.drop("by_overall")
