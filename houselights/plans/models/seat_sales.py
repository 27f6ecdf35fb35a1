"""Logistic regression predicting whether an available seat is taken by the next poll."""

from datetime import datetime, time, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, expr, isnotnull, lit, log1p, when

from houselights.domain import FREE
from houselights.functions.times import instant, to_epoch_micros
from houselights.operators.joins import join_lookup, join_nulls_equal
from houselights.operators.series import with_next_observation
from houselights.operators.skew import hot_rows
from houselights.plans.seats.polls import (
    PERFORMANCE_SEAT_KEY,
    POLL_KEY,
    POLL_SEAT_KEY,
    POLL_ZONE_KEY,
    count_distinct_seats,
    is_free,
    with_offer,
)
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Workspace

# The as-of date and this many full days before it are held out for scoring.
HOLDOUT_PERIOD = timedelta(days=10)

FEATURES = ["log_wait", "hall_free_share", "zone_free_share", "log_price", "has_offer"]

_EXAMPLE_COLUMNS = [*PERFORMANCE_SEAT_KEY, "polled_at", "next_polled_at", "was_taken"]


def _build_zone_features(observations: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute price, zone availability and hall availability features per poll and zone."""
    zone_counts = materialise(
        count_distinct_seats(
            observations, POLL_ZONE_KEY, seats=lit(True), free=is_free()
        )
    )
    hall_availability = zone_counts.groupBy(*POLL_KEY).agg(
        expr("sum(free) / sum(seats) AS hall_free_share")
    )
    return join_lookup(
        with_offer(zone_counts, prices, "left"), hall_availability, POLL_KEY
    ).selectExpr(
        *POLL_ZONE_KEY,
        "hall_free_share",
        "free / seats AS zone_free_share",
        "log1p(greatest(price, 0D)) AS log_price",
        "double(price IS NOT NULL) AS has_offer",
    )


def build_sale_examples(
    seat_polls: DataFrame, prices: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Build one labelled example per available-seat observation that has a later observation.

    All features come from the example's own poll, except the time until the next observation.
    """
    observations = seat_polls.where("seat_status_id IS NOT NULL").select(
        *POLL_SEAT_KEY, "zone_id", "seat_status_id"
    )
    outcomes = (
        with_next_observation(
            observations, PERFORMANCE_SEAT_KEY, "polled_at", is_hot_key
        )
        .where(is_free() & isnotnull("next"))
        .selectExpr(
            *POLL_SEAT_KEY,
            "zone_id",
            "next.polled_at AS next_polled_at",
            f"next.seat_status_id != {FREE} AS was_taken",
        )
    )
    zone_features = _build_zone_features(observations, prices)
    wait_seconds = (
        to_epoch_micros("next_polled_at") - to_epoch_micros("polled_at")
    ) / 1e6
    return (
        join_nulls_equal(outcomes, zone_features, POLL_ZONE_KEY)
        .withColumn("log_wait", log1p(wait_seconds))
        .select(*_EXAMPLE_COLUMNS, *FEATURES)
    )


def _deduplicate_with_weights(examples: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate examples, with their count as ``weight``. Seats in a zone share all features."""
    label = col("was_taken").cast("double").alias("label")
    return examples.groupBy(label, *columns).agg(
        count("*").cast("double").alias("weight")
    )


def fit_sale_model(examples: DataFrame) -> PipelineModel:
    """Fit the regression, adding one all-zero example per class so it is defined for any input."""
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS was_taken", *[f"0D AS {feature}" for feature in FEATURES]
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4),
    ]
    training = _deduplicate_with_weights(
        examples.select(*dummy_examples.columns).union(dummy_examples), *FEATURES
    )
    return Pipeline(stages=stages).fit(materialise(training))


def score_examples(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score each example with the ``probability`` that its seat is taken.

    Evaluates the regression as a column expression to avoid building a feature vector per seat.
    """
    regression = model.stages[-1]
    log_odds = lit(regression.intercept)
    for feature, coefficient in zip(
        FEATURES, regression.coefficients.toArray(), strict=True
    ):
        log_odds += col(feature) * float(coefficient)
    return examples.select(
        *_EXAMPLE_COLUMNS, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def evaluate_sale_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, taken seat count, Brier score and ROC AUC."""
    outcomes = materialise(_deduplicate_with_weights(predictions, "probability"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight"
    )
    metrics = outcomes.selectExpr(
        "bigint(coalesce(sum(weight), 0)) AS examples",
        "bigint(coalesce(sum(weight * label), 0)) AS taken",
        "sum(weight * pow(probability - label, 2)) / sum(weight) AS brier_score",
    )
    has_both_classes = expr("taken BETWEEN 1 AND examples - 1")
    return metrics.withColumn(
        "area_under_roc", when(has_both_classes, evaluator.evaluate(outcomes))
    )


def seat_sale_model(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Train the sale model on earlier polls and score available seats from the last ten days.

    Saves the model and reports its evaluation metrics on the holdout set.
    """
    work = Workspace(spark, data_dir, **settings)
    seat_polls = work.landed("seat_polls")
    is_hot_key = hot_rows(seat_polls, PERFORMANCE_SEAT_KEY)
    examples = materialise(
        build_sale_examples(seat_polls, work.landed("zone_prices"), is_hot_key)
    )
    cutoff = instant(datetime.combine(work.as_of.date(), time()) - HOLDOUT_PERIOD)
    model = fit_sale_model(examples.where(col("next_polled_at") < cutoff))
    predictions = score_examples(model, examples.where(col("polled_at") >= cutoff))
    run_in_parallel(
        spark,
        lambda: model.write().overwrite().save(work.path("models/seat_sales")),
        lambda: work.report("seat_sale_quality", evaluate_sale_model(predictions)),
    )
    return predictions
