"""Tests for model quality on held-out sample data and for target leakage."""

from collections import defaultdict
from statistics import mean, median

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from houselights.plans.casts.seen import resolve_visits
from houselights.plans.models.recommendations import viewer_recommendations
from houselights.plans.models.seat_sales import (
    FEATURES,
    build_sale_examples,
    seat_sale_model,
)
from houselights.plans.models.zone_prices import zone_price_model
from houselights.sources.workspace import Workspace
from tests.support import (
    at,
    multiset,
    event,
    timestamp_at_hour,
    price,
    collect_rows,
    seat,
    make_visit,
)


def test_seat_sale_model_meets_auc_threshold_on_held_out_polls(
    spark, sample_dir, tmp_path
):
    predictions = seat_sale_model(spark, sample_dir, store_dir=str(tmp_path)).collect()
    labels = pd.Series([row.was_taken for row in predictions])
    ranks = pd.Series([row.probability for row in predictions]).rank()
    auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert auc >= 0.7
    assert min(row.polled_at for row in predictions) >= at("2024-10-14")
    metrics = spark.read.parquet(str(tmp_path / "reports/seat_sale_quality")).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)
    assert PipelineModel.load(str(tmp_path / "models/seat_sales")).stages[
        -1
    ].numFeatures == len(FEATURES)


def test_sale_features_ignore_later_polls(site):
    for performance_id, later_status, later_price in ((1, 0, 10.0), (2, 5, 99.0)):
        ids = {"performance_id": performance_id}
        site.land(
            seat_polls=[
                seat(1, 0, 0, **ids),
                seat(2, 5, 0, **ids),
                seat(1, None, 1, **ids),
                seat(1, later_status, 2, **ids),
            ]
            * 2,
            zone_prices=[price(10.0, **ids), price(later_price, polled=2, **ids)],
        )
    examples_df = build_sale_examples(
        site.work.landed("seat_polls"), site.work.landed("zone_prices")
    )

    assert collect_rows(
        examples_df, "performance_id", "next_polled_at", "was_taken"
    ) == multiset((1, timestamp_at_hour(2), False), (2, timestamp_at_hour(2), True))
    assert len(collect_rows(examples_df, *FEATURES)) == 1


def test_seats_are_scored_even_without_training_examples(site):
    site.land(seat_polls=[seat(1, 0, 400, zone_id=None), seat(1, 5, 401)])
    assert site.run(seat_sale_model).first().probability == pytest.approx(0.5)


def test_zone_price_model_outperforms_median_baseline(spark, sample_dir):
    predictions = zone_price_model(spark, sample_dir).collect()
    median_price = median(row.actual_price for row in predictions)
    mae = mean(abs(row.actual_price - row.expected_price) for row in predictions)
    assert mae <= 0.7 * mean(
        abs(row.actual_price - median_price) for row in predictions
    )


def test_zone_price_model_has_no_target_leakage(site):
    site.land(
        zone_prices=[
            price(500.0),
            price(700.0, 2),
            price(800.0, 2, polled=1),
            price(None, 3),
        ]
    )
    assert collect_rows(
        site.run(zone_price_model), "actual_price", "expected_price"
    ) == multiset((500.0, 0.0), (700.0, 0.0))

    site.land(
        zone_prices=[
            price(20.0, performance_id=performance_id)
            for performance_id in range(2, 30)
        ]
    )
    assert collect_rows(site.run(zone_price_model), "expected_price") == {20.0: 30}


def test_recommendations_are_valid_candidates_and_outperform_random_baseline(
    spark, sample_dir
):
    first_seen = defaultdict(dict)
    for row in (
        resolve_visits(Workspace(spark, sample_dir)).orderBy("starts_utc").collect()
    ):
        first_seen[row.viewer_id].setdefault((row.venue_id, row.title), row.starts_utc)
    held_out = {
        viewer: max(zip(items.values(), items, strict=True))[1]
        for viewer, items in first_seen.items()
        if len(items) >= 3
    }
    training_items = {
        viewer: set(items) - {held_out.get(viewer)}
        for viewer, items in first_seen.items()
    }
    all_training_items = set().union(*training_items.values())
    recommendations = defaultdict(list)
    for row in (
        viewer_recommendations(spark, sample_dir).orderBy("suggestion_no").collect()
    ):
        recommendations[row.viewer_id].append(row)

    hits = expected_random_hits = 0
    for viewer, target in held_out.items():
        venues = {venue for venue, _ in training_items[viewer]}
        candidates = {
            item for item in all_training_items if item[0] in venues
        } - training_items[viewer]
        items, scores = (
            {(row.venue_id, row.title) for row in recommendations[viewer]},
            [row.score for row in recommendations[viewer]],
        )
        assert items <= candidates and len(items) == len(scores) == min(
            5, len(candidates)
        )
        assert scores == sorted(scores, reverse=True)
        hits += target in items
        expected_random_hits += (
            len(items) / len(candidates) if target in candidates else 0
        )
    assert recommendations.keys() == held_out.keys()
    assert hits >= 1.3 * expected_random_hits


def test_title_only_in_held_out_visits_is_not_recommended(site):
    start_times = {
        title: f"2024-01-0{day} 19:30" for day, title in enumerate("ABCD", 1)
    }
    site.land(
        stored_events=[
            event(title, start, title) for title, start in start_times.items()
        ],
        seen_times=[
            *[make_visit(1, start_times[title]) for title in "ABD"],
            make_visit(2, start_times["C"]),
        ],
    )
    assert collect_rows(
        site.run(viewer_recommendations), "viewer_id", "suggestion_no", "title"
    ) == multiset((1, 1, "C"))
