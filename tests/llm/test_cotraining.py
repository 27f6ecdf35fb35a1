"""Tests for the co-trained quality classifier on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from houselights.llm import logistic
from houselights.llm.cotraining import (
    CoTrainingConfig,
    keep_good,
    score_quality,
    train_quality_model,
)
from houselights.llm.queries import read_table
from tests.llm.corpus import (
    sort_rows,
    junk,
    prose,
    table,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_platt_scaling_calibrates_overconfident_margins():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < logistic.sigmoid(log_odds)
    assert logistic.fit_platt_scaling(4 * log_odds + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.04
    )


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    documents, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(documents, labels.where("doc_id % 3 > 0"))
    holdout_df = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rate_by_label = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_content_view_learns_unlabelled_noise_from_page_view(spark):
    rng = random.Random(2)

    def generate_novel_noise():
        return prose(rng).replace(" the ", " ~@~ ").replace("e", "3")

    labelled = [(prose(rng), "en", "press") for _ in range(150)]
    labelled += [(junk(rng), "en", "farm") for _ in range(150)]
    unlabelled = [(generate_novel_noise(), "en", "farm") for _ in range(200)]
    unlabelled += [(prose(rng), "en", "press") for _ in range(200)]
    eval_rows = [(generate_novel_noise(), "en", "blog") for _ in range(20)]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate(labelled + unlabelled + eval_rows)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 150)) for doc_id in range(300)], LABEL_SCHEMA
    )

    def compute_eval_score(rounds):
        scored_df = score_quality(
            table(spark, rows), labels, CoTrainingConfig(rounds=rounds)
        )
        return scored_df.where("doc_id >= 700").agg(avg("content_score")).first()[0]

    assert compute_eval_score(rounds=0) > 0.5 > 0.1 > compute_eval_score(rounds=2)


def test_uninformative_page_view_does_not_degrade_content_view(spark):
    rng = random.Random(4)
    true_labels = [rng.random() < 0.8 for _ in range(3000)]
    rows = [
        (
            doc_id,
            " ".join((prose if is_good else junk)(rng).split()),
            "en",
            str(rng.randrange(40)),
        )
        for doc_id, is_good in enumerate(true_labels)
    ]
    labels = spark.createDataFrame(
        list(enumerate(map(int, true_labels[:150]))), LABEL_SCHEMA
    )
    scored_rows = score_quality(table(spark, rows), labels).collect()
    assert sum(row.kept != true_labels[row.doc_id] for row in scored_rows) < 15


def test_quality_filter_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(3)
    rows = build_rows_with_edge_cases(
        junk(rng) if i % 4 == 3 else prose(rng) for i in range(200)
    )
    documents = add_conflicting_columns(
        table(spark, [*rows, (300, prose(rng), None, None)])
    )
    labels = [(i, int(i % 4 < 3)) for i in range(100)]
    labels += [labels[0], (1, 0), (2, None), (None, 0), (999, 0), (200, 1)]
    config = CoTrainingConfig(rounds=1, max_seed_labels=60)
    model = train_quality_model(
        documents, spark.createDataFrame(labels, LABEL_SCHEMA), config
    )

    filtered_df = keep_good(documents, model)
    expected = [0, *(i for i in range(200) if i % 4 < 3), 300]
    assert filtered_df.columns == documents.columns
    assert sort_rows(
        filtered_df.where("doc_id < 203 OR doc_id = 300").select("doc_id")
    ) == sort_rows(zip(expected))


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_non_blank_documents_when_a_label_class_is_missing(spark, labels):
    documents = table(spark, [(1, "some words"), (2, None), (None, "more")])
    scored_df = score_quality(documents, spark.createDataFrame(labels, LABEL_SCHEMA))
    expected = [(1, 0.5, True), (2, 0, False), (None, 0.5, True)]
    assert sort_rows(scored_df.select("doc_id", "score", "kept")) == expected
