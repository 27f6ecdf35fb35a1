"""Tests for quality rules: counts vs. brute force, sketches vs. exact quantiles, and outlier bounds."""

import math
import random
import re
from collections import Counter

import pytest

from houselights.llm import sketches
from houselights.llm.quality_rules import (
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from houselights.llm.queries import quality_rule_report
from tests.llm.corpus import (
    sort_rows,
    junk,
    land,
    prose,
    table,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)


def compute_reference_counts(doc_id, text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_report_counts_match_reference(spark, tmp_path):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "b ",
        "é\n",
        "\n",
        " \n",
        "<#> ",
        "a\r\n",
    ]
    rows = build_rows_with_edge_cases(
        "".join(rng.choices(fragments, k=size)) for size in range(2, 150)
    )
    data_dir = land(tmp_path, documents=add_conflicting_columns(table(spark, rows)))
    report = quality_rule_report(spark, data_dir).collect()
    assert sort_rows(row[:7] for row in report) == sort_rows(
        compute_reference_counts(*row) for row in rows
    )
    assert {row.base_failed for row in report if row.kept} == {False}


def test_merged_sketches_equal_full_sketch_and_meet_error_bound(spark):
    rng = random.Random(2)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)])
    rows = [("all", rng.randrange(5), value) for value in [*values, None]]
    rows = spark.createDataFrame(rows, "key string, part int, value double")
    merged = sketches.merge(sketches.sketch(rows, ["key", "part"], "value"), ["key"])
    assert sort_rows(merged) == sort_rows(sketches.sketch(rows, ["key"], "value"))

    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99, "most": 1}
    _, count, *estimates = sketches.quantiles(merged, ["key"], probabilities).first()
    exact = [values[math.ceil(p * 2000) - 1] for p in probabilities.values()]
    assert count == 2000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(3)

    def make_code_text():
        return prose(rng).replace(" ", " && ", 40)

    def make_compound_text():
        return re.sub(r"(\w+) (\w+) (\w+)", r"\1\2\3", prose(rng, 300))

    inliers = [(prose(rng), "en", "web") for _ in range(600)]
    inliers += [(make_code_text(), "en", "code") for _ in range(120)]
    inliers += [
        (make_compound_text(), "de", source)
        for source in ["web"] * 120 + ["small", None]
    ]
    inliers += [(prose(rng), None, None)]
    outliers = [
        (make_code_text(), "en", "web"),
        (make_compound_text(), "en", "web"),
        (None, "en", "web"),
    ]
    outliers += [(prose(rng), "de", "small"), (" ", "xx", "empty")]
    outliers += [(junk(rng), "en", source) for source in ["web"] * 90 + ["small"] * 5]

    rows = [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    documents = add_conflicting_columns(table(spark, [*rows, rows[0]]))
    expected = sort_rows([(0,), *zip(range(len(inliers)))])
    filtered = filter_by_quality_rules(documents)
    assert (
        sort_rows(evaluate_quality_rules(documents).where("passed").select("doc_id"))
        == expected
    )
    assert (
        filtered.columns == documents.columns
        and sort_rows(filtered.select("doc_id")) == expected
    )


@pytest.mark.parametrize("n_sources", [1, 2, 150])
def test_low_quality_duplicates_do_not_skew_outlier_bounds(spark, n_sources):
    rng = random.Random(4)
    clean = [(prose(rng), "en", f"site{i % 2}") for i in range(298)]
    clean += clean[:2]
    # A synthetic navigation menu serves as low-quality text.
    menu = " | ".join(prose(rng).split())
    duplicates = [(menu, "en", f"site{i % n_sources}") for i in range(150)]
    documents = table(spark, [(i, *row) for i, row in enumerate(clean + duplicates)])
    results = evaluate_quality_rules(documents).select("doc_id", "passed")
    assert sort_rows(results) == sort_rows((i, i < 300) for i in range(450))
    assert sort_rows(filter_by_quality_rules(documents).select("doc_id")) == sort_rows(
        zip(range(300))
    )


def test_language_bounds_apply_to_source_with_many_distinct_low_quality_texts(spark):
    rng = random.Random(5)
    clean = [(prose(rng), "en", source) for source in ["web"] * 300 + ["forum"] * 90]
    # Synthetic navigation menus serve as low-quality text.
    menus = [(" | ".join(prose(rng).split()), "en", "forum") for _ in range(60)]
    documents = table(spark, [(i, *row) for i, row in enumerate(clean + menus)])
    assert sort_rows(
        evaluate_quality_rules(documents).where("passed").select("doc_id")
    ) == sort_rows(zip(range(390)))
