"""Compile Spark ML tree ensembles to SQL expressions.

A model's ``transform`` requires one row per candidate, followed by a shuffle to regroup them by
document. The SQL expression scores the candidates within each document's row instead.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zip_with

from houselights.session import materialise

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def sample_training_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Sample the examples with the lowest ``draw`` and add their ``features`` as a ``vector``."""
    sample = materialise(examples.orderBy("draw", "label").limit(max_examples))
    if not sample.agg(F.min("label") < F.max("label")).first()[0]:
        raise ValueError("A model needs both true and false examples to learn from.")
    return sample.withColumn("vector", array_to_vector("features"))


def _node_sql(lines: Iterator[str]) -> str:
    line = next(lines)
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature, threshold = _SPLIT.fullmatch(line).groups()
    left = _node_sql(lines)
    _ = next(lines)
    right = _node_sql(lines)
    return f"IF(features[{feature}] <= {threshold}D, {left}, {right})"


def ensemble_sql(trees: Sequence, weights: Sequence[float]) -> str:
    """Build SQL for the weighted sum of tree predictions over an array named ``features``."""
    tree_lines = (map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in trees)
    terms = (
        f"{weight!r}D * {_node_sql(lines)}"
        for weight, lines in zip(weights, tree_lines)
    )
    return f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"


def with_scores(candidates_col: str, score_sql: str) -> Column:
    """Add a ``score`` to each struct in an array by evaluating `score_sql` on its ``features``."""
    scores = expr(f"transform({candidates_col}.features, features -> {score_sql})")
    return zip_with(
        candidates_col,
        scores,
        lambda candidate, score: candidate.withField("score", score),
    )
