"""Semi-supervised quality classifier, co-trained on few labels and many unlabelled documents.

Two logistic regression models use separate feature views of a document. The *content* view covers
words, characters and repetition. The *page* view covers only metadata (such as source and
language), size and layout. Both are first fitted on the labelled documents. They then alternate as
teacher and student: one pseudo-labels the unlabelled documents it is confident about, and the other
is refitted on the whole corpus. Holdout labels are used to calibrate each view, validate it as a
teacher, roll back updates that reduce its accuracy, and fit its weight in the final blend.
"""

import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from houselights.llm import logistic
from houselights.llm.texts import apply_text_udf
from houselights.operators.joins import join_lookup
from houselights.session import materialise

# Character classes for the byte frequency features. All other bytes fall into class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    *string.punctuation,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_METADATA_BUCKETS = 64
_SIZE_OCTAVES = 20

# A feature vector holds the content features followed by the page features. Each view starts with
# an intercept term of 1. The content intercept is 0 for a text with no words.
_N_CONTENT_FEATURES = 7 + len(_CHAR_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS
_N_FEATURES = _N_CONTENT_FEATURES + 6 + _SIZE_OCTAVES + _METADATA_BUCKETS
_VIEWS = slice(0, _N_CONTENT_FEATURES), slice(_N_CONTENT_FEATURES, _N_FEATURES)

_RIDGE = 0.02
_HOLDOUT_MODULUS = 5

# A view only assigns pseudo-labels if it beats random guessing at this significance level.
_SIGNIFICANCE_LEVEL = 0.001


def _content_features(text: bytes) -> np.ndarray:
    words = text.lower().split()
    if not words:
        return np.zeros(_N_CONTENT_FEATURES)
    word_counts = Counter(words)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_freqs = np.fromiter(word_counts.values(), float) / len(words)
    lengths = np.fromiter(map(len, word_counts), np.int64).clip(max=_WORD_LENGTHS) - 1
    buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % _WORD_BUCKETS
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    summary = (
        1,
        1 - len(word_counts) / len(words),
        word_freqs.max() - 1 / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.?"' for line in lines) / len(lines),
    )
    histograms = (
        np.bincount(_BYTE_TO_CHAR_CLASS, byte_freqs),
        np.bincount(lengths, word_freqs, _WORD_LENGTHS),
        np.bincount(buckets, word_freqs, _WORD_BUCKETS),
    )
    return np.concatenate([summary, *map(np.sqrt, histograms)])


def _page_features(text: bytes, metadata: list[int]) -> np.ndarray:
    widths = sorted(map(len, text.split(b"\n")))
    log_sizes = (
        np.log1p([len(text), len(widths), widths[len(widths) // 2], widths[-1]]) / 10
    )
    indicators = np.zeros(_METADATA_BUCKETS + _SIZE_OCTAVES)
    # Each indicator occurs in few documents, so scale it down to regularise its weight more.
    indicators[
        [*metadata, _METADATA_BUCKETS + min(len(text).bit_length(), _SIZE_OCTAVES - 1)]
    ] = 0.25
    return np.concatenate([(1, widths.count(0) / len(widths)), log_sizes, indicators])


def _pack_features(text: bytes, metadata: list[int]) -> bytes:
    views = _content_features(text), _page_features(text, metadata)
    return np.concatenate(views).astype("<f2").tobytes()


def _unpack_features(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), "<f2").reshape(-1, _N_FEATURES)


def _extract_features(text_col: str, metadata_cols: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(name), name) for name in metadata_cols]
    buckets = array(*[pmod(value, lit(_METADATA_BUCKETS)) for value in hashes])
    return apply_text_udf(
        _pack_features, "binary", text_col, buckets.cast("array<int>")
    )


def _log_odds(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-odds for each row, with one column per view."""
    return np.column_stack([inputs[:, view] @ weights[view] for view in _VIEWS])


def _calibrate_weights(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling for each view on the given rows and return the rescaled weights."""
    scaled = weights.copy()
    for view, margins in zip(_VIEWS, _log_odds(inputs, weights).T):
        slope, intercept = logistic.fit_platt_scaling(margins, labels)
        scaled[view] *= slope
        scaled[view.start] += intercept
    return scaled


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training settings for the quality classifier.

    Attributes:
        metadata_cols: Columns used as categorical features in the page view.
        rounds: Number of times the views exchange pseudo-labels.
        confidence: Minimum calibrated probability for a view to assign a pseudo-label.
        pseudo_label_weight: Sample weight of a pseudo-label, where a true label has weight 1. It is
            reduced as needed so that the true labels outweigh all pseudo-labels combined.
        passes_per_lesson: Maximum number of passes over the corpus features per refit of a view.
        max_seed_labels: Maximum number of labelled documents collected to the driver for the
            initial fit and calibration. The co-training rounds use all non-holdout labels.
    """

    metadata_cols: Sequence[str] = ("source", "lang")
    rounds: int = 2
    confidence: float = 0.95
    pseudo_label_weight: float = 0.25
    passes_per_lesson: int = 4
    max_seed_labels: int = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for both views, plus coefficients and a bias to blend their log-odds."""

    weights: np.ndarray
    blend: np.ndarray
    metadata_cols: Sequence[str]

    def scores(self, text_col: str = "text") -> Column:
        """Return each row's P(good) as ``content_score``, ``page_score`` and ``score``."""
        return self.scores_of(_extract_features(text_col, self.metadata_cols))

    def scores_of(self, features: Column) -> Column:
        """Return the same struct as :meth:`scores` from precomputed features."""
        weights = self.weights
        blend = self.blend
        names = ["content_score", "page_score", "score"]

        def score_batch(packed: pa.Array) -> pa.Array:
            inputs = _unpack_features(packed)
            log_odds = _log_odds(inputs, weights)
            blended = logistic.sigmoid(log_odds @ blend[:-1] + blend[-1]) * (
                inputs[:, 0] > 0
            )
            return pa.StructArray.from_arrays(
                [*logistic.sigmoid(log_odds).T, blended], names
            )

        return arrow_udf(score_batch, ", ".join(f"{name} double" for name in names))(
            features
        )


@dataclass(frozen=True)
class _Teacher:
    """A calibrated view that pseudo-labels rows whose absolute log-odds are at least `sure`.

    `weight` is the sample weight of its pseudo-labels.
    """

    view: slice
    model: np.ndarray
    sure: float
    weight: float
    labels: Sequence[int] = (0, 1)

    def verdicts(self, inputs: np.ndarray) -> np.ndarray:
        """Return the pseudo-label for each row, or NaN where the teacher abstains."""
        log_odds = inputs[:, self.view] @ self.model
        is_eligible = (np.abs(log_odds) >= self.sure) & np.isin(
            log_odds > 0, self.labels
        )
        return np.where(is_eligible, log_odds > 0, np.nan)

    def examined(self, inputs: np.ndarray, y_true: np.ndarray) -> "_Teacher":
        """Return a copy restricted to the classes it predicts reliably.

        Precision must meet the confidence threshold and be significantly above the base rate.
        """
        y_pred = self.verdicts(inputs)

        def is_reliable(label: int) -> bool:
            is_correct = y_true[y_pred == label] == label
            base_rate = np.mean(y_true == label)
            if is_correct.mean() < max(logistic.sigmoid(self.sure), base_rate):
                return False
            likelihoods = [
                np.where(is_correct, p, 1 - p) for p in (base_rate, is_correct.mean())
            ]
            return np.log(np.divide(*likelihoods)).sum() <= np.log(_SIGNIFICANCE_LEVEL)

        return replace(
            self, labels=list(filter(is_reliable, np.intersect1d(y_pred, self.labels)))
        )


def _student_loss_sums(
    pool: DataFrame, pupil: slice, teacher: _Teacher, model: np.ndarray
) -> np.ndarray:
    """Aggregate the student model's loss sums over all labelled and pseudo-labelled rows."""
    shape = len(model) + 1, len(model) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            inputs = _unpack_features(batch["features"])
            y_true = batch["label"].to_numpy(False)
            labels = np.where(np.isnan(y_true), teacher.verdicts(inputs), y_true)
            is_usable = ~np.isnan(labels) & (inputs[:, 0] > 0)
            sample_weights = np.where(np.isnan(y_true[is_usable]), teacher.weight, 1)
            student_inputs = inputs[is_usable, pupil].astype(float)
            sums += logistic.loss_sums(
                student_inputs, labels[is_usable], sample_weights, model
            )
        yield pa.record_batch({"line": np.arange(len(sums)), "sums": list(sums)})

    partial_sums = pool.mapInArrow(
        aggregate_partition, "line bigint, sums array<double>"
    )
    merged_sums = partial_sums.groupBy("line").agg(
        Summarizer.sum(array_to_vector("sums"))
    )
    total = np.zeros(shape)
    for row_idx, sums in merged_sums.collect():
        total[row_idx] = sums.toArray()
    return total


def _build_examples(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``doc_id``, ``features``, ``label`` and ``draw`` (holdout split hash)."""
    raw_labels = labels.select(id_col, col("quality").cast("double")).toDF(
        "doc_id", "label"
    )
    consistent_labels = (
        raw_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    # Split on the text hash so that duplicates of a holdout document cannot leak into training.
    columns = (
        id_col,
        _extract_features(text_col, config.metadata_cols),
        xxhash64(text_col),
    )
    features_df = documents.select(*columns).toDF("doc_id", "features", "draw")
    return materialise(join_lookup(features_df, consistent_labels, ["doc_id"], "left"))


def _sample_seed_examples(
    examples: DataFrame, n_labelled: int, max_rows: int
) -> pa.Table:
    """Collect a hash-based sample of at most `max_rows` labelled examples."""
    # Pre-filter so that the total rows sent by all tasks stay near the limit for any task count.
    sample_key = pmod(xxhash64("doc_id", "draw"), lit(1 << 40)) / (1 << 40)
    sampled = examples.where(
        isnotnull("label") & (sample_key * n_labelled < 1.1 * max_rows)
    )
    return sampled.orderBy(sample_key).limit(max_rows).toArrow()


def _co_train(examples: DataFrame, config: CoTrainingConfig) -> QualityModel:
    examples = examples.withColumn("is_held", pmod("draw", lit(_HOLDOUT_MODULUS)) == 0)
    n_labelled, n_rows = examples.agg(count("label"), count("*")).first()
    seeds = _sample_seed_examples(examples, n_labelled, config.max_seed_labels)
    inputs, labels = _unpack_features(seeds["features"]), seeds["label"].to_numpy()
    holdout = seeds["is_held"].to_numpy()
    has_words = inputs[:, 0] > 0
    holdout, train = holdout & has_words, ~holdout & has_words
    if len(set(labels[train])) < 2:
        return QualityModel(np.zeros(_N_FEATURES), np.zeros(3), config.metadata_cols)

    weights = np.concatenate(
        [
            logistic.fit(inputs[train, view].astype(float), labels[train], _RIDGE)
            for view in _VIEWS
        ]
    )
    pool = examples.where("NOT is_held").select("features", "label")
    threshold = np.log(config.confidence / (1 - config.confidence))
    weight = min(config.pseudo_label_weight, n_labelled / n_rows)
    inputs, labels = inputs[holdout], labels[holdout]
    calibrated = _calibrate_weights(weights, inputs, labels)
    for student, other in (_VIEWS, _VIEWS[::-1]) * config.rounds:
        teacher = _Teacher(other, calibrated[other], threshold, weight).examined(
            inputs, labels
        )
        refitted = weights.copy()
        refitted[student] = logistic.minimise(
            partial(_student_loss_sums, pool, student, teacher),
            weights[student],
            _RIDGE,
            max_passes=config.passes_per_lesson,
        )
        proposed = _calibrate_weights(refitted, inputs, labels)
        before, after = (
            inputs[:, student] @ model[student] > 0 for model in (calibrated, proposed)
        )
        if np.sum(after != labels) <= np.sum(before != labels):
            weights, calibrated = refitted, proposed

    # The prior uses only the content view; the page view gains weight if it helps on the holdout.
    blend_inputs = np.column_stack(
        [_log_odds(inputs, calibrated), np.ones(len(labels))]
    )
    blend = logistic.fit(blend_inputs, labels, ridge=10.0, prior=(1, 0, 0))
    return QualityModel(calibrated, blend, config.metadata_cols)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Co-train both views. `labels` has the id column and ``quality``: 1 for good, 0 for bad.

    Null labels, conflicting labels and labels with no matching document are ignored.
    If the training set lacks either class, the model scores every text 0.5.
    """
    return _co_train(
        _build_examples(documents, labels, config, id_col, text_col), config
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``content_score``, ``page_score``, ``score`` and ``kept``.

    Trains the same model as :func:`train_quality_model`, reading the texts only once. ``kept`` is
    true when the score is at least `min_score`, regardless of the row's own label.

    Null and blank texts score 0. Null metadata is a separate category. Duplicate rows are each
    scored, and rows with a null id are treated as unlabelled. Other columns are ignored, and empty
    input produces empty output.
    """
    examples = _build_examples(documents, labels, config, id_col, text_col)
    scores = _co_train(examples, config).scores_of(col("features"))
    scored = examples.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored.withColumn("kept", col("score") >= min_score)


def keep_good(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows scoring at least `min_score`. Preserves all columns and needs no shuffle."""
    return documents.where(model.scores(text_col)["score"] >= min_score)
