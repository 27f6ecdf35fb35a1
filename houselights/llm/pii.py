"""Detect and redact personal data (PII) using gradient boosting over candidate spans.

High-recall regexes generate candidate spans, which may overlap. Gradient-boosted trees score each
one from its format and preceding words. Held-out annotations are used to calibrate the scores and
to choose a threshold per PII kind that meets the target precision. Spans that pass strict
validation, such as a full card number with a valid check digit, are *certain* and need no score.

Everything runs as per-row Spark expressions, without a shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from houselights.functions.arrays import let, prefix_scan
from houselights.llm import logistic, trees
from houselights.llm.expressions import (
    count_chars,
    split_with_matches,
    literal_rows,
    located,
)
from houselights.llm.starter_examples import personal_data_examples

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_MIN_SPAN_LENGTH = 5
_HOLDOUT_MODULUS = 4


class _CandidateGenerator(NamedTuple):
    """A regex run on texts that pass the `clue` prefilter. If strict, valid matches are certain."""

    kind: str
    clue: str
    pattern: str
    is_strict: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows.
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_ALONE = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_ENDED = r"(?![0-9]|[.-][0-9])"
_GROUPED_CARD = r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
_GROUPED_PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]\d{4}"
)
_PLAIN_PHONE = "0[0-9]{2,4} [0-9]{6,8}|[0-9]{10,11}"

_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email", "at", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", True
    ),
    _CandidateGenerator("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    _CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", True),
    _CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", True),
    _CandidateGenerator(
        "email",
        "spelled",
        rf"(?<!{_LOCAL}){_LOCAL}++(?: ?[\[(]at[\])] ?| at (?={_LABEL}{_DOT}))"
        rf"{_LABEL}(?:(?:\.|{_DOT}){_LABEL})++",
    ),
    _CandidateGenerator(
        "ip",
        "digit",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    _CandidateGenerator(
        "card", "digit", f"{_ALONE}(?:[0-9]{{13,19}}+|{_GROUPED_CARD})(?![0-9])"
    ),
    _CandidateGenerator(
        "phone", "digit", f"{_ALONE}(?:{_GROUPED_PHONE}|{_PLAIN_PHONE}){_ENDED}"
    ),
    _CandidateGenerator(
        "ssn", "digit", _ALONE + r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}" + _ENDED
    ),
    _CandidateGenerator(
        "iban",
        "digit",
        _ALONE + r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?",
    ),
)

# Context keywords that precede each PII kind, and keywords that precede non-personal numbers.
_CONTEXT_KEYWORDS = {
    "email": "e?mail|write|contact",
    "ip": "ip|address|host|login|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "call|phone|telephone|tel|mobile|cell|fax|reach|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|tracking|serial|part|ticket|sku|version|build|ref|reference"
)


@dataclass(frozen=True)
class PiiModel:
    """A boosted tree ensemble as SQL for a calibrated probability, plus a threshold per kind."""

    probability: str
    thresholds: Mapping[str, float]


def _by_kind(kind: Column, value_fn: Callable[[str], Column]) -> Column:
    return coalesce(*[when(kind == name, value_fn(name)) for name in PII_KINDS])


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(digits, lit(0), lambda total, digit: total + digit) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    chars = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    return aggregate(chars, lit(0), update_remainder) == 1


def _is_ip_address(value: Column) -> Column:
    octet = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    is_v4 = forall(split(value, r"\."), lambda part: part.rlike(octet))
    return (
        is_v4 | (count_chars(value, ":") == 7) | (regexp_count(value, lit("::")) == 1)
    )


def _is_valid(kind: Column, value: Column, n_digits: Column) -> Column:
    checks = {
        "email": value.rlike(r"[@\[(]"),
        "ip": _is_ip_address(value),
        "card": n_digits.between(13, 19) & _passes_luhn(value),
        "phone": n_digits.between(8, 15),
        "ssn": ~value.rlike(r"^(?:000|666|9|...[ -]?00)|0000\z"),
        "iban": _passes_mod_97(value),
    }
    return _by_kind(kind, checks.get)


def _build_candidate(match: Column, generator: Column) -> Column:
    """Build a candidate struct with a match's ``kind``, offsets, ``is_certain`` and ``features``."""
    kind = generator["kind"]
    value = match["value"]
    left_context = lower(match["before"])
    n_digits = count_chars(value, "0-9")

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(rf"\b(?:{keywords})\b\W*(?:[a-z]+\W+){{0,2}}\z")

    def build_struct(is_valid: Column) -> Column:
        features = [
            *[kind == name for name in PII_KINDS],
            is_valid,
            length(value),
            n_digits,
            F.ascii(value),
            value.rlike(r"^[+(]"),
            *[count_chars(value, separator) for separator in (" ", ".", "-")],
            length(regexp_extract(value, "^[0-9]*", 0)),
            length(regexp_extract(reverse(value), "^[0-9]*", 0)),
            left_context.rlike(r"(?:[\w+]|(?:^|[0-9])\.)\z"),
            match["after"].rlike(r"^\w"),
            _by_kind(kind, lambda name: is_preceded_by(_CONTEXT_KEYWORDS[name])),
            is_preceded_by(_NON_PII_KEYWORDS),
        ]
        is_certain = (
            generator["is_strict"] & is_valid & ((kind != "card") | (n_digits >= 16))
        )
        return struct(
            kind.alias("kind"),
            *[match[name].alias(name) for name in ("start", "end", "byte_end")],
            (match["byte_end"] - octet_length(value)).alias("byte_start"),
            is_certain.alias("is_certain"),
            array(*[feature.cast("double") for feature in features]).alias("features"),
        )

    return let(_is_valid(kind, value, n_digits), build_struct)


def _find_candidates(text: Column) -> Column:
    prefilters = struct(
        text.contains("@").alias("at"),
        text.rlike("[0-9]").alias("digit"),
        (text.contains("[at]") | text.contains("(at)") | text.contains("dot")).alias(
            "spelled"
        ),
    )

    def apply_generator(generator: _CandidateGenerator, flags: Column) -> Column:
        return struct(
            lit(generator.kind).alias("kind"),
            lit(generator.is_strict).alias("is_strict"),
            when(
                flags[generator.clue], split_with_matches(text, generator.pattern)
            ).alias("pieces"),
        )

    def extract_candidates(generator: Column) -> Column:
        matches = located(generator["pieces"])
        long_matches = F.filter(
            matches, lambda match: length(match["value"]) >= _MIN_SPAN_LENGTH
        )
        return transform(long_matches, lambda match: _build_candidate(match, generator))

    generators = let(
        prefilters,
        lambda flags: array(
            *[apply_generator(gen, flags) for gen in _CANDIDATE_GENERATORS]
        ),
    )
    active_generators = F.filter(
        generators, lambda generator: generator["pieces"].isNotNull()
    )
    return flatten(transform(active_generators, extract_candidates))


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.5 that meets `min_precision` or selects nothing, else 1."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if not len(selected_labels) or selected_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0


def train_pii_model(
    annotated: DataFrame,
    min_precision: float = 0.97,
    n_trees: int = 16,
    max_depth: int = 5,
    max_examples: int = 50_000,
) -> PiiModel:
    """Fit and calibrate a model on at most `max_examples` candidates, sampled by hash.

    `annotated` has a ``text`` and all its ``spans``, each with ``kind``, ``start`` and ``end``. A
    candidate is positive if it exactly matches one of them. Rows with a null in either column are
    ignored, and the rest must yield both positive and negative candidates. A quarter of the texts
    are held out for calibration.
    """
    is_annotated = (
        "exists(spans, s -> s.kind = kind AND s.start = start AND s.end = end)"
    )
    examples = (
        annotated.dropna(subset=["text", "spans"])
        .select(
            "spans",
            xxhash64("text").alias("draw"),
            inline(_find_candidates(col("text"))),
        )
        .selectExpr("kind", "draw", "features", f"IF({is_annotated}, 1D, 0D) AS label")
    )
    sample = trees.sample_training_examples(examples, max_examples)
    is_holdout = pmod("draw", lit(_HOLDOUT_MODULUS)) == 0
    gbt_model = GBTClassifier(
        featuresCol="vector", maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(sample.where(~is_holdout))
    margin_sql = f"2 * {trees.ensemble_sql(gbt_model.trees, gbt_model.treeWeights)}"

    holdout_rows = (
        sample.where(is_holdout).selectExpr("kind", margin_sql, "label").collect()
    )
    kinds, margins, labels = (
        np.array([row[i] for row in holdout_rows]) for i in range(3)
    )
    slope, intercept = logistic.fit_platt_scaling(margins, labels)
    probabilities = logistic.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(
        f"1 / (1 + exp(-({slope!r}D * {margin_sql} + {intercept!r}D)))", thresholds
    )


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> PiiModel:
    """Train and cache a default model on the bundled examples, for use without annotated data."""
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    return train_pii_model(literal_rows(spark, personal_data_examples(), schema))


def _with_previous_max_end(spans: Column) -> Column:
    """Sort spans by start, longest first, and add ``reach``, the max ``byte_end`` of prior spans."""

    def add_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["is_certain"], -span["score"]
        return struct(*sort_key, span.dropFields("features").alias("span"))

    def add_previous_max_end(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(sorted_spans["byte_end"], 0), greatest)
        previous_max_ends = F.slice(max_ends, 1, size(sorted_spans))
        return zip_with(
            sorted_spans,
            previous_max_ends,
            lambda span, end: span.withField("reach", end),
        )

    return let(sort_array(transform(spans, add_sort_key))["span"], add_previous_max_end)


def _with_spans(df: DataFrame, model: PiiModel | None) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each ``text``."""
    model = model or starter_model(df.sparkSession)

    def is_selected(span: Column) -> Column:
        threshold = _by_kind(span["kind"], lambda kind: lit(model.thresholds[kind]))
        return span["is_certain"] | (span["score"] >= threshold)

    selected = F.filter(trees.with_scores("candidates", model.probability), is_selected)
    spans = F.filter(
        _with_previous_max_end(selected),
        lambda span: span["is_certain"] | (span["byte_end"] > span["reach"]),
    )
    return df.withColumn("candidates", _find_candidates(col("text"))).withColumn(
        "spans", spans
    )


def find_personal_data(
    documents: DataFrame,
    model: PiiModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, sorted by start offset.

    A span has a ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive),
    ``is_certain`` and a ``score``. Certain spans are always kept. Any other span is dropped if an
    earlier or longer one contains it. For identical offsets, the higher-scoring span is kept.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows and null
    ids pass through, other columns are ignored, and empty input gives empty output.
    """
    spans_df = _with_spans(
        documents.select(id_col, text_col).toDF("doc_id", "text"), model
    )
    spans = transform(
        "spans", lambda span: span.dropFields("byte_start", "byte_end", "reach")
    )
    return spans_df.select("doc_id", spans.alias("spans"))


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact_bytes(text_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        def redact_span(span: Column) -> Column:
            gap = decode_slice(span["reach"], span["byte_start"])
            kind = upper(span["kind"])
            starts_group = span["byte_start"] >= span["reach"]
            return when(starts_group, concat(gap, lit("["), kind, lit("]")))

        suffix = decode_slice(array_max(spans["byte_end"]), length(text_bytes))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    # Slice as binary for random access; slicing a string scans it from the start each time.
    return when(size(spans) > 0, let(text.cast("binary"), redact_bytes)).otherwise(text)


def redact_personal_data(
    documents: DataFrame, model: PiiModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Spans are detected as in :func:`find_personal_data`. Overlapping spans are merged into one
    placeholder with the first span's kind. Null texts and texts without spans are unchanged.
    """
    spans_df = _with_spans(
        documents.select(struct("*"), text_col).toDF("row", "text"), model
    )
    redacted = col("row").withField(text_col, _redact_spans(col("text"), col("spans")))
    return spans_df.select(redacted.alias("row")).select("row.*")
