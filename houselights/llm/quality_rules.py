"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff tuned for English prose rejects ordinary German, or an entire code source. Instead,
each signal gets a quantile sketch per language and source, and a document fails if it lies far
outside the quartiles of its own group (Tukey's fences). Unlike a percentile cutoff, this removes
almost nothing from a clean group.

Low-quality text that makes up a quarter of a group would shift a quartile and its fence. To limit
this, texts are deduplicated before sketching, and a group that mostly resembles its language has
its fences clamped to the language's.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from houselights.functions.text import ColumnOrName
from houselights.llm import sketches
from houselights.llm.texts import apply_text_udf
from houselights.operators.joins import join_nulls_equal
from houselights.session import materialise

GROUP_COLUMNS = ("lang", "source")

# The aggregation levels at which signals are sketched, and the grouping columns for each.
_LEVELS = {"own": GROUP_COLUMNS, "language": ("lang",), "corpus": ()}

_WINDOW_WORDS = 5

# Byte values included in each count. UTF-8 has one byte outside 0x80 to 0xBF per code point.
_COUNTED_BYTES = {
    "word_chars": {*range(0x80), *range(0xC0, 0x100)} - set(b" \t\n\v\f\r"),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_digits": b"0123456789",
}
_IS_COUNTED = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _COUNTED_BYTES.values()
    ]
)
_COUNTS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A quality signal, as SQL over the :func:`text_counts` columns, and which bounds it enforces.

    `min_spread` is a floor on the interquartile range. Without it, a group in which most documents
    have no symbols would reject every document that has one.
    """

    name: str
    signal: str
    min_spread: float
    fails_low: bool = False
    fails_high: bool = True


RULES = (
    Rule("length", "ln(n_words + 1)", 0.5, fails_low=True, fails_high=False),
    Rule("word_length", "try_divide(word_chars, n_words)", 0.6, fails_low=True),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    Rule("digits", "try_divide(n_digits, word_chars)", 0.06),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.06),
)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(_WINDOW_WORDS)))
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS)))


def _count(text: bytes) -> tuple:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    class_counts = _IS_COUNTED @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_dup_lines = len(lines) - len(set(lines))
    counts = (
        len(words),
        *class_counts.tolist(),
        len(lines),
        n_dup_lines,
        _count_repeated_words(words),
    )
    return *counts, xxhash.xxh3_128_digest(text)


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, all 0 for null. Words split on ASCII whitespace.

    The fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_digits``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line),
    ``n_repeat_words`` (words covered by a repeated 5-gram) and ``digest`` (a content hash used for
    deduplication).
    """
    fields = [*(f"{name} bigint" for name in _COUNTS), "digest binary"]
    return apply_text_udf(_count, ", ".join(fields), text)


def build_signal_sketches(
    counts: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Build a sketch per ``level``, language, source and ``rule`` over distinct non-blank texts.

    A text counts once in its ``own`` group, once in its ``language`` and once in the ``corpus``,
    however many sources contain it. Sketches can be persisted, and sketches from several batches
    can be unioned and passed to :func:`fences`, in which case a text counts once per batch.
    """

    def build_grouping_key(level: str) -> Column:
        keys = [
            when(lit(key in _LEVELS[level]), col(key)).alias(key)
            for key in GROUP_COLUMNS
        ]
        return struct(lit(level).alias("level"), *keys)

    signals = [expr(rule.signal).cast("double").alias(rule.name) for rule in rules]
    grouping_keys = inline(array(*map(build_grouping_key, _LEVELS)))
    distinct_texts = (
        counts.where("n_words > 0").select(grouping_keys, "digest", *signals).distinct()
    )
    values = distinct_texts.unpivot(
        ["level", *GROUP_COLUMNS], [rule.name for rule in rules], "rule", "value"
    )
    return sketches.sketch(values, ["level", *GROUP_COLUMNS, "rule"], "value")


def fences(
    signal_sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute ``fences`` for each language and source: a ``low`` and ``high`` threshold per rule.

    Fences lie `reach` times the interquartile range outside the quartiles. A group with fewer than
    `min_documents` distinct texts falls back to the quartiles of its language, then of the corpus.
    A group's fences are clamped to those of its language unless its median lies outside them, which
    indicates a different kind of text, such as code.
    """
    signal_sketches = materialise(signal_sketches)

    def compute_quartiles(level: str) -> DataFrame:
        keys = ["rule", *_LEVELS[level]]
        merged = sketches.merge(signal_sketches.where(col("level") == level), keys)
        quartiles = sketches.quantiles(
            merged, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
        )
        return quartiles.select(
            *keys, struct("count", "q1", "median", "q3").alias(level)
        )

    level_stats = join_nulls_equal(
        compute_quartiles("own"), compute_quartiles("language"), ["rule", "lang"]
    )
    level_stats = join_nulls_equal(level_stats, compute_quartiles("corpus"), ["rule"])
    eligible_stats = [
        when(stats["count"] >= min_documents, stats)
        for stats in map(col, ("own", "language"))
    ]
    effective_stats = array(
        coalesce(*eligible_stats, "corpus"), coalesce(eligible_stats[1], "corpus")
    )
    stats_by_rule = map_from_entries(collect_list(struct("rule", effective_stats)))

    def compute_bounds(rule: Rule, stats: Column) -> tuple[Column, Column]:
        margin = reach * greatest(stats["q3"] - stats["q1"], lit(rule.min_spread))
        low = stats["q1"] - margin if rule.fails_low else lit(float("-inf"))
        high = stats["q3"] + margin if rule.fails_high else lit(float("inf"))
        return low, high

    def build_fence(rule: Rule) -> Column:
        group_stats, lang_stats = (col("by_rule")[rule.name][i] for i in range(2))
        (low, high), (lang_low, lang_high) = compute_bounds(
            rule, group_stats
        ), compute_bounds(rule, lang_stats)
        should_clamp = group_stats["median"].between(lang_low, lang_high)
        low = greatest(low, when(should_clamp, lang_low))
        high = least(high, when(should_clamp, lang_high))
        return struct(low.alias("low"), high.alias("high")).alias(rule.name)

    groups = level_stats.groupBy(*GROUP_COLUMNS).agg(stats_by_rule.alias("by_rule"))
    return materialise(
        groups.select(*GROUP_COLUMNS, struct(*map(build_fence, rules)).alias("fences"))
    )


def apply_fences(
    counts: DataFrame, fences_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` (rule names) and ``passed`` (the row has words and fails no rule).

    A row whose group has no fences fails no rule.
    """

    def check_rule(rule: Rule) -> Column:
        fence = col("fences")[rule.name]
        return when(~expr(rule.signal).between(fence["low"], fence["high"]), rule.name)

    return (
        join_nulls_equal(counts, fences_df, GROUP_COLUMNS, "left")
        .withColumn("failed_rules", array_compact(array(*map(check_rule, rules))))
        .withColumn("passed", expr("n_words > 0 AND size(failed_rules) = 0"))
        .drop("fences")
    )


def _counted(documents: DataFrame, passthrough_col: Column, text_col: str) -> DataFrame:
    counts = documents.select(
        passthrough_col, *GROUP_COLUMNS, text_counts(text_col).alias("counts")
    )
    return counts.select("*", "counts.*").drop("counts")


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    **fence_kwargs,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, counts, ``failed_rules`` and ``passed``.

    `fence_kwargs` are forwarded to :func:`fences`. The texts are read once and never shuffled.

    Null and blank texts don't pass and don't affect the fences. A null language or source forms its
    own group, and fences are inclusive. Duplicate texts count once towards the fences, but each is
    evaluated. Null ids pass through, other columns are ignored, and empty input gives empty output.
    """
    counts = materialise(_counted(documents, col(id_col).alias("doc_id"), text_col))
    fences_df = fences(build_signal_sketches(counts, rules), rules, **fence_kwargs)
    return apply_fences(counts.drop("digest"), fences_df, rules)


def filter_by_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    **fence_kwargs,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, keeping all columns.

    Counts are computed twice, which is cheaper than shuffling the texts and needs no unique id.
    """
    counts = _counted(documents, struct("*").alias("row"), text_col)
    fences_df = fences(
        build_signal_sketches(materialise(counts.drop("row")), rules),
        rules,
        **fence_kwargs,
    )
    return apply_fences(counts, fences_df, rules).where("passed").select("row.*")
