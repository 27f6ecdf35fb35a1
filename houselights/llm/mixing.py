"""Mix sources to target weights using entropy balancing.

Among all sampling rates that meet each source's target word count, entropy balancing picks those
closest to sampling every document once: it minimises the sum of ``rate * ln(rate) - rate``, subject
to a cap on the rate. The solution is an exponential tilt,

    rate = min(cap, exp(tilt * size)),

where a source's tilt is the Lagrange multiplier of its constraint. The tilts minimise the convex
dual, whose gradient is each source's expected word count minus its target. Sources are disjoint, so
the Hessian is diagonal and one aggregation computes a Newton step for all of them. Rates change
most for long documents, which keeps as many documents as possible near one copy.

This also shifts a source's length distribution. Weighting each document's entropy by
``size ** (1 - p)`` replaces the size in the exponent with ``size ** p`` (the ``lever`` column), and
p = 0 removes the length bias.

Everything runs as Spark expressions. Per-source state stays in a DataFrame, so the number of
sources is unbounded, and texts are only shuffled if that DataFrame is too large to broadcast.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_concat,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from houselights.functions.arrays import let, prefix_scan
from houselights.functions.text import ColumnOrName
from houselights.llm.expressions import literal_rows
from houselights.operators.joins import join_nulls_equal
from houselights.session import materialise

# A mapping from source to weight, or a function that adds a ``weight`` column to the sources.
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100

# Number of rounding priority slots per source and size band.
_SLOTS = 256


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result is order-independent and exactly reproducible."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        weighted = weights(sources)
    else:
        entries = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weights_df = literal_rows(
            sources.sparkSession, entries, "source string, weight double"
        )
        weighted = join_nulls_equal(sources, weights_df, ["source"], "left")
    return weighted.selectExpr(
        *sources.columns, "greatest(double(weight), 0D) AS weight"
    )


def with_targets(sources: DataFrame, budget_share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    Uses water-filling: the budget is allocated by weight, with each source capped at its limit.
    """
    weight = col("weight")
    limit = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= limit
        remaining = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining, _exact_sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, limit))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("lever")), lit(float(max_copies)))


def _newton_step(
    unsolved: DataFrame, histogram: DataFrame, max_copies: int
) -> DataFrame:
    """Update each ``tilt`` with a Newton step, falling back to bisecting ``low`` to ``high``.

    The step is taken on the log of the word count, which is nearly linear in the tilt.
    """
    expected_words = col("count") * col("size") * _sampling_rate(max_copies)
    is_uncapped = col("tilt") * col("lever") <= math.log(max_copies)
    curvature = when(is_uncapped, expected_words * col("lever"))
    updates = {
        "is_solved": expr(f"abs(words - target) <= {_TOLERANCE} * greatest(target, 1)"),
        "low": expr("IF(words < target, tilt, low)"),
        "high": expr("IF(words < target, high, tilt)"),
        "newton": expr(
            "tilt + ln(try_divide(target, words)) * try_divide(words, curvature)"
        ),
    }
    next_tilt_sql = """CASE WHEN is_solved THEN tilt WHEN newton > low AND newton < high THEN newton
        ELSE (low + high) / 2 END"""
    return (
        join_nulls_equal(histogram, unsolved, ["source"])
        .groupBy(*unsolved.columns)
        .agg(
            _exact_sum(expected_words).alias("words"),
            _exact_sum(curvature).alias("curvature"),
        )
        .withColumns(updates)
        .withColumn("tilt", expr(next_tilt_sql))
        .select(*unsolved.columns)
    )


def _with_tilts(targets: DataFrame, histogram: DataFrame, max_copies: int) -> DataFrame:
    # At these tilts even a one-word document has rate 0 or reaches the cap, respectively.
    min_tilt = -1000.0
    max_tilt = math.log(max_copies) + 1
    is_capped = col("target") >= max_copies * (1 - _TOLERANCE) * col("source_size")
    boundary_tilt = when(col("target") == 0, min_tilt).when(is_capped, max_tilt)
    sources = targets.withColumns(
        {
            "tilt": coalesce(boundary_tilt, lit(0.0)),
            "is_solved": boundary_tilt.isNotNull(),
            "low": expr("least(ln(try_divide(target, source_size)), 0) - 1"),
            "high": lit(max_tilt),
        }
    )
    for _ in range(_MAX_ITERATIONS):
        updated = _newton_step(sources.where("NOT is_solved"), histogram, max_copies)
        sources = materialise(sources.where("is_solved").union(updated))
        if sources.where("NOT is_solved").isEmpty():
            return sources.select(*targets.columns, "tilt")
    raise ArithmeticError("The rates of some sources did not converge.")


def _with_rounding_slots(df: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling ``rate``, the size ``band``, and the priority ``slot`` for rounding up.

    Slots follow Pareto sampling order: the probability that a row falls in the lower half of the
    slots equals the fractional part of its rate. Rows with an integer rate get a null slot.
    """
    fraction, draw = col("rate") % 1, col("draw")
    weighted_draw = draw * (1 - fraction)
    slot = floor(_SLOTS * weighted_draw / (weighted_draw + fraction * (1 - draw)))
    rate = when(col("size") > 0, _sampling_rate(max_copies)).otherwise(0.0)
    band = floor(2 * log2(col("size") + 1))
    return df.withColumns({"rate": rate, "band": band}).withColumn(
        "slot", when(fraction > 0, slot)
    )


def _compute_slot_cutoffs(slotted: DataFrame) -> DataFrame:
    """Compute, per source, a map from each size band to the last slot that is rounded up.

    Bands are processed from the longest documents to the shortest, carrying the rounding error
    forward. This keeps a source close to its target even if it has only a few documents.
    """
    slots = (
        slotted.where("slot IS NOT NULL")
        .groupBy("source", "band", "slot")
        .agg(
            F.sum("size").alias("words"),
            _exact_sum(expr("rate % 1 * size")).alias("owed"),
        )
    )
    sorted_slots = sort_array(collect_list(struct("slot", "words")))
    sentinel = expr("named_struct('slot', -1L, 'words', 0L)")
    cutoffs = arrays_zip(
        col("queue.slot"), prefix_scan(col("queue.words")).alias("words")
    )
    bands = (
        slots.groupBy("source", "band")
        .agg(
            _exact_sum(col("owed")).alias("owed"),
            array_prepend(sorted_slots, sentinel).alias("queue"),
        )
        .withColumn("cuts", cutoffs)
    )

    def choose_cutoff(acc: Column, band: Column) -> Column:
        target_words = acc["due"] + band["owed"]
        errors = transform(
            band["cuts"],
            lambda cutoff: struct(
                F.abs(cutoff["words"] - target_words), cutoff.alias("cut")
            ),
        )
        return let(
            array_min(errors)["cut"],
            lambda cutoff: struct(
                (target_words - cutoff["words"]).alias("due"),
                map_concat(acc["last"], create_map(band["band"], cutoff["slot"])).alias(
                    "last"
                ),
            ),
        )

    longest_first = sort_array(collect_list(struct("band", "owed", "cuts")), asc=False)
    initial_state = expr(
        "named_struct('due', 0D, 'last', CAST(map() AS map<bigint, bigint>))"
    )
    last_slots = aggregate(longest_first, initial_state, choose_cutoff)["last"]
    return bands.groupBy("source").agg(last_slots.alias("last_slots"))


def _compute_sampling_params(
    sized: DataFrame, weights: Weights, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute the per-source parameters needed to derive each row's copy count independently."""
    if max_copies < 1 or budget_share < 0:
        raise ValueError(
            "max_copies must be at least 1, and budget_share not negative."
        )
    histogram = materialise(sized.groupBy("source", "size", "lever").count())
    source_sizes = histogram.groupBy("source").agg(
        expr("sum(size * count) AS source_size")
    )
    targets = with_targets(
        materialise(_with_weights(source_sizes, weights)), budget_share, max_copies
    )
    sources = _with_tilts(targets, histogram, max_copies)
    cutoffs = _compute_slot_cutoffs(
        _with_rounding_slots(join_nulls_equal(sized, sources, ["source"]), max_copies)
    )
    return materialise(join_nulls_equal(sources, cutoffs, ["source"], "left"))


def _with_copies(
    sized: DataFrame, sampling_params: DataFrame, max_copies: int
) -> DataFrame:
    is_rounded_up = col("slot") <= try_element_at("last_slots", "band")
    copies = (floor("rate") + when(is_rounded_up, 1).otherwise(0)).cast("int")
    slotted = _with_rounding_slots(
        join_nulls_equal(sized, sampling_params, ["source"]), max_copies
    )
    return slotted.withColumn("copies", copies)


def _with_sizes(
    documents: DataFrame, size: Column | None, seed: int, size_power: float
) -> DataFrame:
    if not 0 <= size_power <= 1:
        raise ValueError("size_power must lie between 0 and 1.")
    size = word_count("text") if size is None else greatest(size.cast("bigint"), lit(0))
    draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53
    sized = documents.select(
        "doc_id", col("source").cast("string"), size, draw, struct("*")
    )
    sized = sized.toDF("doc_id", "source", "size", "draw", "row")
    return sized.withColumn("lever", F.pow("size", lit(size_power)))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
    size_power: float = 1.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``rate``, ``copies`` and source totals.

    The totals are ``source_size`` and ``target``. The budget, `budget_share` of the corpus size, is
    split among sources by weight. Each source is capped at `max_copies` times its own size, and a
    source without a weight gets nothing. `size` defaults to the word count of ``text`` but may be a
    token count. ``copies`` is the rate rounded up or down. `size_power` controls how strongly the
    rate depends on length: at 0 the rate is uniform per source, preserving its length distribution.

    A null source is treated as its own source and sorts last. Rows of size 0, such as null texts,
    get no copies. Duplicate rows are each counted and get the same number of copies, and null ids
    pass through. Results are deterministic regardless of partitioning. Other columns are ignored,
    and empty input gives empty output.
    """
    sized = materialise(_with_sizes(documents, size, seed, size_power).drop("row"))
    sampling_params = _compute_sampling_params(sized, weights, budget_share, max_copies)
    return _with_copies(sized, sampling_params, max_copies).select(
        "doc_id", "source", "size", "rate", "copies", "source_size", "target"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
    size_power: float = 1.0,
) -> DataFrame:
    """Resample rows according to the copy counts from :func:`plan_mix`, keeping all columns."""
    sized = _with_sizes(documents, size, seed, size_power)
    sampling_params = _compute_sampling_params(
        materialise(sized.drop("doc_id", "row")), weights, budget_share, max_copies
    )
    repeated = array_repeat("row", col("copies"))
    return _with_copies(sized, sampling_params, max_copies).select(inline(repeated))
