"""Gaps-and-islands operators: runs of equal values over time, and blocks of consecutive numbers.

Hot keys are first processed per slice. Runs in the interior of a slice are then final, and only
the two boundary runs of each slice are merged in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, lag, lead, when

from houselights.functions.times import hour_start

NUMBERS_PER_SLICE = 4096

_NEIGHBOUR_COLUMNS = ("previous_value", "previous_at", "next_value", "next_at")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _neighbours(window: WindowSpec, value_col: str) -> dict[str, Column]:
    exprs = lag(value_col), lag("last_at"), lead(value_col), lead("first_at")
    return {
        name: expr.over(window)
        for name, expr in zip(_NEIGHBOUR_COLUMNS, exprs, strict=True)
    }


def _aggregate_runs(
    observations: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time_col)
    is_change = ~lag(value_col).over(window).eqNullSafe(col(value_col))
    is_new_time = ~lag(time_col).over(window).eqNullSafe(col(time_col))
    run_id = count_if(is_change).over(_cumulative_window(window))
    return (
        observations.select(
            *keys,
            time_col,
            value_col,
            run_id.alias("_run"),
            is_new_time.alias("_is_new"),
        )
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            count_if("_is_new").alias("length"),
        )
        .withColumns(
            _neighbours(Window.partitionBy(*keys).orderBy("first_at"), value_col)
        )
        .drop("_run")
    )


def _merge_boundary_runs(
    boundary_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge runs split only by a slice boundary, and fill in their neighbours across slices."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    continues_run = isnull("previous_at") & lag(value_col).over(window).eqNullSafe(
        col(value_col)
    )
    merged = (
        boundary_runs.withColumn(
            "_run", count_if(~continues_run).over(_cumulative_window(window))
        )
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            *[F.max(name).alias(name) for name in _NEIGHBOUR_COLUMNS],
        )
    )
    neighbour_exprs = {}
    for name, cross_slice_value in _neighbours(window, value_col).items():
        is_boundary = isnull(
            "previous_at" if name.startswith("previous") else "next_at"
        )
        neighbour_exprs[name] = when(is_boundary, cross_slice_value).otherwise(
            col(name)
        )
    return merged.withColumns(neighbour_exprs).drop("_run")


def collapse_runs(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    is_hot: Column | None = None,
) -> DataFrame:
    """Collapse each maximal run of equal values into one row, using null-safe equality.

    The output has the keys, the value, ``first_at``, ``last_at`` and ``length`` (distinct times),
    plus ``previous_value``, ``previous_at``, ``next_value`` and ``next_at`` from adjacent runs.
    Rows with the same key and time must be duplicates. Keys matching `is_hot` are sliced by hour.
    """
    if is_hot is None:
        return _aggregate_runs(observations, keys, time_col, value_col)
    hot_df = observations.where(is_hot).select(
        *keys, time_col, value_col, hour_start(time_col).alias("_slice")
    )
    hourly_runs = _aggregate_runs(
        hot_df.distinct(), [*keys, "_slice"], time_col, value_col
    ).drop("_slice")
    is_boundary = isnull("previous_at") | isnull("next_at")
    return (
        _aggregate_runs(observations.where(~is_hot), keys, time_col, value_col)
        .unionByName(hourly_runs.where(~is_boundary))
        .unionByName(
            _merge_boundary_runs(hourly_runs.where(is_boundary), keys, value_col)
        )
    )


def _merge_blocks(
    blocks: DataFrame, keys: Sequence[str], slice_by: Column, sum_col: str
) -> DataFrame:
    """Merge adjacent blocks per key and `slice_by`, grouping by their cumulative gap size."""
    window = Window.partitionBy(*keys, "_part").orderBy("first_number")
    return (
        blocks.withColumn("_part", slice_by)
        .withColumn(
            "_gaps",
            col("last_number") - F.sum("length").over(_cumulative_window(window)),
        )
        .groupBy(*keys, "_part", "_gaps")
        .agg(
            F.min("first_number").alias("first_number"),
            F.max("last_number").alias("last_number"),
            F.sum("length").alias("length"),
            F.sum(sum_col).alias(sum_col),
        )
        .drop("_part", "_gaps")
    )


def find_consecutive_blocks(
    df: DataFrame,
    keys: Sequence[str],
    number_col: str,
    sum_col: str,
    width: int = NUMBERS_PER_SLICE,
) -> DataFrame:
    """Return one row per maximal block of consecutive numbers.

    The output has the keys, ``first_number``, ``last_number``, ``length`` and the sum of `sum_col`.
    Numbers must be distinct and non-negative. The slice `width` does not affect the result.
    """
    unit_blocks = df.selectExpr(
        *keys,
        f"{number_col} AS first_number",
        f"{number_col} AS last_number",
        "1L AS length",
        sum_col,
    )
    slice_blocks = _merge_blocks(
        unit_blocks, keys, F.expr(f"first_number div {width}"), sum_col
    )
    is_interior = F.expr(
        f"first_number % {width} > 0 AND last_number % {width} < {width - 1}"
    )
    return _merge_blocks(
        slice_blocks, keys, when(is_interior, col("first_number")), sum_col
    )


def drop_alternate_consecutive(
    df: DataFrame, keys: Sequence[str], number_col: str
) -> DataFrame:
    """In descending order, drop each number that is one less than the last number kept.

    This keeps every second number of a consecutive block, so no sequential pass is needed.
    Numbers must be distinct within a key and low in cardinality, such as months in a lifetime.
    """
    window = Window.partitionBy(*keys).orderBy(desc(number_col))
    is_consecutive = lag(number_col).over(window).eqNullSafe(col(number_col) + 1)
    block_max = F.min(when(~is_consecutive, col(number_col))).over(
        _cumulative_window(window)
    )
    return (
        df.withColumn("_top", block_max)
        .where(f"(_top - {number_col}) % 2 = 0")
        .drop("_top")
    )
