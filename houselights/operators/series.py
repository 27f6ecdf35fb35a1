"""Skew-tolerant window operations that avoid sending all rows of a hot key to one task.

A window sorts each key in a single task. These operators split a key's rows into ordered slices,
process the slices in parallel, and combine the results using one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    struct,
    substring,
)

from houselights.functions.text import ColumnOrName
from houselights.functions.times import hour_start
from houselights.operators.joins import join_lookup, join_nulls_equal

Aggregate = Callable[[ColumnOrName], Column]
Aggregates = Mapping[str, tuple[Aggregate, ColumnOrName]]

# How to combine a slice's running aggregate with the aggregate of all preceding slices, if any.
_COMBINE_FUNCTIONS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda in_slice, carry: coalesce(in_slice + carry, in_slice, carry),
}


def text_range_bucket(text: ColumnOrName) -> Column:
    """Bucket text by a prefix long enough to separate strings that begin with an article."""
    return substring(text, 1, 7)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    earlier: Aggregates | None = None,
    later: Aggregates | None = None,
) -> DataFrame:
    """Add a running ``F.min``, ``F.max`` or ``F.sum`` over each key's preceding or following rows.

    Rows are ordered by `slice_by`, then by `order`. The result is null if there are no such rows.
    """

    def build_preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str], direction
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    slice_keys = [*keys, "_slice"]
    slice_aggs = []
    carry_exprs = {}
    running_exprs = {}
    for aggregates, direction in ((earlier, asc_nulls_last), (later, desc_nulls_first)):
        for name, (aggregate, value) in (aggregates or {}).items():
            carry_col = f"_carried_{name}"
            slice_aggs.append(aggregate(value).alias(carry_col))
            carry_exprs[carry_col] = aggregate(carry_col).over(
                build_preceding_window(keys, ["_slice"], direction)
            )
            in_slice = aggregate(value).over(
                build_preceding_window(slice_keys, order, direction)
            )
            running_exprs[name] = _COMBINE_FUNCTIONS[aggregate](
                in_slice, col(carry_col)
            )

    sliced = df.withColumn("_slice", slice_by)
    summaries = sliced.groupBy(*slice_keys).agg(*slice_aggs).withColumns(carry_exprs)
    combined = join_nulls_equal(sliced, summaries, slice_keys).withColumns(
        running_exprs
    )
    return combined.drop("_slice", *carry_exprs)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by `slice_by` and then by `order`."""
    with_counts = with_running_aggregates(
        df, keys, order, slice_by, earlier={output_col: (F.sum, lit(1))}
    )
    return with_counts.withColumn(
        output_col, expr(f"CAST(coalesce({output_col}, 0) + 1 AS INT)")
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding the `order` columns of the adjacent rows.

    The `order` columns must be non-null, and `slice_by` must be non-decreasing in that order.
    """
    sort_key = struct(*order)
    return with_running_aggregates(
        df,
        keys,
        order,
        slice_by,
        {"previous": (F.max, sort_key)},
        {"next": (F.min, sort_key)},
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    history_time: str,
) -> DataFrame:
    """Add to each probe row its key's latest `history_time` at or before `probe_time`, or null.

    The distinct timestamps of both sides are unioned into one timeline, which avoids joining each
    probe row to the full history of its key.
    """
    keyed_history = history.dropna(subset=list(keys)).select(*keys, history_time)
    timeline = (
        keyed_history.withColumn(probe_time, col(history_time))
        .dropna(subset=history_time)
        .unionByName(
            probes.select(*keys, probe_time).dropna(), allowMissingColumns=True
        )
        .distinct()
    )
    # Nulls sort last, so a probe row follows the history row with the same timestamp.
    order = [probe_time, history_time]
    latest_agg = {"_latest": (F.max, history_time)}
    matches = (
        with_running_aggregates(
            timeline, keys, order, hour_start(probe_time), earlier=latest_agg
        )
        .where(isnull(history_time))
        .select(*keys, probe_time, col("_latest").alias(history_time))
    )
    return join_lookup(probes, matches, [*keys, probe_time], "left")


def with_next_observation(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_hot: Column | None = None,
) -> DataFrame:
    """Deduplicate observations, and add the key's following observation as the struct ``next``.

    Rows with the same key and time must be duplicates. Keys matching `is_hot` are sliced by hour.
    """
    value_cols = [
        name for name in observations.columns if name != time_col and name not in keys
    ]
    observation_struct = struct(time_col, *value_cols)
    non_hot_df = observations if is_hot is None else observations.where(~is_hot)
    with_next = non_hot_df.withColumn(
        "next",
        lead(observation_struct).over(Window.partitionBy(*keys).orderBy(time_col)),
    ).where(f"next.{time_col} IS DISTINCT FROM {time_col}")
    if is_hot is None:
        return with_next
    hot_df = observations.where(is_hot).distinct()
    next_agg = {"next": (F.min, observation_struct)}
    return with_next.unionByName(
        with_running_aggregates(
            hot_df, keys, [time_col], hour_start(time_col), later=next_agg
        )
    )
