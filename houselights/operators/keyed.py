"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from houselights.functions.text import ColumnOrName


def to_sort_keys(order: Sequence[ColumnOrName]) -> list:
    """Build sort expressions, treating plain column names as ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order]


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key sends `n` rows per map task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*to_sort_keys(order))
    )
    return rows.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Use a total ordering so that retries are deterministic."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the row with the highest version for each key."""
    return first_per_key(
        rows, keys, [desc(version_col) for version_col in version_cols]
    )
