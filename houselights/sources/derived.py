"""Derived tables that are refreshed incrementally.

Each table is stored alongside a digest of the input for each key. A run recalculates the digests,
shuffling one row per key and task, and recomputes only the keys whose digest changed. This handles
late-arriving, corrected and deleted input alike, regardless of file names or timestamps.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_json, xxhash64
from pyspark.sql.types import AtomicType

from houselights.session import materialise
from houselights.sources.workspace import Workspace

_DIGEST_TYPE = "decimal(38, 0)"


def _row_hash(df: DataFrame, seed: int) -> Column:
    # Spark's hashes skip nulls, so include null flags to detect a value moving to the next column.
    column_names = sorted(df.columns)
    atomic_columns = {
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    }
    values = [
        col(name) if name in atomic_columns else to_json(name) for name in column_names
    ]
    return xxhash64(lit(seed), *values, *map(isnull, column_names)).cast(_DIGEST_TYPE)


def digests(keys: Sequence[str], *inputs: DataFrame) -> DataFrame:
    """Compute a ``digest`` of each key's rows across all inputs, independent of row order."""
    hashed_dfs = [
        df.select(*keys, _row_hash(df, seed).alias("digest"))
        for seed, df in enumerate(inputs)
    ]
    return (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy(*keys)
        .agg(F.sum("digest").alias("digest"))
    )


class DerivedTable:
    """A stored table whose rows can be recomputed per key. The keys determine the partition.

    `build` returns the rows for a DataFrame of keys, or for all keys if passed None. A key's digest
    is invalidated before its rows are written, so the run after an interruption recomputes them
    even if the input has reverted to its previous state.

    `is_gathered` indicates that `build` already clusters each partition's rows into a few tasks,
    so the full table can be written without a shuffle.
    """

    def __init__(
        self,
        work: Workspace,
        name: str,
        keys: Sequence[str],
        build: Callable[[DataFrame | None], DataFrame],
        is_gathered: bool = False,
        **layout,
    ):
        self._keys = keys
        self._build = build
        self._whole = build(None)
        self._is_gathered = is_gathered
        self._is_kept = bool(work.store_dir and work.save)
        self._table = work.table(name, self._whole.schema, **layout)
        self._digests = work.table(
            f"digests/{name}",
            self._wiped(self._whole).schema,
            initial=lambda: self._wiped(self._table.read()),
        )

    def refresh(self, compute_digests: Callable[[], DataFrame]) -> DataFrame:
        """Recompute the keys whose input :func:`digests` changed, and return the full table.

        Digests are not computed if the table is not persisted for later runs.
        """
        if not self._is_kept:
            self._write_whole()
            return self._table.read()
        current_digests = materialise(compute_digests())
        if self._table.exists():
            digest_counts = (
                current_digests.union(self._digests.read())
                .groupBy(*current_digests.columns)
                .count()
            )
            stale_keys = materialise(
                digest_counts.where("count = 1").select(*self._keys).distinct()
            )
            if stale_keys.isEmpty():
                return self._table.read()
            self.recompute(stale_keys)
        else:
            self._wipe(current_digests)
            self._write_whole()
        self._digests.overwrite(current_digests)
        return self._table.read()

    def recompute(self, keys: DataFrame) -> DataFrame:
        """Replace the rows for `keys` regardless of their digests, and return the new rows."""
        recomputed_df = materialise(self._build(keys))
        if self._is_kept:
            self._wipe(keys)
        self._table.replace(recomputed_df, keys)
        return recomputed_df

    def _write_whole(self) -> None:
        table = replace(self._table, gather=False) if self._is_gathered else self._table
        table.overwrite(self._whole)

    def _wiped(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self._keys, lit(None).cast(_DIGEST_TYPE).alias("digest")
        ).distinct()

    def _wipe(self, keys: DataFrame) -> None:
        if self._table.exists():
            self._digests.upsert(self._wiped(keys), self._keys)
        else:
            self._digests.overwrite(self._wiped(keys))
