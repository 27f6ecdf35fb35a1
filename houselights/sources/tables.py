"""File-based tables with Hive-style ``key=value`` partitioning that any engine can read.

An interrupted overwrite has already deleted the old rows, so any write derived from the table's own
data is fully *staged* first. For dynamic partition overwrites, Spark stages the partitions itself
and then moves them into place. Full rewrites are staged in a sibling folder and then copied.

Reads have no side effects: fully staged data is read in place. The next writer commits any pending
staged write before starting its own. Concurrent writers are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, struct, to_json
from pyspark.sql.types import DataType, StructType

from houselights.operators.filters import Filters, select_where
from houselights.operators.joins import join_nulls_equal
from houselights.sources.files import SUCCESS_MARKER_OPTIONS, FileSystemClient
from houselights.sources.layouts import DerivedPartitionColumn

# Above this many affected partitions, filter with a semi join instead of an IN list.
MAX_LISTED_PARTITIONS = 2000

# Prefix of Spark's partition staging folders, and the marker for an applied staged write.
_STAGING_PREFIX = ".spark-staging-"
_APPLIED = "_APPLIED"


@dataclass
class Table:
    """A file-based table with a declared schema.

    Until the first write, reads fall back to `initial`, so legacy data is migrated in the same
    pass as the first update. `gather` rebalances rows by the partition columns before writing;
    without it, every task writes a file to every partition.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str | DerivedPartitionColumn] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    initial: Callable[[], DataFrame | None] | None = None
    gather: bool = True

    def __post_init__(self):
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self.schema = self.schema.toNullable()
        self._derived = [
            key for key in self.partition_by if isinstance(key, DerivedPartitionColumn)
        ]
        self.folders = [
            key if isinstance(key, str) else key.name for key in self.partition_by
        ]
        self._staging = f"{self.path}.staged"

    @property
    def stored_schema(self) -> StructType:
        """The declared columns, followed by the derived partition columns."""
        schema = StructType(list(self.schema))
        for key in self._derived:
            schema.add(key.name, DataType.fromDDL(key.type))
        return schema

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._files.is_complete(self.path) or bool(self._stages(self._staging))

    def content(self, within: Column | None = None) -> DataFrame | None:
        """Return the stored rows. If the table does not exist, return the initial rows or None."""
        if not self.exists():
            return self.initial() if self.initial else None
        df = self._scan() if within is None else self._scan().where(within)
        return df.select(*self.schema.names)

    def read(
        self,
        filters: Filters = None,
        columns: Sequence[str] | None = None,
        spaced: bool = False,
        allow_missing: bool = True,
        within: Column | None = None,
    ) -> DataFrame:
        """Read rows matching the filters; see :func:`~houselights.operators.filters.select_where`.

        `within` is a predicate on the partition columns, used for partition pruning. A missing
        table with no initial rows reads as empty, or raises if `allow_missing` is false.
        """
        df = self.content(within)
        if df is None:
            if not allow_missing:
                raise FileNotFoundError(f"There is no table at {self.path}.")
            df = create_empty_df(self.spark, self.schema)
        return select_where(df, filters, columns, spaced)

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `keys_df` belong to."""
        return self._touched(self._scan(), keys_df).select(*self.schema.names)

    def recover(self) -> None:
        """Commit an interrupted staged write. Writers call this before reading rows to modify."""
        if stages := self._stages(self._staging):
            self._write(self._read_whole_stage(stages[-1]), "overwrite", "static")
        elif stages := self._stages(self.path, _STAGING_PREFIX):
            self._write(self._read_partition_stage(stages[-1]), "overwrite", "dynamic")
        self._retire(stages)

    def create(self) -> None:
        """Create the table with its initial rows if it does not exist."""
        self.recover()
        if not self.exists():
            self.overwrite(self.read())

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table without staging. `df` must be recomputable without this table."""
        self.recover()
        self._write(df, "overwrite", "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self.create()
        self._write(df, "overwrite", "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        self.recover()
        if self.exists():
            self._write(df, "append", "static")
        else:
            self.overwrite(self.read().unionByName(df.select(*self.schema.names)))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table via staging, so `df` may read from it. Safe to interrupt."""
        if not self.exists():
            self.overwrite(df)
            return
        pending_stages = self._stages(self._staging)
        stage_no = len(self._files.names_in(self._staging))
        with self._files.staging_folder(f"{self._staging}/{stage_no:06}") as stage_path:
            df.to(self.schema).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                stage_path, mode="append"
            )
            self._retire(pending_stages)
            self._write(self._read_whole_stage(stage_path), "overwrite", "static")

    def update(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that `keys_df` maps to by applying `transform` to their rows.

        Affected partitions are written once, others are not read, and an interruption loses no
        data. `transform` must not empty a partition, and must preserve any rows it receives from
        other partitions.
        """
        self.recover()
        if self.folders and self.exists():
            self._write(
                transform(self.read_partitions(keys_df)), "overwrite", "dynamic"
            )
        else:
            self.rewrite(transform(self.read()))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, replacing all rows with matching `keys`, which must determine the partition.

        `df` is evaluated more than once, so materialise it first if it is expensive to compute.
        """
        self.update(
            df, lambda existing_df: _upsert_rows(existing_df, df, df.select(*keys))
        )

    def replace(self, df: DataFrame, keys: DataFrame) -> None:
        """Like :meth:`upsert`, but takes a DataFrame of keys and deletes those with no new rows."""
        self.recover()
        if not (self.folders and self.exists()):
            self.rewrite(_upsert_rows(self.read(), df, keys))
            return
        partition_path = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        existing_df = self._touched(
            self._scan().withColumn("_folder", partition_path), keys
        )
        merged_df = _upsert_rows(existing_df.select(*self.schema.names), df, keys)
        before_df = existing_df.select(*self.folders, "_folder").distinct()
        after_df = self._with_keys(merged_df).select(*self.folders).distinct()
        stale_partitions = join_nulls_equal(
            before_df, after_df, self.folders, "left_anti"
        ).collect()
        self._write(merged_df, "overwrite", "dynamic")
        # Dynamic overwrite skips partitions with no output rows, so clear those explicitly.
        for partition in stale_partitions:
            empty_df = create_empty_df(self.spark, self.stored_schema).drop(
                *self.folders
            )
            empty_df.write.save(
                unquote(partition._folder), self.format, "overwrite", **self.options
            )

    def _stages(self, folder: str, prefix: str = "") -> list[str]:
        """List staging folders that are complete but not yet applied. The last takes precedence."""
        complete_paths = self._files.complete_folders(folder, prefix)
        return [
            path
            for path in complete_paths
            if not self._files.exists(f"{path}/{_APPLIED}")
        ]

    def _retire(self, stages: list[str]) -> None:
        for stage_path in stages:
            self._files.write_text(f"{stage_path}/{_APPLIED}")

    def _read_whole_stage(self, stage_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(stage_path)

    def _read_partition_stage(self, stage_path: str) -> DataFrame:
        pending_paths = [
            f"{stage_path}/{name}"
            for name in self._files.names_in(stage_path)
            if "=" in name
        ]
        return self._load(pending_paths, basePath=stage_path)

    def _load(self, paths: str | list[str], **options: str) -> DataFrame:
        reader = self.spark.read.options(**self.options, **options)
        return reader.load(paths, self.format, self.stored_schema)

    def _scan(self) -> DataFrame:
        if stages := self._stages(self._staging):
            return self._with_keys(self._read_whole_stage(stages[-1]))
        df = self._load(self.path)
        if self.folders and (stages := self._stages(self.path, _STAGING_PREFIX)):
            staged_df = self._read_partition_stage(stages[-1])
            return _upsert_rows(df, staged_df, staged_df.select(*self.folders))
        return df

    def _touched(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if not self.folders:
            return df
        partition_key = to_json(struct(*self.folders))
        partitions_df = self._with_keys(keys_df).select(*self.folders).distinct()
        partitions = partitions_df.select(partition_key).take(MAX_LISTED_PARTITIONS + 1)
        if len(partitions) > MAX_LISTED_PARTITIONS:
            return join_nulls_equal(df, partitions_df, self.folders, "left_semi")
        return df.where(partition_key.isin([partition[0] for partition in partitions]))

    def _with_keys(self, df: DataFrame) -> DataFrame:
        return df.select("*", *[key.value().alias(key.name) for key in self._derived])

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        df = self._with_keys(df.select(*self.schema.names))
        if self.folders and self.gather:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *self.folders)
        writer = df.write.options(partitionOverwriteMode=overwrite_mode, **self.options)
        writer.save(
            self.path, self.format, mode, self.folders, **SUCCESS_MARKER_OPTIONS
        )


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: DataFrame
) -> DataFrame:
    unmatched_df = join_nulls_equal(
        existing_df, keys.distinct(), keys.columns, "left_anti"
    )
    return unmatched_df.union(updates_df.select(*existing_df.columns))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty and can eliminate from joins."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return (
        spark.range(1)
        .where("false")
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )
