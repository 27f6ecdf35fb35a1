"""Job context: input and output locations, and the as-of time."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from houselights.domain import DEFAULT_AS_OF
from houselights.functions.times import from_epoch_nanos
from houselights.session import get_scratch_folder
from houselights.sources import documents, production_paths
from houselights.sources.files import FileSystemClient
from houselights.sources.layouts import (
    PERFORMANCE_BUCKET,
    START_QUARTER,
    VENUE_BUCKET,
    partition_by_quarter,
)
from houselights.sources.schemas import LANDING_SCHEMAS, OPTIONAL_INPUTS
from houselights.sources.tables import Table, create_empty_df

log = logging.getLogger("houselights")

Conversion = Callable[[DataFrame], DataFrame]
Journal = Callable[[str, DataFrame], DataFrame]
Result = TypeVar("Result")

# By default, Spark's file stream source ignores files over a week older than the latest one seen.
_MAX_FILE_AGE = "100000d"

# Landing tables that journalled runs derive their changes from.
_JOURNAL_INPUTS = ("api_payloads", "site_pages")


def with_starts_utc(df: DataFrame) -> DataFrame:
    """Add a ``starts_utc`` timestamp from ``timestamp_ns``, rounded to the microsecond."""
    return df.withColumn("starts_utc", from_epoch_nanos("timestamp_ns"))


@dataclass
class Workspace:
    """Access to the read-only landing data and the store that holds all job output.

    Attributes:
        data_dir: The folder with one ``<table>.parquet`` file or folder per landing table.
        store_dir: The store's root folder. Defaults to a new store in the shared scratch folder.
        as_of: The job's logical run time; naive values are treated as UTC.
        save: If false, the job reads the store but writes to a scratch folder instead.
        files_per_batch: The maximum number of input files per micro-batch.
        follow_seconds: If set, streams keep running with this trigger interval.
            Otherwise they process all available files and stop.
    """

    spark: SparkSession
    data_dir: str
    store_dir: str | None = None
    as_of: datetime = DEFAULT_AS_OF
    save: bool = True
    files_per_batch: int = 10_000
    follow_seconds: int | None = None

    def __post_init__(self):
        self._scratch_name = f"store-{uuid.uuid4().hex}"
        if self.as_of.tzinfo:
            self.as_of = self.as_of.astimezone(UTC).replace(tzinfo=None)

    def read_only(self) -> "Workspace":
        """Return a copy of this workspace that writes nothing to the store, not even reports."""
        return replace(self, save=False)

    def landed(self, name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        if name in OPTIONAL_INPUTS and not self._has_landed(name):
            return create_empty_df(self.spark, LANDING_SCHEMAS[name])
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def _has_landed(self, name: str) -> bool:
        return FileSystemClient(self.spark).exists(f"{self.data_dir}/{name}.parquet")

    def _inherit(
        self, name: str, transform: Conversion
    ) -> Callable[[], DataFrame | None]:
        """Return a loader for initial rows that transforms the landing table, if it exists."""
        return lambda: transform(self.landed(name)) if self._has_landed(name) else None

    def stream(self, name: str) -> DataFrame:
        """Read a landing table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        # A literal path must be a folder, but a glob pattern can also match a single file.
        pattern = f"{self.data_dir}/{name}[.]parquet"
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            pattern
        )

    def path(self, name: str) -> str:
        """Return the path where this job writes the named output."""
        if self.store_dir and self.save:
            return f"{self.store_dir}/{name}"
        return get_scratch_folder(self.spark, f"{self._scratch_name}/{name}")

    def table(self, name: str, schema: StructType | str, **table_kwargs) -> Table:
        """Return a table in the store, passing `table_kwargs` through to :class:`Table`."""
        table = Table(self.spark, self.path(name), schema, **table_kwargs)
        if self.store_dir and not self.save:
            table.initial = replace(table, path=f"{self.store_dir}/{name}").content
        return table

    def publish(self, name: str, df: DataFrame, **table_kwargs) -> DataFrame:
        """Overwrite a derived table in the store and read it back."""
        table = self.table(name, df.schema, **table_kwargs)
        table.overwrite(df)
        return table.read()

    def published(self, name: str) -> DataFrame | None:
        """Read a plain Parquet table published by an earlier job, or return None if missing."""
        path = f"{self.store_dir}/{name}"
        is_published = self.store_dir and FileSystemClient(self.spark).is_complete(path)
        return self.spark.read.parquet(path) if is_published else None

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a report under ``reports/`` and log its row count."""
        report_df = self.publish(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: %d rows in %s",
                name,
                report_df.count(),
                self.path(f"reports/{name}"),
            )
        return report_df

    def journalled(self, task: str, run: Callable[[Journal], Result]) -> Result:
        """Call `run` with a write-ahead journal for recording changes before applying them.

        Change detection depends on tables that the run itself modifies, so an interrupted run is
        first resumed from its journal. If new data has landed since it started, or `as_of` has
        changed, a new run follows.
        """
        fs = FileSystemClient(self.spark)
        runs_dir = self.path(f"runs/{task}")
        input_stats = [
            fs.extent(f"{self.data_dir}/{name}.parquet") for name in _JOURNAL_INPUTS
        ]
        fingerprint = (
            f"inputs-{uuid.uuid5(uuid.NAMESPACE_OID, repr([self.as_of, *input_stats]))}"
        )
        while True:
            run_id = f"{len(fs.names_in(f'{runs_dir}/finished')):06}"
            if not fs.exists(f"{runs_dir}/{run_id}"):
                fs.write_text(f"{runs_dir}/{run_id}/{fingerprint}")
            result = run(partial(self._record, f"{runs_dir}/{run_id}"))
            fs.write_text(f"{runs_dir}/finished/{run_id}")
            if fs.exists(f"{runs_dir}/{run_id}/{fingerprint}"):
                return result

    def _record(self, run_dir: str, name: str, df: DataFrame) -> DataFrame:
        table = Table(self.spark, f"{run_dir}/{name}", df.schema)
        if not table.exists():
            table.overwrite(df)
        return table.read()

    @cached_property
    def events(self) -> Table:
        """One row per performance and location. ``origin`` records why the row was saved.

        Jobs use ``starts_utc`` because ``timestamp_ns`` overflows after the year 2262.
        """
        return self.table(
            "events",
            f"{LANDING_SCHEMAS['stored_events']}, starts_utc timestamp_ntz, origin string",
            partition_by=[START_QUARTER, VENUE_BUCKET],
            initial=self._inherit(
                "stored_events",
                lambda df: with_starts_utc(df).withColumn("origin", lit("stored")),
            ),
        )

    @cached_property
    def productions(self) -> Table:
        """The bookable dates of each production. Only migrated legacy rows have a ``file_path``."""
        return self.table(
            "productions",
            f"""{LANDING_SCHEMAS['stored_productions']}, title string, production_id bigint,
                performance_id string, local_date date, local_time string,
                starts_utc timestamp_ntz""",
            partition_by=[partition_by_quarter("local_date"), VENUE_BUCKET],
            initial=self._inherit(
                "stored_productions",
                lambda df: with_starts_utc(production_paths.with_partition_keys(df)),
            ),
        )

    @cached_property
    def casts(self) -> Table:
        """One row per role and artist, with its source payload if known."""
        null_cols = (
            "CAST(NULL AS BIGINT) AS payload_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
        )
        return self.table(
            "casts",
            f"{LANDING_SCHEMAS['stored_casts']}, payload_id bigint, fetched_at timestamp_ntz",
            partition_by=[PERFORMANCE_BUCKET],
            initial=self._inherit(
                "stored_casts", lambda df: df.selectExpr("*", *null_cols)
            ),
        )

    @cached_property
    def title_colours(self) -> Table:
        """The colour of each title on each venue's timeline."""
        return self._from_documents(
            "title_colours", "title string, colour string", documents.title_colours
        )

    @cached_property
    def soonest(self) -> Table:
        """Each venue's next upcoming performances, ranked by position."""
        return self._from_documents(
            "soonest", "position_no int, performance_id string", documents.soonest_lists
        )

    @cached_property
    def missing_casts(self) -> Table:
        """The performances known to have no cast, per venue."""
        return self._from_documents(
            "missing_casts", "performance_id string", documents.missing_casts
        )

    def _from_documents(self, name: str, columns_ddl: str, parse: Conversion) -> Table:
        schema = f"venue_id bigint, {columns_ddl}"
        return self.table(name, schema, initial=self._inherit("store_documents", parse))
