"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from houselights.sources.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def build_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Start a session in local mode if `cores` is given, else as configured by spark-submit."""
    builder = (
        SparkSession.builder.appName("houselights")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Java 17 takes its default charset from the locale, and reading JSON needs UTF-8.
        .config("spark.executorEnv.LC_ALL", "C.UTF-8")
        # These tables are many times larger in memory than on disk. Without this factor, the
        # planner broadcasts millions of rows because their files are small.
        .config("spark.sql.sources.fileCompressionFactor", "20")
        .config("spark.sql.autoBroadcastJoinThreshold", "32m")
        # Prefer a shuffled hash join to sort-merge when AQE finds all partitions of one side small.
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        # Jobs repeat many short plans. Without these settings, their generated classes are
        # repeatedly looked up over the network and recompiled.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Streams retain ids indefinitely, so keep their state on disk rather than on the heap.
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER)
    )
    if cores:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.driver.memory", memory)
            .config("spark.sql.shuffle.partitions", cores)
            # Polls compress to about three bytes per row, so even 1 MB is worth parallelising.
            .config("spark.sql.files.openCostInBytes", "256k")
            .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
            # With larger pages, small tasks spend longer zeroing memory than processing rows.
            .config("spark.buffer.pageSize", "2m")
            .config("spark.driver.defaultJavaOptions", "-XX:MaxNewSize=768m")
            .config("spark.sql.ui.explainMode", "simple")
        )
    return builder.getOrCreate()


@cache
def _create_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="houselights-", ignore_cleanup_errors=True
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _create_local_temp_folder().name


def get_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return the path for `name` under this library's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/houselights/{name}"


def _get_intermediate_folder(spark: SparkSession) -> str:
    prefix = get_scratch_folder(spark, spark.sparkContext.applicationId)
    if prefix not in _application_folders:
        _application_folders[prefix] = FileSystemClient(spark).temporary_folder(prefix)
    return _block_folder.get() or _application_folders[prefix]


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialised inside the block on exit, as long-running streams require."""
    with FileSystemClient(spark).staging_folder(
        f"{_get_intermediate_folder(spark)}/block"
    ) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, retained until the application ends."""
    return f"{_get_intermediate_folder(spark)}/{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet in the shared folder, retained until the application ends.

    The copy survives executor loss and truncates the lineage. Unlike a cache, it also gives the
    planner its actual size and allows column pruning for each reader.
    """
    spark = rows.sparkSession
    path = new_intermediate_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
