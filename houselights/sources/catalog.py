"""Named tables in the session catalog. All are external, so dropping one preserves its files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from houselights.operators.filters import Filters, select_where
from houselights.sources.tables import Table


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Reject managed tables, whose data would be deleted."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; choose another name."
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def register_external_table(name: str, table: Table) -> None:
    """Register an existing table in the catalog, with its schema and partition columns."""
    spark = table.spark
    location = table.path.replace("\\", "\\\\").replace("'", "\\'")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.folders)})" if table.folders else ""
    )
    _drop_external_table(spark, name)
    spark.sql(
        f"""CREATE TABLE IDENTIFIER(:name) ({table.stored_schema.toDDL()})
            USING {table.format} {partition_clause} LOCATION '{location}'""",
        {"name": name},
    )
    if table.folders:
        spark.catalog.recoverPartitions(name)


def replace_catalog_table(name: str, df: DataFrame, path: str) -> None:
    """Create or replace a catalog table, storing its files at `path`."""
    table = Table(df.sparkSession, path, df.schema)
    table.overwrite(df)
    register_external_table(name, table)


def append_to_catalog_table(name: str, df: DataFrame) -> None:
    """Append rows to a catalog table, matching columns by name."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)


def read_catalog_table(
    spark: SparkSession,
    name: str,
    filters: Filters = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a catalog table or view, optionally filtering rows and selecting columns."""
    return select_where(spark.table(name), filters, columns)
