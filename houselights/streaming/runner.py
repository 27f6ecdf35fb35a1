"""Helpers for running streaming queries and updating tables from their micro-batches.

Responses can arrive days late and more than once, and none may be dropped, so these streams have no
watermark. State is stored in partitioned tables, and a batch only touches the partitions it has
rows for. All updates are idempotent, so a batch that Spark replays after a restart neither loses
nor duplicates rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from houselights.operators.joins import join_lookup
from houselights.session import materialise, short_lived_results
from houselights.sources.layouts import DerivedPartitionColumn
from houselights.sources.payloads import select_valid_payloads, with_verdict
from houselights.sources.tables import create_empty_df
from houselights.sources.workspace import Conversion, Workspace


def run_stream(work: Workspace, name: str, writer: DataStreamWriter) -> None:
    """Process the files that have arrived since the named stream's last checkpoint.

    Stop afterwards, unless the workspace is configured to keep polling the landing directory.
    """
    writer = writer.option("checkpointLocation", work.path(f"checkpoints/{name}"))
    if work.follow_seconds:
        writer = writer.trigger(processingTime=f"{work.follow_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def for_each_batch(
    work: Workspace,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Run a handler on each micro-batch, releasing its materialised results after each one."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results(work.spark):
            batch_handler(batch_df, batch_id)

    run_stream(work, name, stream_df.writeStream.foreachBatch(process_batch))


def parse_batch(
    work: Workspace, name: str, payloads: DataFrame, batch_id: int
) -> DataFrame:
    """Quarantine a batch's malformed payloads and parse the rest into the ``document`` column."""
    validated_df = with_verdict(payloads)
    invalid_df = validated_df.where("entry_count IS NULL").select(
        *payloads.columns, "verdict"
    )
    work.report(f"{name}_unreadable/batch={batch_id}", invalid_df)
    return select_valid_payloads(validated_df)


def maintain_incremental_table(
    work: Workspace,
    name: str,
    stream_df: DataFrame,
    *,
    keys: Sequence[str],
    partition: DerivedPartitionColumn,
    condense: Conversion,
    compute: Conversion,
) -> DataFrame:
    """Incrementally maintain and return a table of `compute` applied to all ingested facts.

    `condense` converts each batch into facts, which are appended to a log. Only the keys in the
    batch are then recomputed. The keys must determine the partition. `compute` must process each
    key independently and ignore duplicate facts, and adding facts must never leave a key without
    results.
    """
    empty_facts_df = condense(create_empty_df(work.spark, stream_df.schema))
    fact_log = work.table(
        f"{name}_facts", empty_facts_df.schema, partition_by=[partition]
    )
    result_table = work.table(
        name, compute(empty_facts_df).schema, partition_by=[partition]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        fact_log.append(condense(batch_df))
        if result_table.exists():
            affected_keys_df = materialise(batch_df.select(*keys).distinct())
            facts_df = join_lookup(
                fact_log.read_partitions(affected_keys_df),
                affected_keys_df,
                keys,
                "left_semi",
            )
            result_table.upsert(materialise(compute(facts_df)), keys)
        else:
            result_table.overwrite(compute(fact_log.read()))

    for_each_batch(work, name, stream_df, process_batch)
    return result_table.read()
