"""Merge incoming events into the events table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index

from houselights.functions.times import to_local
from houselights.operators.joins import absent_from, join_nulls_equal
from houselights.plans.events.productions import plan_refresh
from houselights.session import run_in_parallel, materialise
from houselights.sources.workspace import Journal, Workspace

_SLOT_KEY = ["venue_id", "location_name", "title", "local_second"]


def events_to_save(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Select all events of new productions, plus other events with an unseen performance id.

    ``origin`` distinguishes the two cases. The result includes every column of the events table.
    """
    new_production_events = incoming.where("is_new_production")
    known_ids = stored.select("performance_id").union(
        new_production_events.select("performance_id")
    )
    candidates = incoming.where("NOT is_new_production AND performance_id IS NOT NULL")
    unseen_events = absent_from(candidates, known_ids, ["performance_id"])
    return new_production_events.unionByName(unseen_events).selectExpr(
        "*",
        "IF(is_new_production, 'new_production', 'unseen') AS origin",
        "CAST(local_date AS STRING) AS date_text",
        "concat(local_time, '.000000') AS time_text",
    )


def _with_slot(events: DataFrame) -> DataFrame:
    local_start_text = to_local("starts_utc").cast("string")
    return events.withColumn("local_second", substring_index(local_start_text, ".", 1))


def _join_slots(events: DataFrame, other_events: DataFrame, how: str) -> DataFrame:
    slot_keys = _with_slot(other_events).select(*_SLOT_KEY).distinct()
    return join_nulls_equal(_with_slot(events), slot_keys, _SLOT_KEY, how).select(
        *events.columns
    )


def upsert_slots(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert events, replacing all stored rows with the same venue, location, title and local start."""
    return _join_slots(stored, updates, "left_anti").union(
        updates.select(*stored.columns)
    )


def filter_changed_slots(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop updates for slots that already contain exactly the same rows."""
    inserts = updates.select(*stored.columns).withColumn("gain", lit(1))
    deletes = _join_slots(stored, updates, "left_semi").withColumn("gain", lit(-1))
    net_changes = (
        inserts.union(deletes).groupBy(*stored.columns).agg(F.sum("gain").alias("gain"))
    )
    return _join_slots(updates, net_changes.where("gain != 0"), "left_semi")


def save_events(work: Workspace, journal: Journal, incoming: DataFrame) -> None:
    """Journal the incoming events that are missing from the events table, then upsert them.

    A production without a parseable page counts as new on every run, so its partitions are only
    rewritten if their contents would change.
    """
    updates = journal("saved_events", events_to_save(incoming, work.events.read()))
    if work.events.exists():
        updates = materialise(
            filter_changed_slots(work.events.read_partitions(updates), updates)
        )
    work.events.update(updates, lambda stored: upsert_slots(stored, updates))


def events_store_merge(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Save new productions and unseen performances, and return the updated events table.

    Also refreshes the productions table. Only the affected partitions are rewritten.
    """
    work = Workspace(spark, data_dir, **settings)

    def run_merge(journal: Journal) -> None:
        plan = plan_refresh(work, journal)
        incoming = journal("fresh_events", plan.events())
        run_in_parallel(
            spark,
            lambda: plan.apply(work),
            lambda: save_events(work, journal, incoming),
        )

    work.journalled("merge", run_merge)
    return work.events.read().select(
        "venue_id",
        "production_id",
        "performance_id",
        "event_type",
        "title",
        "location_name",
        "starts_utc",
        "origin",
    )
