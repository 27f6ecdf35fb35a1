"""Test incremental refresh of derived tables: only keys with changed input are recomputed."""

import pytest

from houselights.operators.joins import present_in
from houselights.sources.derived import DerivedTable, digests
from houselights.sources.tables import Table
from tests.support import multiset, collect_rows


def publish(site, values):
    """Refresh a derived copy of the values and return the stored rows and the recomputed keys."""
    source_df = site.spark.sql(f"VALUES {values} AS landed(key, value)")
    recomputed_keys = multiset()

    def build(keys_df):
        if keys_df is None:
            return source_df
        recomputed_keys.update(collect_rows(keys_df))
        return present_in(source_df, keys_df, ["key"])

    table = DerivedTable(site.work, "copy", ["key"], build, partition_by=["key"])
    return (
        collect_rows(table.refresh(lambda: digests(["key"], source_df))),
        recomputed_keys,
    )


def test_digest_detects_duplicates_and_swapped_values_but_ignores_row_order(spark):
    source_df = spark.sql(
        """VALUES (1, 5, NULL), (1, 6, 7), (2, 6, 7), (2, 5, NULL), (3, NULL, 5), (3, 6, 7),
        (4, 5, NULL), (4, 6, 7), (4, 6, 7), (4, 6, 7) AS landed(version, a, b)"""
    )
    for columns in (["a", "b"], ["struct(a, b) AS both"]):
        baseline, reordered, swapped, duplicated = (
            digests([], source_df.where(f"version = {version}").selectExpr(*columns))
            .first()
            .digest
            for version in (1, 2, 3, 4)
        )
        assert baseline == reordered and len({baseline, swapped, duplicated}) == 3


def test_only_inserted_updated_and_deleted_keys_are_recomputed(site):
    publish(site, "(1, 'same'), (2, 'old'), (3, 'withdrawn')")
    updated_values = "(1, 'same'), (2, 'new'), (4, 'new')"
    expected = multiset((1, "same"), (2, "new"), (4, "new"))
    assert publish(site, updated_values) == (expected, multiset(2, 3, 4))
    assert publish(site, updated_values) == (expected, multiset())


def test_table_without_digests_is_fully_recomputed(site):
    existing_df = site.spark.sql("VALUES (1, 'old'), (2, 'old') AS earlier(key, value)")
    site.work.publish("copy", existing_df, partition_by=["key"])
    assert publish(site, "(1, 'new')") == (multiset((1, "new")), multiset(1, 2))


def test_explicit_recompute_invalidates_key_for_next_refresh(site):
    publish(site, "(1, 'usual'), (2, 'usual')")
    override_df = site.spark.sql("VALUES (1, 'special') AS special(key, value)")
    table = DerivedTable(
        site.work, "copy", ["key"], lambda _: override_df, partition_by=["key"]
    )
    table.recompute(override_df.select("key"))
    assert collect_rows(site.stored("copy"), "value") == multiset("special", "usual")
    assert publish(site, "(1, 'usual'), (2, 'usual')") == (
        multiset((1, "usual"), (2, "usual")),
        multiset(1),
    )


def test_interrupted_refresh_is_undone_when_input_reverts(site, monkeypatch):
    original_replace = Table.replace

    def replace_then_interrupt(*args):
        original_replace(*args)
        raise KeyboardInterrupt

    publish(site, "(1, 'old'), (2, 'same')")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace", replace_then_interrupt)
        publish(site, "(1, 'new'), (2, 'same'), (3, 'new')")
    assert publish(site, "(1, 'old'), (2, 'same')") == (
        multiset((1, "old"), (2, "same")),
        multiset(1, 3),
    )
