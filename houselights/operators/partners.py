"""Exact co-occurrence counts, without enumerating the member pairs of large groups.

The input is memberships: distinct, non-null (``member``, ``group``) pairs.

In a small group each member has a bounded number of partners, so the pair count grows linearly with
the input. Members of large groups are assigned to *profiles* by the exact set of large groups they
belong to. All members of a profile share the same large groups with any other member, so comparing
profiles is sufficient: one group of a million members is one profile and one comparison.

Irregular overlap between large groups produces many profiles. These are split into blocks, and each
pair of blocks with a group in common is compared in its own task, as a fixed-size matrix.
The task outputs only a sum and the top few columns of each matrix row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from houselights.operators.joins import absent_from, join_lookup, present_in
from houselights.operators.keyed import top_n_per_key
from houselights.operators.skew import (
    repartition_for_compute,
    get_shuffle_partition_count,
)
from houselights.session import materialise

SMALL_GROUP_THRESHOLD = 128
PROFILES_PER_BLOCK = 512

_PAIR_COLUMNS = ["member", "partner"]


def _count_cooccurrences(small_memberships: DataFrame) -> DataFrame:
    """Count the small groups ``shared`` by each (``member``, ``partner``) pair.

    Groups with the same ``anchor`` have members in common. They are co-located so that map-side
    aggregation combines most repeated pairs. Each pair is shuffled in one direction only.
    """
    anchor = F.min(F.hash("member")).alias("anchor")
    return (
        small_memberships.groupBy("group")
        .agg(collect_list("member").alias("members"), anchor)
        .repartitionByRange(
            get_shuffle_partition_count(small_memberships), "anchor", "group"
        )
        .selectExpr("explode(members) AS one", "members")
        .selectExpr("one", "explode(members) AS other")
        .where("one < other")
        .groupBy("one", "other")
        .agg(count("*").alias("shared"))
        .selectExpr("stack(2, one, other, other, one) AS (member, partner)", "shared")
    )


def _profiles(large_memberships: DataFrame, block_size: int) -> DataFrame:
    """Return each member's ``n_groups``, ``profile`` ID and profile ``size``.

    IDs are assigned so that a group's profiles tend to cluster in a few blocks. Within a block,
    profiles are ordered by their ``first`` member.
    """
    # A 128-bit fingerprint of the group set, which avoids collecting each member's groups.
    hashes = [bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2)]
    aggs = struct(F.min("group"), *hashes).alias("groups"), count("*").alias("n_groups")
    members = materialise(large_memberships.groupBy("member").agg(*aggs))
    group_sets = members.groupBy("groups").agg(
        F.min("member").alias("first"), count("*").alias("size")
    )
    block_id = expr(f"monotonically_increasing_id() div {block_size}")
    offset = row_number().over(Window.partitionBy("block").orderBy("first")) - 1
    with_blocks = materialise(
        group_sets.orderBy("groups").withColumn("block", block_id)
    )
    profiles = with_blocks.withColumn("profile", col("block") * block_size + offset)
    return materialise(join_lookup(members, profiles, ["groups"]).drop("groups"))


def _compare_blocks(
    large_memberships: DataFrame, profiles: DataFrame, block_size: int, best: int
) -> DataFrame:
    """Count co-occurring members (``reach``) and find the top `best` profiles.

    Returns one row per ``profile`` and compared block.
    """
    profile_list = collect_list(
        struct((col("profile") % block_size).alias("place"), "size")
    )
    representatives = join_lookup(
        large_memberships, profiles.where("member = first"), ["member"]
    )
    block_profiles = materialise(
        representatives.groupBy("group", "block").agg(profile_list.alias("listed"))
    )
    blocks = block_profiles.select("group", "block")
    block_pairs = (
        blocks.join(blocks.toDF("group", "other_block"), "group")
        .join(block_profiles, ["group", "block"])
        .join(
            block_profiles.toDF("group", "other_block", "others"),
            ["group", "other_block"],
        )
    )

    def compare_block_pair(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((block_size, block_size), np.int64)
        sizes = np.zeros(block_size, np.int64)
        for batch in batches:
            for left, right in zip(batch["listed"], batch["others"]):
                col_indices = right.values.field("place").to_numpy()
                counts[np.ix_(left.values.field("place").to_numpy(), col_indices)] += 1
                sizes[col_indices] = right.values.field("size").to_numpy()
        left_start, right_start = (block.as_py() * block_size for block in key)
        row_indices = np.flatnonzero(counts.any(axis=1))
        top_indices = np.argsort(-counts[row_indices], axis=1, kind="stable")[:, :best]
        yield pa.record_batch(
            {
                "profile": left_start + row_indices,
                "reach": (counts[row_indices] > 0) @ sizes,
                "leaders": list(right_start + top_indices),
                "shared": list(
                    np.take_along_axis(counts[row_indices], top_indices, axis=1)
                ),
            }
        )

    schema = "profile bigint, reach bigint, leaders array<bigint>, shared array<bigint>"
    keys = "block", "other_block"
    return (
        repartition_for_compute(block_pairs.drop("group"), *keys)
        .groupBy(*keys)
        .applyInArrow(compare_block_pair, schema)
    )


class Cooccurrences:
    """Co-occurrences of members in groups. The size parameters affect the plan, not the result."""

    def __init__(
        self,
        memberships: DataFrame,
        small_group_threshold: int = SMALL_GROUP_THRESHOLD,
        block_size: int = PROFILES_PER_BLOCK,
    ):
        sizes = memberships.groupBy("group").count()
        large_groups = materialise(
            sizes.where(col("count") > small_group_threshold).select("group")
        )
        self._met = _count_cooccurrences(
            absent_from(memberships, large_groups, ["group"])
        )
        self._large = present_in(memberships, large_groups, ["group"])
        self._block_size = block_size
        self._profiles = (
            None if large_groups.isEmpty() else _profiles(self._large, block_size)
        )

    def _met_in_large(self) -> DataFrame:
        """Return the small-group pairs that also share large groups, counted in ``shared_large``.

        The member with fewer groups has them looked up among the other member's groups.
        """
        group_counts = self._profiles.select("member", "n_groups")
        sorted_pair = (
            "IF(own <= theirs, array(member, partner), array(partner, member))"
        )
        return (
            join_lookup(self._met, group_counts.toDF("member", "own"), ["member"])
            .transform(join_lookup, group_counts.toDF("partner", "theirs"), ["partner"])
            .selectExpr(
                *_PAIR_COLUMNS,
                f"{sorted_pair}[0] AS fewer",
                f"{sorted_pair}[1] AS more",
            )
            .transform(
                join_lookup, self._large.withColumnRenamed("member", "fewer"), ["fewer"]
            )
            .join(
                self._large.withColumnRenamed("member", "more"),
                ["more", "group"],
                "left_semi",
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(count("*").alias("shared_large"))
        )

    def counts(self) -> DataFrame:
        """Return the ``partner_count`` of each ``member`` with at least one partner."""
        if self._profiles is None:
            return self._met.groupBy("member").agg(count("*").alias("partner_count"))
        comparisons = _compare_blocks(
            self._large, self._profiles, self._block_size, best=1
        )
        profile_counts = comparisons.groupBy("profile").agg(
            expr("sum(reach) - 1 AS partners")
        )
        member_counts = join_lookup(self._profiles, profile_counts, ["profile"])
        return (
            self._met.join(self._met_in_large(), _PAIR_COLUMNS, "left_anti")
            .selectExpr("member", "1L AS partners")
            .unionByName(
                member_counts.select("member", "partners").where("partners > 0")
            )
            .groupBy("member")
            .agg(F.sum("partners").alias("partner_count"))
        )

    def _best_in_large(self, n: int) -> DataFrame:
        """Return each member's top partners, considering only large groups.

        Each profile keeps `n` + 1 candidates, since one of them may be the member itself.
        """
        comparisons = _compare_blocks(
            self._large, self._profiles, self._block_size, n + 1
        )
        top_profiles = comparisons.select(
            "profile", inline(arrays_zip("leaders", "shared"))
        )
        profile_members = self._profiles.selectExpr(
            "member AS partner", "profile AS leaders"
        )
        first_members = top_n_per_key(
            profile_members, ["leaders"], ["partner"], n + 1, "place"
        )
        candidates = join_lookup(
            top_profiles.where("shared > 0"), first_members, ["leaders"]
        )
        top_partners = top_n_per_key(
            candidates, ["profile"], [desc("shared"), "partner"], n + 1, "place"
        )
        pairs = join_lookup(self._profiles, top_partners, ["profile"]).where(
            "member != partner"
        )
        return pairs.select(*_PAIR_COLUMNS, "shared")

    def top(self, n: int) -> DataFrame:
        """Return each member's top `n` partners, ranked by most ``shared`` groups, then by name."""
        pairs = self._met
        if self._profiles is not None:
            pairs = (
                pairs.join(self._met_in_large(), _PAIR_COLUMNS, "left")
                .selectExpr(
                    *_PAIR_COLUMNS, "shared + coalesce(shared_large, 0) AS shared"
                )
                .unionByName(self._best_in_large(n))
                .groupBy(*_PAIR_COLUMNS)
                .agg(F.max("shared").alias("shared"))
            )
        return top_n_per_key(
            pairs, ["member"], [desc("shared"), "partner"], n, "partner_no"
        )
