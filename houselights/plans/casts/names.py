"""Entity resolution for artist names: map spelling variants to one canonical name.

Variants that differ only in case, accents or whitespace share a normalised *key*. A key is treated
as a misspelling of another if they are one edit apart, occur at the same venue, and it is much less
frequent. Roles provide further evidence: a typo tends to appear in one of the artist's known roles,
while two names with different roles in the same cast are different people, however similar.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from houselights.functions.arrays import let, prefix_scan
from houselights.functions.text import fold, normalize_whitespace, trim
from houselights.operators.joins import (
    absent_from,
    join_lookup,
    present_in,
    with_presence,
)
from houselights.operators.keyed import first_per_key
from houselights.operators.skew import repartition_for_compute
from houselights.plans.casts.announced import read_announced_casts
from houselights.session import materialise
from houselights.sources.workspace import Workspace

# A variant in n performances is only a typo if the correct spelling appears in at least
# DOMINANCE * n ** RARITY. The required frequency ratio therefore grows with n.
DOMINANCE, RARITY = 2, 1.5

# That threshold is multiplied by this ratio for short names, where a one-letter difference often
# means a different person, and again if the two variants have no role in common.
MIN_FREQUENCY_RATIO = 5
SHORT_NAME_LENGTH = 6

# A variant in more performances than this that shares no role with its match is a separate artist.
MAX_TYPO_PERFORMANCES = 2

_KEY_PAIR_COLUMNS = ["key", "right_key"]


def _normalise_name_key(column_name: str) -> Column:
    return fold(normalize_whitespace(column_name)).alias("key")


def get_name_occurrences(casts: DataFrame) -> DataFrame:
    """Return each non-blank artist or replaced name with its performance, venue, role and key."""
    written_name = explode(array("artist_name", "replaced_name")).alias("written_name")
    return (
        casts.select("performance_id", "venue_id", "role_name", written_name)
        .where(trim("written_name") != "")
        .select("*", _normalise_name_key("written_name"))
    )


def count_name_uses(occurrences: DataFrame) -> DataFrame:
    """Count distinct performances per name variant and venue."""
    return (
        occurrences.groupBy("written_name", "key", "venue_id")
        .agg(count_distinct("performance_id").alias("times"))
        .withColumn("tidy_name", normalize_whitespace("written_name"))
    )


def _prefix_hashes(text: Column) -> Column:
    """Return a hash of each prefix of the text, starting with the empty prefix."""
    char_hashes = transform(split(text, ""), lambda char, i: xxhash64(char, i))
    return prefix_scan(array_prepend(char_hashes, 0), lambda acc, x: acc.bitwiseXOR(x))


def _typo_blocking_hashes(key: Column) -> Column:
    """Return hashes shared by keys one substitution, deletion, insertion or transposition apart.

    Each hash represents the key with a gap: between two characters, in place of one, or over two
    adjacent characters whose order is ignored. They are built from prefix and suffix hashes, which
    keeps them cheap to compute even for very long keys.
    """

    def build_hashes(precomputed: Column) -> Column:
        def hash_position(prefix_hash: Column, i: Column) -> Column:
            suffix_hashes = [
                get(precomputed["suffixes"], i + width) for width in range(3)
            ]
            char_pair = sort_array(
                array([get(precomputed["letters"], i + offset) for offset in (0, 1)])
            )
            return array(
                xxhash64(prefix_hash, suffix_hashes[0]),
                xxhash64(prefix_hash, coalesce(suffix_hashes[1], suffix_hashes[0])),
                when(
                    suffix_hashes[2].isNotNull(),
                    xxhash64(prefix_hash, char_pair, suffix_hashes[2]),
                ),
            )

        return array_compact(flatten(transform(_prefix_hashes(key), hash_position)))

    suffixes = reverse(_prefix_hashes(reverse(key))).alias("suffixes")
    return let(struct(suffixes, split(key, "").alias("letters")), build_hashes)


def _find_typo_candidates(name_counts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Pair each ``key`` with its candidate corrections (``right_key``) and both keys' counts.

    Blocking avoids an all-pairs comparison. Within each block, a key is only compared with the
    most frequent key overall and the most frequent key in each of its roles.
    """
    key_counts = name_counts.groupBy("key").agg(F.sum("times").alias("times"))
    key_counts = key_counts.withColumn("id", xxhash64("key"))
    key_blocks = materialise(
        repartition_for_compute(
            join_lookup(
                name_counts.select("venue_id", "key").distinct(), key_counts, ["key"]
            )
        )
        .select(
            "venue_id", "id", "times", explode_outer(_typo_blocking_hashes(col("key")))
        )
        .select(xxhash64("venue_id", "col").alias("block"), "id", "times")
    )
    # Nearly all blocks contain a single key, so prune them with a cheap aggregation before sorting.
    has_dominant_key = F.max("times") >= F.min("times") * DOMINANCE
    candidate_blocks = (
        key_blocks.groupBy("block")
        .agg(has_dominant_key.alias("is_uneven"))
        .where("is_uneven")
    )
    candidates = materialise(
        join_lookup(key_blocks, materialise(candidate_blocks), ["block"], "left_semi")
    )
    roles = occurrences.select(xxhash64("key").alias("id"), "role_name")
    candidate_roles = candidates.join(
        present_in(roles, candidates, ["id"]).distinct(), "id"
    )
    role_block = xxhash64("block", "role_name")
    candidates = materialise(
        candidates.union(candidate_roles.select(role_block, "id", "times"))
    )
    top_keys = first_per_key(candidates, ["block"], [desc("times"), "id"])
    return (
        join_lookup(
            candidates, top_keys.selectExpr("block", "id AS right_id"), ["block"]
        )
        .select("id", "right_id")
        .distinct()
        .transform(join_lookup, key_counts, ["id"])
        .transform(
            join_lookup,
            key_counts.toDF("right_key", "right_times", "right_id"),
            ["right_id"],
        )
        # The edit distance check filters out hash collisions; a transposition counts as two edits.
        .where(
            f"right_times >= times * {DOMINANCE} AND levenshtein(key, right_key, 2) > 0"
        )
    )


def find_misspellings(name_counts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Map each misspelt ``key`` to a ``right_key`` that is not itself a misspelling."""
    candidate_pairs = materialise(_find_typo_candidates(name_counts, occurrences))
    typo_occurrences = join_lookup(
        occurrences, candidate_pairs.select(*_KEY_PAIR_COLUMNS), ["key"]
    )
    target_occurrences = occurrences.selectExpr(
        "key AS right_key", "performance_id", "role_name AS right_role"
    )
    role_matches = present_in(
        typo_occurrences.withColumnRenamed("role_name", "right_role"),
        target_occurrences,
        ["right_key", "right_role"],
    )
    target_roles = target_occurrences.groupBy("right_key", "performance_id").agg(
        F.min("right_role").alias("first_role"), F.max("right_role").alias("last_role")
    )
    role_conflicts = join_lookup(
        typo_occurrences, target_roles, ["right_key", "performance_id"]
    ).where("role_name != first_role OR role_name != last_role")
    penalty_factor = f"IF(shares_role, 1, {MIN_FREQUENCY_RATIO}) * IF(length(right_key) > {SHORT_NAME_LENGTH}, 1, {MIN_FREQUENCY_RATIO})"
    likely_matches = (
        absent_from(candidate_pairs, role_conflicts, _KEY_PAIR_COLUMNS)
        .transform(with_presence, role_matches, _KEY_PAIR_COLUMNS, "shares_role")
        .where(f"shares_role OR times <= {MAX_TYPO_PERFORMANCES}")
        .where(f"right_times >= {DOMINANCE} * pow(times, {RARITY}) * {penalty_factor}")
    )
    match_order = [desc("shares_role"), desc("right_times"), "right_key"]
    typos = materialise(
        first_per_key(likely_matches, ["key"], match_order).select(*_KEY_PAIR_COLUMNS)
    )
    return absent_from(typos, typos.selectExpr("key AS right_key"), ["right_key"])


def resolve_names(casts: DataFrame) -> DataFrame:
    """Map each ``written_name`` to its canonical ``artist_name`` and record the ``match_kind``.

    The canonical name is the most frequent whitespace-normalised variant of the corrected key,
    preferring mixed case when available.
    """
    occurrences = materialise(get_name_occurrences(casts))
    name_counts = materialise(count_name_uses(occurrences))
    performance_count = F.sum("times").alias("performance_count")
    is_single_case = expr("tidy_name IN (upper(tidy_name), lower(tidy_name))")
    canonical_names = first_per_key(
        name_counts.groupBy("key", "tidy_name").agg(performance_count),
        ["key"],
        [is_single_case, desc("performance_count"), "tidy_name"],
    ).selectExpr("key AS right_key", "tidy_name AS artist_name")
    match_kind = """CASE WHEN written_name = artist_name THEN 'same'
        WHEN key = right_key THEN 'reformatted' ELSE 'misspelt' END AS match_kind"""
    return (
        name_counts.groupBy("written_name", "key")
        .agg(performance_count)
        .transform(
            join_lookup, find_misspellings(name_counts, occurrences), ["key"], "left"
        )
        .withColumn("right_key", coalesce("right_key", "key"))
        .transform(join_lookup, canonical_names, ["right_key"])
        .selectExpr("written_name", "artist_name", match_kind, "performance_count")
    )


def with_resolved_names(casts: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Replace each ``artist_name`` with its canonical name from :func:`resolve_names`.

    The join uses the normalised key, so new case or spacing variants of a known name also resolve.
    """
    lookup = name_mapping.select(
        _normalise_name_key("written_name"), col("artist_name").alias("resolved_name")
    )
    return (
        join_lookup(
            casts.select("*", _normalise_name_key("artist_name")),
            lookup.distinct(),
            ["key"],
            "left",
        )
        .withColumn("artist_name", coalesce("resolved_name", "artist_name"))
        .select(*casts.columns)
    )


def publish_names(work: Workspace) -> DataFrame:
    """Rebuild the artist name mapping table from the stored and announced casts."""
    return work.publish(
        "artist_names",
        resolve_names(work.casts.read().unionByName(read_announced_casts(work))),
    )


def artist_name_resolution(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Map whitespace, case and spelling variants to one name per artist, and store the mapping."""
    return publish_names(Workspace(spark, data_dir, **settings))
