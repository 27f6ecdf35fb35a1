"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance 2h if and only if some variant is within h bits of
both. Each distinct fingerprint therefore emits all its variants within half the radius. Variants
are grouped by value, and colliding fingerprints are verified and linked.

At radius 4 a fingerprint has 2,081 variants, several times the size of its document. To reduce
shuffle volume, they are partitioned by a *linear* hash, which maps them to about 80 buckets. Only
one row per fingerprint and bucket is shuffled, and it is expanded into variants afterwards. The
hash uses every bit, so a large group of near duplicates is spread over many buckets.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from houselights.functions.text import ColumnOrName
from houselights.llm.texts import apply_text_udf
from houselights.operators.graphs import connected_components_from_edges
from houselights.operators.joins import join_lookup, join_nulls_equal
from houselights.operators.keyed import first_per_key
from houselights.operators.skew import repartition_for_compute
from houselights.session import materialise

SEED = 42

# The bucket count is chosen so that a typical bucket has fewer variants than this.
_BUCKET_VARIANTS = 1 << 18
_MIN_BUCKET_BITS = 12

# Approximate limit on variants in memory per task. Larger buckets are processed in several passes.
_HELD_VARIANTS = 1 << 21
_ROWS_PER_SLICE = 1 << 14


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _ROWS_PER_SLICE):
        bits = np.unpackbits(hashes[start : start + _ROWS_PER_SLICE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null and blank texts return zero.
    """
    return apply_text_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint", text
    )


class _HammingBall:
    """All masks that flip up to `radius` bits, grouped by how they change a variant's bucket."""

    def __init__(self, radius: int, n_fingerprints: int):
        bits = [1 << bit for bit in range(64)]
        flips = [
            sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)
        ]
        n_buckets = n_fingerprints * len(flips) // _BUCKET_VARIANTS
        bucket_bits = max(_MIN_BUCKET_BITS, n_buckets.bit_length())
        self._shifts = range(0, 64, bucket_bits)
        self._mask = (1 << bucket_bits) - 1

        flips = np.array(flips, np.uint64)
        self._flips = flips[np.argsort(self._buckets(flips))]
        self.moves, self._firsts, self._counts = np.unique(
            self._buckets(self._flips), return_index=True, return_counts=True
        )

    def bucket(self, variant: ColumnOrName) -> Column:
        """Compute a variant's bucket by XOR-folding its bits."""
        shifted = [shiftrightunsigned(variant, shift) for shift in self._shifts]
        return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted).bitwiseAND(self._mask)

    def _buckets(self, variants: np.ndarray) -> np.ndarray:
        shifted = [variants >> np.uint64(shift) for shift in self._shifts]
        return reduce(np.bitwise_xor, shifted) & np.uint64(self._mask)

    def variants(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each fingerprint's variants in its given bucket, as ``[variants, fingerprints]``.

        Equal variants are always yielded in the same array.
        """
        move_indices = np.searchsorted(
            self.moves, self._buckets(fingerprints) ^ buckets
        )
        n_passes = -(-int(self._counts[move_indices].sum()) // _HELD_VARIANTS)
        splits = range(_ROWS_PER_SLICE, len(fingerprints), _ROWS_PER_SLICE)
        for pass_index in range(n_passes):
            chunks = map(
                self._spell_out,
                np.split(move_indices, splits),
                np.split(fingerprints, splits),
            )
            if n_passes > 1:
                chunks = (
                    chunk[:, _multiplicative_hash(chunk[0]) % n_passes == pass_index]
                    for chunk in chunks
                )
            yield np.hstack(list(chunks))

    def _spell_out(
        self, move_indices: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        counts = self._counts[move_indices]
        offsets = np.repeat(
            self._firsts[move_indices] - (np.cumsum(counts) - counts), counts
        )
        fingerprints = np.repeat(fingerprints, counts)
        return np.stack(
            [
                fingerprints ^ self._flips[offsets + np.arange(len(fingerprints))],
                fingerprints,
            ]
        )


def _multiplicative_hash(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch bucket-sorted rows as ``[buckets, fingerprints]`` arrays, never splitting a bucket."""
    buffered = []
    for batch in filter(len, batches):
        rows = np.stack([column.to_numpy().view(np.uint64) for column in batch.columns])
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        if last_bucket_start:
            yield np.hstack([*buffered, rows[:, :last_bucket_start]])
            buffered = []
        buffered.append(rows[:, last_bucket_start:])
    if buffered:
        yield np.hstack(buffered)


def _colliding_pairs(variants: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Pair the fingerprints that share a variant with the one closest to that variant.

    This preserves connectivity with one pair per fingerprint. It also holds for an odd radius,
    since two linked fingerprints then share a variant less than half the radius from one of them.
    """
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    colliding = order[np.r_[is_duplicate, False] | np.r_[False, is_duplicate]]
    variants = variants[colliding]
    fingerprints = fingerprints[colliding]
    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    variants = variants[order]
    fingerprints = fingerprints[order].view(np.int64)
    nearest = fingerprints[np.searchsorted(variants, variants)]
    pairs = np.column_stack(
        [np.minimum(nearest, fingerprints), np.maximum(nearest, fingerprints)]
    )
    return np.unique(pairs[nearest != fingerprints], axis=0)


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough verified (``low``, ``high``) pairs to connect all near-duplicate fingerprints.

    `fingerprints` must have distinct values in ``fingerprint``, and is read twice.
    """
    ball = _HammingBall((max_distance + 1) // 2, fingerprints.count())

    def generate_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_bucket(batches):
            for variants, source_fingerprints in ball.variants(*rows):
                if len(variants):
                    pairs = _colliding_pairs(variants, source_fingerprints)
                    yield pa.record_batch({"low": pairs[:, 0], "high": pairs[:, 1]})

    bucket_deltas = explode(
        expr(f"array({', '.join(f'{delta}L' for delta in ball.moves)})")
    )
    return (
        repartition_for_compute(fingerprints, "fingerprint")
        .select("fingerprint", bucket_deltas.alias("move"))
        .select(
            ball.bucket("fingerprint").bitwiseXOR(col("move")).alias("bucket"),
            "fingerprint",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(generate_candidate_pairs, "low bigint, high bigint")
        .where(expr("bit_count(low ^ high)") <= max_distance)
        .distinct()
    )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a connected ``component`` label to each row. Equal ``fingerprint`` values share a node."""
    nodes = materialise(fingerprints.select("fingerprint").distinct())
    components = connected_components_from_edges(
        nodes, find_near_duplicate_pairs(nodes, max_distance)
    )
    labelled = join_lookup(
        fingerprints, components.toDF("fingerprint", "component"), ["fingerprint"]
    )
    return materialise(labelled)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and each
    connected component is a group. Null and blank texts have fingerprint zero and are linked like
    any other. Duplicate rows and rows with a null id are preserved; ``component_id`` is null only
    if every id in the group is null. Other columns are ignored, and empty input produces empty
    output.
    """
    fingerprints = documents.select(id_col, fingerprint(text_col, shingle_words))
    labelled = _with_components(
        materialise(fingerprints.toDF("doc_id", "fingerprint")), max_distance
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(labelled, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` group.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken deterministically
    by row content. The texts are shuffled at most once.
    """
    keys = ["doc_id", "text_hash"]
    rows = documents.select(id_col, xxhash64(text_col), text_col, struct("*"))
    rows = rows.toDF(*keys, "text", "row")
    fingerprints = rows.select(
        *keys, fingerprint("text", shingle_words).alias("fingerprint")
    )
    labelled = _with_components(materialise(fingerprints), max_distance)
    retained_keys = first_per_key(
        labelled.groupBy("component", *keys).count(), ["component"], keys
    )
    retained_keys = materialise(retained_keys)

    def filter_by_keys(selected_keys: DataFrame) -> DataFrame:
        return join_nulls_equal(
            rows.drop("text"), selected_keys.select(*keys), keys, "left_semi"
        )

    deduplicated = filter_by_keys(retained_keys.where("count = 1"))
    tied_keys = retained_keys.where("count > 1")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            first_per_key(filter_by_keys(tied_keys), keys, [col("row").cast("string")])
        )
    return deduplicated.select("row.*")
