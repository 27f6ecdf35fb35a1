"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from houselights.llm import simhash
from houselights.llm.queries import near_duplicate_report
from tests.llm.corpus import (
    sort_rows,
    land,
    prose,
    table,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)


def compute_reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 4]), seed=42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_similar_pairs(fingerprints, radius):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_pairs_are_within_radius_and_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted({value - (value >> 63 << 64) for value in fingerprints})

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pairs = simhash.find_near_duplicate_pairs(fingerprints_df, radius).collect()
    assert all(hamming_distance(*pair) <= radius for pair in pairs)
    assert groups(fingerprints, pairs) == groups(
        fingerprints, brute_force_similar_pairs(fingerprints, radius)
    )


def test_oversized_bucket_yields_all_variants_across_batches(monkeypatch):
    monkeypatch.setattr(simhash, "_HELD_VARIANTS", 300)
    ball = simhash._HammingBall(2, 1)
    batches = list(ball.variants(ball.moves, np.zeros_like(ball.moves)))
    variants = np.hstack(batches)[0].tolist()
    assert len(batches) == 7 and max(batch.shape[1] for batch in batches) < 450
    assert len(set(variants)) == len(variants) == 1 + 64 + 2016
    assert max(variant.bit_count() for variant in variants) == 2


def test_group_id_is_min_doc_id_in_connected_component(spark, tmp_path):
    rng = random.Random(3)
    texts = [prose(rng, 400) for _ in range(8)]
    for _ in range(60):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = build_rows_with_edge_cases(
        [*texts, texts[5].upper(), "two words", "TWO\twords"]
    )

    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = groups(fingerprints, brute_force_similar_pairs(set(fingerprints), 4))
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)
    ]

    def get_group_id(fingerprint):
        member_ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        }
        return min(member_ids - {None}, default=None)

    data_dir = land(tmp_path, documents=add_conflicting_columns(table(spark, rows)))
    expected = [
        (doc_id, f"{value:016x}", get_group_id(value))
        for doc_id, value in doc_fingerprints
    ]
    assert max(map(len, components.values())) > 3
    assert sort_rows(near_duplicate_report(spark, data_dir)) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c, text_d = (prose(random.Random(seed)) for seed in range(4))
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (3, text_c),
    ]
    documents = add_conflicting_columns(
        table(spark, [*rows, (None, text_d), (None, text_d), (8, None), (9, " ")])
    )
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sort_rows(deduplicated.select("doc_id", "text")) == sort_rows(
        [(2, text_a.upper()), (3, text_b), (3, text_c), (None, text_d), (8, None)]
    )
