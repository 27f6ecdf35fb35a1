"""Tests for MaxScore top-k search against brute-force scoring."""

import random

import duckdb
import pyarrow as pa
import pytest

from houselights.llm import maxscore
from houselights.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.llm.corpus import sort_rows, land, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector map<bigint, bigint>"


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scores = [
            (
                -sum(
                    weight * (vector.get(term) or 0) for term, weight in query.items()
                ),
                vec_id,
            )
            for vec_id, vector in corpus
            if vec_id not in (query_id, None) and vector is not None
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("n_terms", "least", "most"), [(6, -3, 3), (60, 0, 1000), (6, -900, -1)], ids=str
)
def test_top_k_is_exact_across_shards_with_ties_and_negative_scores(
    spark, n_terms, least, most
):
    rng = random.Random(n_terms)

    def generate_vector(low, high):
        return {term: rng.randint(low, high) for term in rng.sample(range(n_terms), 6)}

    corpus = [(vec_id, generate_vector(least, most)) for vec_id in range(5000)]
    corpus += [
        (None, {0: 9}),
        (5001, None),
        (5002, {0: None}),
        (5003, {}),
        *[corpus[7]] * 30,
    ]
    queries = [*corpus[:20], (-1, generate_vector(1, 50)), (-2, {}), (-3, corpus[7][1])]
    result_df = maxscore.top_k(
        spark.createDataFrame([*queries, queries[0], (-4, None)], VECTOR_SCHEMA),
        add_conflicting_columns(spark.createDataFrame(corpus, VECTOR_SCHEMA)),
        k=7,
        postings_per_task=15_000,
    )
    assert sort_rows(result_df) == sort_rows(brute_force_top_k(queries, corpus, 7))


def test_non_essential_terms_are_probed_only_for_rows_that_can_reach_threshold(
    monkeypatch,
):
    probe_calls = []
    original_probe = maxscore._Postings.probe

    def probe_spy(postings, rows):
        probe_calls.append(rows.tolist())
        return original_probe(postings, rows)

    monkeypatch.setattr(maxscore._Postings, "probe", probe_spy)
    rows = [
        {"id": 0, "terms": [1, 2], "weights": [50, 1]},
        {"id": 1, "terms": [1], "weights": [5]},
    ]
    rows += [{"id": vec_id, "terms": [2], "weights": [3]} for vec_id in range(2, 100)]
    ids, scores = maxscore.Segment(pa.Table.from_pylist(rows)).reaching(
        {1: 1, 2: 1}, 40
    )
    assert (ids.tolist(), scores.tolist(), probe_calls) == ([0], [51], [[0]])


def test_raises_on_int64_score_overflow():
    segment = maxscore.Segment(
        pa.table({"id": [1], "terms": [[0]], "weights": [[2**40]]})
    )
    with pytest.raises(OverflowError):
        segment.reaching({0: 2**40}, 0)


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    invalid_embeddings = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 2.0]),
        (2, [-1.0]),
        (3, []),
        *enumerate(invalid_embeddings, 100),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    result_df = nearest_embeddings(spark, land(tmp_path, embeddings=embeddings))
    assert sort_rows(result_df) == [
        (0, 1, 1, 512 * 1024 - 2048),
        (0, 2, 3, 0),
        (0, 3, 2, -512 * 1024),
    ]


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected and sort_rows(nearest_embeddings(spark, sample_dir)) == sort_rows(
        expected
    )
