"""Exact top-k inner product search using the MaxScore algorithm of Turtle and Flood.

Vectors are maps from term to weight, both integers, so they may be sparse or dense. The corpus is
partitioned into shards and the queries into blocks, both of bounded size. Each task indexes one
shard and runs one query block against it. The top hits from each shard are then merged per query.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from houselights.functions.text import ColumnOrName
from houselights.operators.keyed import top_n_per_key
from houselights.session import materialise

_MAX_SCORE = 2**63 - 1

# A small first segment is scored exhaustively to set the pruning threshold for later, larger ones.
_FIRST_SEGMENT_ROWS = 1024
_SEGMENT_GROWTH = 16

_HIT_COLUMNS = ("query_id", "query_hash", "vec_id", "score")


def quantise(embedding: ColumnOrName, scale: int = 1024) -> Column:
    """Convert a dense vector to a map from index to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component.
    """
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    entries = transform(
        embedding, lambda x, i: struct(i, floor(x.cast("double") * scale))
    )
    return when(is_finite, map_from_entries(entries))


class _Postings:
    """Posting list for one term: the rows that contain it and its weight in each.

    A term that occurs in at least half of the rows is stored densely, as one weight per row. This
    takes no extra memory and avoids row lookups when traversing and probing.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        self.least = int(weights.min())
        self.most = int(weights.max())
        self._is_dense = 2 * len(rows) >= n_rows
        if self._is_dense:
            self._rows = slice(None)
            self._weights = np.zeros(n_rows, np.int64)
            self._weights[rows] = weights
        else:
            self._rows, self._weights = rows, weights

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add the term's contribution to every row's score in place."""
        scores[self._rows] += query_weight * self._weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of the given rows, or 0 where it is absent."""
        if self._is_dense:
            return self._weights.take(rows)
        idx = self._rows.searchsorted(rows)
        return self._weights.take(idx, mode="clip") * (
            self._rows.take(idx, mode="clip") == rows
        )


class Segment:
    """An inverted index over rows with ``id``, ``terms`` and ``weights`` columns."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        rows = np.repeat(
            np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
        )
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        weights = pc.list_flatten(vectors["weights"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        unique_terms, offsets = np.unique(terms[order], return_index=True)
        self._postings = {
            term: _Postings(rows[idx], weights[idx], len(vectors))
            for term, idx in zip(unique_terms.tolist(), np.split(order, offsets[1:]))
        }

    def _bounded_terms(self, query: dict[int, int]) -> list[tuple[int, int, _Postings]]:
        """Return (score upper bound, weight, postings) per query term, by ascending bound."""
        terms, max_abs_score = [], 0
        for term, weight in query.items():
            if postings := self._postings.get(term):
                score_at_min = weight * postings.least
                score_at_max = weight * postings.most
                terms.append((max(score_at_min, score_at_max, 0), weight, postings))
                max_abs_score += max(abs(score_at_min), abs(score_at_max))
        if max_abs_score > _MAX_SCORE:
            raise OverflowError(
                "Scores may not fit in 64 bits; scale the weights down."
            )
        return sorted(terms, key=itemgetter(0))

    def reaching(
        self, query: dict[int, int], threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all rows that score at least `threshold`."""
        terms = self._bounded_terms(query)
        cumulative_bounds = [0, *accumulate(bound for bound, _, _ in terms)]
        # The lowest-bound terms are non-essential while their summed bounds are below threshold.
        n_nonessential = max(bisect_left(cumulative_bounds, threshold) - 1, 0)

        scores = np.zeros(len(self.ids), np.int64)
        for _, weight, postings in terms[n_nonessential:]:
            postings.traverse(scores, weight)
        rows = np.flatnonzero(scores >= threshold - cumulative_bounds[n_nonessential])
        scores = scores[rows]

        while n_nonessential and len(rows):
            n_nonessential -= 1
            _, weight, postings = terms[n_nonessential]
            scores += weight * postings.probe(rows)
            is_competitive = scores >= threshold - cumulative_bounds[n_nonessential]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return self.ids[rows], scores


def _build_segments(shard: pa.Table) -> Iterator[Segment]:
    offset, size = 0, _FIRST_SEGMENT_ROWS
    while offset < len(shard):
        yield Segment(shard.slice(offset, size))
        offset = offset + size
        size = size * _SEGMENT_GROWTH


def _search_shard(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    segments = list(_build_segments(shard))
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    for query_idx in range(len(block)):
        (query,) = block.slice(query_idx, 1).to_pylist()
        weights = dict(zip(query["terms"], query["weights"]))
        ids = scores = np.empty(0, np.int64)
        for segment in segments:
            threshold = int(scores[-1]) if len(scores) == k else -_MAX_SCORE
            new_ids, new_scores = segment.reaching(weights, threshold)
            ids = np.append(ids, new_ids)
            scores = np.append(scores, new_scores)
            order = np.lexsort((ids, -scores))
            top_idx = (order[ids[order] != query["id"]] if skip_own else order)[:k]
            ids, scores = ids[top_idx], scores[top_idx]
        hits.append(
            np.stack(np.broadcast_arrays(query["id"], query["hash"], ids, scores))
        )
    return pa.table(dict(zip(_HIT_COLUMNS, np.hstack(hits))))


def _prepare_vectors(vectors: DataFrame, max_copies: int) -> tuple[DataFrame, int]:
    """Return the valid rows and their total posting count.

    Duplicates are capped at `max_copies`, since additional copies cannot affect the result.
    """
    vector = map_filter("vector", lambda _, weight: weight != 0).cast(
        "map<bigint, bigint>"
    )
    copies = array_repeat(lit(0), least("count", lit(max_copies)).cast("int"))
    prepared = materialise(
        vectors.dropna()
        .select("id", vector.alias("vector"))
        .groupBy(
            "id",
            map_keys("vector").alias("terms"),
            map_values("vector").alias("weights"),
        )
        .count()
        .withColumn("copy", explode(copies))
        .select(
            "id", "terms", "weights", xxhash64("id", "terms", "weights").alias("hash")
        )
    )
    return prepared, prepared.agg(F.sum(F.size("terms") + 1)).first()[0] or 0


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    postings_per_task: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Every corpus row is a candidate, even with a zero or negative score, and ties go to the smaller
    id. With `skip_own`, rows that have the query's id are excluded. `postings_per_task` controls
    shard and block size and does not affect the result.

    Rows with a null id or vector are dropped. Missing terms and null weights count as zero.
    Duplicate corpus rows are ranked separately, while duplicate query rows are deduplicated;
    queries with the same id but different vectors are searched separately. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, query_size = _prepare_vectors(
        queries.select(id_col, vector_col).toDF("id", "vector"), 1
    )
    corpus, corpus_size = _prepare_vectors(
        corpus.select(id_col, vector_col).toDF("id", "vector"), k
    )
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    counts = {"shard": corpus_size // postings_per_task + 1}
    counts["block"] = max(
        query_size // postings_per_task + 1, n_cores // counts["shard"]
    )

    def partition_and_replicate(df: DataFrame, bucket_col: str, replica_col: str):
        return (
            df.withColumn(bucket_col, pmod("hash", lit(counts[bucket_col])).cast("int"))
            .withColumn(
                replica_col, explode(sequence(lit(0), lit(counts[replica_col] - 1)))
            )
            .repartition(
                min(counts["shard"] * counts["block"], 16 * n_cores), "shard", "block"
            )
            .groupBy("shard", "block")
        )

    search = partial(_search_shard, k=k, skip_own=skip_own)
    pairs = partition_and_replicate(queries, "block", "shard").cogroup(
        partition_and_replicate(corpus, "shard", "block")
    )
    hits = pairs.applyInArrow(
        search, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    )
    ranked = top_n_per_key(
        hits, ["query_id", "query_hash"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
