from __future__ import annotations

from collections import defaultdict
from math import inf, nan, sqrt

import numpy as np
import pytest

from crossdock.llm import queries
from crossdock.llm.neighbours import CollisionIndex, SearchOptions, nearest_neighbours
from crossdock.sources.literals import create_local_df


@pytest.fixture
def vectors(spark):
    schema = "vec_id bigint, embedding array<double>, shard string, score string"
    return lambda rows: create_local_df(
        spark, [(*row, "other", "other") for row in rows], schema
    )


def validate_and_compute_recall(result, matrix: np.ndarray, query_ids) -> float:
    """Validate ranks and scores, then return recall@10 against a brute-force search."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = inf
        ids = [row.vec_id for row in rows]
        scores = [row.score for row in rows]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert scores == sorted(scores) == pytest.approx(distances[ids], rel=1e-14)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10].tolist()))
    return hits / (10 * len(rows_by_query))


def test_recall_on_sample(spark, data_root):
    source = str(data_root / "sf0.1")
    rows = sorted(queries.table(spark, source, "embeddings").collect())
    matrix = np.array([row.embedding for row in rows])
    result = queries.embedding_neighbours(spark, source).collect()
    assert validate_and_compute_recall(result, matrix, range(0, len(rows), 100)) >= 0.95


def test_recall_across_shards_and_blocks_with_mixed_magnitudes(vectors, configure):
    configure("spark.sql.shuffle.partitions", "2")
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 12)) * rng.choice([1e-6, 1, 1e6], (900, 1))
    vectors_df = vectors(list(enumerate(matrix.tolist())))
    options = SearchOptions(shard_rows=50, block_bytes=5000)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, options
    )
    assert (
        validate_and_compute_recall(result_df.collect(), matrix, range(0, 900, 20))
        >= 0.95
    )


def test_search_prunes_most_vectors():
    matrix = np.random.default_rng(2).normal(size=(5000, 16))
    self_mask = np.arange(5000)[None] == 0
    [(candidates, _)] = CollisionIndex(matrix, SearchOptions()).search(
        matrix[:1], 10, self_mask
    )
    assert 10 <= len(candidates) < 500


def test_radius_from_earlier_shards_prunes_candidates():
    rng = np.random.default_rng(3)
    index = CollisionIndex(rng.normal(size=(2000, 16)), SearchOptions())
    query = rng.normal(size=(1, 16))
    empty_mask = np.zeros((1, 2000), bool)
    distances = np.linalg.norm(index.vectors - query, axis=1)
    [(unbounded_candidates, _)] = index.search(query, 10, empty_mask)
    [(bounded_candidates, _)] = index.search(
        query, 10, empty_mask, known=1.05 * distances.min()
    )
    assert distances.argmin() in bounded_candidates and 2 * len(
        bounded_candidates
    ) < len(unbounded_candidates)


def test_breaks_ties_between_duplicates_by_smallest_id(vectors):
    vectors_df = vectors([(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), 4, SearchOptions(shard_rows=70)
    )
    assert result_df.collect() == [
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
        (2, 3, 3, 0.0),
        (2, 4, 4, 0.0),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (1, [0.0, 1.0]),
        (1, [0.0, 9.0]),
        (2, [1e30, 0.0]),
    ]
    vectors_df = vectors(
        [
            *valid_rows,
            (0, [1.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert result_df.collect() == [(0, 1, 1, sqrt(2)), (0, 2, 2, 1e30)]


def test_handles_empty_corpus_or_queries(vectors):
    single_row_df = vectors([(1, [1.0])])
    empty_df = vectors([])
    assert (
        nearest_neighbours(single_row_df, empty_df).collect()
        == nearest_neighbours(empty_df, single_row_df).collect()
        == []
    )
