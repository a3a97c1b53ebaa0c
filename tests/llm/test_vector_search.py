"""Test the pivot index against brute-force vector search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import add_dirty_data, table
from txnrisk.llm import vector_search
from txnrisk.llm.vector_search import PivotIndex

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0, 0.0],
    [math.nan] * 4,
    [-math.inf, 0.0, 0.0, 0.0],
]


def make_vectors_df(spark, vectors):
    return table(
        spark,
        vec_id=pa.array(range(len(vectors)), pa.int64()),
        vector=pa.array(vectors, pa.list_(pa.float64())),
    )


def brute_force_top_k(vectors, query_ids, k, skip_own_id):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in enumerate(vectors)
        if not any(vector is invalid for invalid in INVALID_VECTORS)
    }
    rows = []
    for query_id in sorted(set(query_ids) & set(valid_vectors)):
        candidate_ids = [
            vec_id for vec_id in valid_vectors if vec_id != query_id or not skip_own_id
        ]
        scores = sorted(
            (
                -sum(
                    a * b
                    for a, b in zip(valid_vectors[query_id], valid_vectors[vec_id])
                ),
                vec_id,
            )
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return (
        rng.integers(-50, 50, (12, 4))[rng.integers(12, size=count)]
        + rng.integers(-3, 4, (count, 4))
    ).astype(float)


@pytest.mark.parametrize(
    ("k", "shard_size", "skip_own_id"),
    [(5, 4096, True), (1, 40, False), (70, 40, True)],
)
def test_top_k_is_exact_with_ties_duplicates_and_invalid_vectors(
    spark, k, shard_size, skip_own_id
):
    vectors = [
        [0.0] * 4,
        [],
        [7.0],
        *INVALID_VECTORS,
        *make_clustered_vectors(900).tolist(),
        *[[60.0, 60.0, -9.0, 1.0]] * 450,
    ]
    vectors_df = add_dirty_data(
        make_vectors_df(spark, vectors), "pivot", "score", "rank", key="vec_id"
    )
    queries_df = vectors_df.filter("vec_id < 8 or vec_id % 20 = 0")
    result_df = PivotIndex.build(
        vectors_df, sample_size=200, shard_size=shard_size
    ).search(queries_df, k, skip_own_id)
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, [*range(8), *range(0, len(vectors), 20)], k, skip_own_id
    )


def test_score_bounds_prune_most_pivots(spark):
    points = make_clustered_vectors(3000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = PivotIndex.build(make_vectors_df(spark, points.tolist()))
    fifth_best_scores = np.sort(points[:100] @ points.T)[:, -5]
    query_batch = pa.table(
        {
            "query_id": range(100),
            "floor": fifth_best_scores,
            "vector": points[:100].tolist(),
        }
    )
    probes = vector_search._plan_probes(index.sphere, index.shells, False, query_batch)
    assert sum(
        len(ids) // 8 for ids in probes["query_ids"].to_pylist()
    ) < 0.25 * 100 * len(index.shells)


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    small_df = make_vectors_df(spark, [[1.0], [-2.0], [1.0]])
    empty_df = make_vectors_df(spark, [])
    index = PivotIndex.build(small_df)
    assert sorted(
        index.search(small_df.filter("vec_id = 0"), 5, skip_own_id=True).collect()
    ) == [(0, 1, 2, 1), (0, 2, 1, -2)]
    assert (
        index.search(empty_df, 5).collect()
        == PivotIndex.build(empty_df).search(small_df, 5).collect()
        == []
    )
