"""Tests that KD-tree search returns exactly the same results as brute-force search."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from erario.llm import jobs
from erario.llm.search import (
    METRICS,
    NO_SCORE,
    KdTree,
    quantise_vector,
    top_k_neighbours,
)
from tests.llm.support import create_df, to_sorted_tuples

ROWS = "vec_id bigint, vector array<bigint>"
QUERIES = "query_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k, metric="inner_product"):
    def score(left, right):
        pairs = zip(left, right)
        return sum(
            a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
        )

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return to_sorted_tuples(results)


@pytest.mark.parametrize("metric", METRICS)
def test_matches_brute_force_across_shards_and_blocks_with_ties_and_skew(spark, metric):
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 4))
    vectors[::3] = 3
    rows = list(enumerate(vectors.tolist()))
    size_options = {"shard_rows": 150, "block_queries": 25, "leaf_size": 4}
    input_dfs = create_df(spark, rows, ROWS), create_df(spark, rows[::10], QUERIES)
    neighbours_df = top_k_neighbours(*input_dfs, 5, metric, **size_options)
    assert to_sorted_tuples(neighbours_df) == brute_force_top_k(
        rows, rows[::10], 5, metric
    )


@pytest.mark.parametrize("metric", METRICS)
def test_bounding_boxes_prune_search_and_score_threshold_prunes_further(metric):
    points = np.random.default_rng(2).integers(-1000, 1000, (4096, 3))
    tree = KdTree(np.arange(4096), points, 16, metric)
    queries = points[:50]
    *_, scores = tree.search(None, queries, np.full(50, NO_SCORE), 3)
    baseline_scanned = tree.scanned
    assert baseline_scanned < 0.05 * 50 * 4096

    matched_queries, *_ = tree.search(None, queries, scores[::3] + 1, 3)
    assert not len(matched_queries)
    assert tree.scanned - baseline_scanned < baseline_scanned


def test_scores_beyond_double_precision_stay_exact():
    points = np.array([[2**30, 0], [2**30, 1]])
    tree = KdTree(np.arange(2), points, 2, "inner_product")
    _, ids, scores = tree.search(None, points[1:], np.full(1, NO_SCORE), 1)
    assert (ids.tolist(), scores.tolist()) == ([1], [2**60 + 1])
    with pytest.raises(OverflowError):
        tree.search(None, points[1:] * 16, np.full(1, NO_SCORE), 1)


def test_handles_edge_case_vectors(spark):
    vectors = [
        *[(1, [1.0, -0.001]), (2, [0.5]), (2, [0.5]), (3, []), (None, [1.0, 1.0])],
        *[(4, None), (5, [None, 1.0]), (6, [math.nan, 1.0]), (7, [-math.inf, 1.0])],
    ]
    embeddings_df = create_df(spark, vectors, "vec_id bigint, embedding array<float>")
    vectors_df = embeddings_df.select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    queries_df = vectors_df.filter("vec_id <> 3").selectExpr(
        "vec_id AS query_id", "vector", "0 AS floor"
    )
    assert to_sorted_tuples(
        top_k_neighbours(vectors_df.selectExpr("*", "0 AS id"), queries_df, 5)
    ) == [
        *[(1, 1, 2, 32768), (1, 2, 2, 32768), (1, 3, 3, 0)],
        *[(2, 1, 1, 32768), (2, 2, 3, 0)],
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    for rows, queries in ([[], [(1, [1])]], [[(1, [1])], []]):
        input_dfs = create_df(spark, rows, ROWS), create_df(spark, queries, QUERIES)
        assert top_k_neighbours(*input_dfs, 1).isEmpty()


def test_report_matches_sql_spec(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet"))
        expected = conn.execute(jobs.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert to_sorted_tuples(
        jobs.nearest_embeddings(spark, sample_dir)
    ) == to_sorted_tuples(expected)
