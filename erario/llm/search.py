"""Exact top-k search over integer vectors, with one KD-tree per shard.

Rows are partitioned into shards and queries into blocks, so a task holds one shard and one block
at a time. Each query first searches a single shard. Its k-th best score there becomes the score
threshold for all other shards, which prunes bounding boxes from the start and keeps hits that
cannot reach the top k out of the final shuffle.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_groups
from erario.operators.ranking import top_k_per_group
from erario.session import checkpoint_to_shared_dir, get_shuffle_partitions

METRICS = ("inner_product", "euclidean")
NO_SCORE = -(2**63)
# Smaller shards do not justify the task overhead, even if cores would otherwise be idle.
MIN_SHARD_ROWS = 1024


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or non-finite."""
    is_invalid = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    return F.when(
        ~is_invalid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class KdTree:
    """A complete binary KD-tree with median splits; node n has children 2n + 1 and 2n + 2."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int, metric: str
    ):
        self.metric = metric
        self.first_leaf = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        self.low, self.high = np.empty(
            (2, 2 * self.first_leaf + 1, points.shape[1]), np.int64
        )
        self.leaves = {}
        self.scanned = 0
        rows_by_node = {0: np.arange(len(ids))}
        for node in range(len(self.low)):
            rows = rows_by_node.pop(node)
            node_points = points[rows]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node >= self.first_leaf:
                self.leaves[node] = ids[rows], node_points
                continue
            split_dim = np.argmax(self.high[node] - self.low[node])
            mid = len(rows) // 2
            rows = rows[np.argpartition(node_points[:, split_dim], mid)]
            rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = (
                rows[:mid],
                rows[mid:],
            )

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that represents every score for these queries exactly."""
        point_max = np.abs([self.low[0], self.high[0]], dtype=float).max(axis=0)
        query_max = np.abs(queries, dtype=float).max(axis=0)
        max_abs_score = (
            point_max @ query_max
            if self.metric == "inner_product"
            else ((point_max + query_max) ** 2).sum()
        )
        if max_abs_score >= 2**63:
            raise OverflowError(
                "Scores may not fit in 64 bits; quantise with a smaller scale."
            )
        return np.float64 if max_abs_score < 2**53 else np.int64

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the upper bound on each query's score within its node's bounding box."""
        low, high = self.low[nodes], self.high[nodes]
        if self.metric == "inner_product":
            return (queries * np.where(queries < 0, low, high)).sum(axis=1)
        return -((np.clip(queries, low, high) - queries) ** 2).sum(axis=1)

    def _scores(
        self, queries: np.ndarray, points: np.ndarray, dtype: type
    ) -> np.ndarray:
        self.scanned += len(queries) * len(points)
        products = (queries.astype(dtype) @ points.astype(dtype).T).astype(np.int64)
        if self.metric == "inner_product":
            return products
        return (
            2 * products - (queries**2).sum(axis=1)[:, None] - (points**2).sum(axis=1)
        )

    def search(
        self,
        exclude_ids: np.ndarray | None,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, id and score for each query's top ``k`` hits meeting its minimum score.

        Runs a best-first search for all queries in lockstep. Each query expands the frontier node
        with the highest upper bound, and stops once that bound is below its k-th best score.
        """
        dtype = self._exact_type(queries)
        thresholds = min_scores.copy()
        best_scores, best_ids = np.full((2, len(queries), k), NO_SCORE)
        active = np.arange(len(queries))
        frontier = np.full((len(queries), len(self.low)), NO_SCORE)
        frontier[:, 0] = self._bounds(queries, np.zeros_like(active))

        def scan_leaf(leaf: int, query_idx: np.ndarray) -> None:
            ids, points = self.leaves[leaf]
            scores = self._scores(queries[query_idx], points, dtype)
            if exclude_ids is not None:
                scores[exclude_ids[query_idx, None] == ids] = NO_SCORE
            has_candidates = scores.max(axis=1) >= thresholds[query_idx]
            if has_candidates.any():
                query_idx = query_idx[has_candidates]
                scores = np.hstack([best_scores[query_idx], scores[has_candidates]])
                ids = np.hstack(
                    [best_ids[query_idx], np.tile(ids, (len(query_idx), 1))]
                )
                top_k_idx = np.lexsort((ids, ~scores))[:, :k]
                best_scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
                best_ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx], best_scores[query_idx, -1]
                )

        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            can_improve = (bounds > NO_SCORE) & (bounds >= thresholds[active])
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = NO_SCORE
            is_internal = nodes < self.first_leaf
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[active[is_internal], children] = self._bounds(
                    queries[active[is_internal]], children
                )
            for leaf in np.unique(nodes[~is_internal]):
                scan_leaf(leaf, active[nodes == leaf])

        is_hit = (best_scores > NO_SCORE) & (best_scores >= min_scores[:, None])
        return np.nonzero(is_hit)[0], best_ids[is_hit], best_scores[is_hit]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_cell(
    cell: pa.Table, k: int, metric: str, skip_own: bool, leaf_size: int
) -> Columns:
    is_query = pc.is_valid(cell["floor"]).to_numpy()
    if is_query.all() or not is_query.any():
        return [], [], []
    ids = cell["id"].to_numpy()
    vectors = _to_matrix(cell["vector"])
    query_ids = ids[is_query]
    min_scores = cell["floor"].drop_null().to_numpy()
    tree = KdTree(ids[~is_query], vectors[~is_query], leaf_size, metric)
    exclude_ids = query_ids if skip_own else None
    query_idx, neighbour_ids, scores = tree.search(
        exclude_ids, vectors[is_query], min_scores, k
    )
    return query_ids[query_idx], neighbour_ids, scores


def _select_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    is_valid = ~F.exists("vector", F.isnull) & F.isnotnull(id_column)
    return rows.filter(is_valid).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>"),
    )


def top_k_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own: bool = True,
    shard_rows: int = 32_768,
    block_queries: int = 16_384,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``rows`` has ``vec_id`` and an integer ``vector``; ``queries`` has ``query_id`` and ``vector``.
    The score is the inner product, or the negated squared distance for the ``euclidean`` metric.
    Ties are broken by ascending ``vec_id``. ``skip_own`` excludes rows with the query's own id.

    Rows and queries with a null id, vector or component are dropped. Short or empty vectors are
    zero-padded. Duplicate rows count as separate hits; queries are deduplicated by ``query_id``,
    keeping the smallest vector. Other columns are ignored. If either input is empty, so is the result.
    """
    if metric not in METRICS or k < 1 or leaf_size < 2:
        raise ValueError(
            f"Search needs a metric of {METRICS}, k >= 1 and leaf_size >= 2."
        )
    # Shard by a checkpointed surrogate key to avoid skew, since any number of rows may share an id.
    surrogate_key = F.monotonically_increasing_id()
    rows = checkpoint_to_shared_dir(
        _select_valid_vectors(rows, "vec_id").withColumn("serial", surrogate_key)
    )
    deduplicated_df = (
        _select_valid_vectors(queries, "query_id")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = checkpoint_to_shared_dir(deduplicated_df)
    row_count = rows.count()
    query_count = queries.count()
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(row_count / shard_rows),
        min(num_cores, row_count // MIN_SHARD_ROWS),
        1,
    )
    initial_shard, row_shard = (
        F.pmod(F.xxhash64(key), F.lit(num_shards)) for key in ("id", "serial")
    )
    search_fn = partial(
        _search_cell, k=k, metric=metric, skip_own=skip_own, leaf_size=leaf_size
    )

    def search_shards(probes_df: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = max(math.ceil(queries_per_shard / block_queries), 1)
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        replicated_df = (
            rows.withColumn("shard", row_shard)
            .drop("serial")
            .withColumn("block", all_blocks)
        )
        probes_df = probes_df.withColumn(
            "block", F.pmod(F.hash("id"), F.lit(num_blocks))
        )
        cells_df = replicated_df.unionByName(probes_df, allowMissingColumns=True)
        cells_df = cells_df.withColumn(
            "cell", F.col("shard") * num_blocks + F.col("block")
        )
        # Cells are CPU-heavy for their size, so AQE must not coalesce these partitions.
        cells_df = cells_df.repartition(
            min(num_shards * num_blocks, get_shuffle_partitions(spark)), "cell"
        )
        return map_groups(
            cells_df, "cell", search_fn, "query_id bigint, vec_id bigint, score bigint"
        )

    initial_probes_df = queries.withColumns(
        {"shard": initial_shard, "floor": F.lit(NO_SCORE)}
    )
    hits_df = search_shards(initial_probes_df, query_count / num_shards)
    if num_shards > 1:
        hits_df = checkpoint_to_shared_dir(hits_df)
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        min_scores_df = hits_df.groupBy(F.col("query_id").alias("id")).agg(kth_score)
        remaining_probes_df = (
            queries.join(min_scores_df, "id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
            .filter(F.col("shard") != initial_shard)
        )
        hits_df = hits_df.unionByName(search_shards(remaining_probes_df, query_count))
    ranked_df = top_k_per_group(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked_df.select(
        "query_id", F.col("rank_no").cast("int").alias("rank"), "vec_id", "score"
    )
