"""Euclidean k-nearest-neighbour search using a vantage-point tree per shard of vectors."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dialhouse.operators.ordered import top_n_per_group
from dialhouse.sources.scratch import materialize

# Relative tolerance on distance bounds, so that rounding error never prunes a true neighbour.
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.5,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return query_id, rank (1-based), vec_id and distance for the `k` nearest vectors to each query.

    Both inputs need `vec_id` and `embedding` columns. Vectors are hash-partitioned by id into shards of
    about `shard_rows` and queries into blocks of about `block_rows`, so duplicate vectors do not cause
    skew. Each task searches one shard's tree for one block of queries. It prunes a subtree if its
    triangle-inequality lower bound exceeds the k-th best distance divided by `relaxation`. A value of 1
    gives an exact search; otherwise each distance is at most `relaxation` times the true one at that rank.

    Distances use double precision, and ties are broken by the smaller vec_id. A query never matches its
    own id and only matches vectors of the same dimension; if there are fewer than `k`, all are returned.
    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a non-finite element.
    Duplicate ids are resolved to the lexicographically smallest vector. Empty input produces empty output,
    and other columns are ignored.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")
    vectors = materialize(_clean_vectors(vectors), "vectors")
    queries = materialize(_clean_vectors(queries), "queries")
    bucket_counts = {
        "shard": ceil(vectors.count() / shard_rows),
        "block": ceil(queries.count() / block_rows),
    }

    def group_by_tile(df: DataFrame, hashed_column: str, replicated_column: str):
        return df.selectExpr(
            "vec_id",
            "embedding",
            "size(embedding) AS length",
            f"int(pmod(xxhash64(vec_id), {max(bucket_counts[hashed_column], 1)})) AS {hashed_column}",
            f"explode(sequence(0, {max(bucket_counts[replicated_column], 1) - 1})) AS {replicated_column}",
        ).groupBy("length", "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        top_k = _TopKNeighbours(*_to_matrix(block), k)
        if shard.num_rows and block.num_rows:
            tree = _VantagePointTree(*_to_matrix(shard.sort_by("vec_id")), leaf_rows)
            tree.search(top_k, relaxation)
        return top_k.to_table()

    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, distance double"
    )
    nearest = top_n_per_group(candidates, ["query_id"], ["distance", "vec_id"], k)
    return nearest.selectExpr("query_id", "position AS rank", "vec_id", "distance")


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 10
) -> float:
    """Return the fraction of the true `k` nearest neighbours present in `results`, or 1 if there are none.

    The ground truth is computed by brute force, by building each shard's tree as a single leaf.
    """
    ground_truth = find_nearest_neighbours(
        vectors, queries, k, 1.0, shard_rows=2048, block_rows=2048, leaf_rows=2**31
    )
    joined = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite_sql = "forall(embedding, value -> coalesce(abs(double(value)) < double('inf'), false))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, value -> value <> 0)"
    )
    return valid_df.groupBy(expr("bigint(vec_id) AS vec_id")).agg(
        expr("min(embedding) AS embedding")
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = (
        table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    dimension = len(values) // max(table.num_rows, 1)
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, dimension
    )


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


class _TopKNeighbours:
    """Tracks the k nearest neighbours found so far for each query in a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distances = np.full((len(queries), k), np.inf)

    def offer(self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Update the top k for the queries at `rows`: prefilter with one matrix product, then rerank exactly."""
        queries, k = self.queries[rows], self.ids.shape[1]
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        sq_distances = np.where(
            self.query_ids[rows, None] == ids, np.inf, sq_norms - 2 * queries @ points.T
        )
        upper_bounds = np.hstack(
            [
                np.square(self.distances[rows]),
                sq_distances + _ROUNDING_TOLERANCE * sq_norms,
            ]
        )
        thresholds = np.partition(upper_bounds, k - 1, axis=1)[:, k - 1 : k]
        is_candidate = (
            sq_distances - _ROUNDING_TOLERANCE * sq_norms <= thresholds
        ) & np.isfinite(sq_distances)
        has_candidates = is_candidate.any(axis=1)
        if not has_candidates.any():
            return
        rows, queries, is_candidate = (
            rows[has_candidates],
            queries[has_candidates],
            is_candidate[has_candidates],
        )
        columns = np.argsort(~is_candidate, axis=1, kind="stable")[
            :, : is_candidate.sum(axis=1).max()
        ]
        exact_distances = np.transpose(
            [_euclidean_distances(queries, points[column]) for column in columns.T]
        )
        exact_distances[~np.take_along_axis(is_candidate, columns, 1)] = np.inf
        all_ids = np.hstack([self.ids[rows], ids[columns]])
        all_distances = np.hstack([self.distances[rows], exact_distances])
        order = np.lexsort((all_ids, all_distances))[:, :k]
        self.ids[rows] = np.take_along_axis(all_ids, order, 1)
        self.distances[rows] = np.take_along_axis(all_distances, order, 1)

    def to_table(self) -> pa.Table:
        valid_indices = np.nonzero(np.isfinite(self.distances))
        columns = [
            self.query_ids[valid_indices[0]],
            self.ids[valid_indices],
            self.distances[valid_indices],
        ]
        return pa.table(columns, ["query_id", "vec_id", "distance"])


class _VantagePointTree:
    """A VP-tree node: either a leaf of points, or a vantage point that splits them at the median distance."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        self.is_leaf = len(ids) <= max(leaf_rows, 1)
        if self.is_leaf:
            self.ids, self.points = ids, points
            return
        # Distances from an outlying point vary the most, which gives the best split.
        self.vantage = points[np.argmax(_euclidean_distances(points, points[0]))].copy()
        distances = _euclidean_distances(points, self.vantage)
        inside, outside = np.array_split(np.argsort(distances, kind="stable"), 2)
        self.radius = distances[inside[-1]]
        self.inside = _VantagePointTree(ids[inside], points[inside], leaf_rows)
        self.outside = _VantagePointTree(ids[outside], points[outside], leaf_rows)

    def search(self, top_k: _TopKNeighbours, relaxation: float) -> None:
        """Search for all queries at once: first in the leaves containing them, then in other unpruned leaves."""
        rows = np.arange(len(top_k.queries))
        for is_first_pass in (True, False):
            self._visit(top_k, rows, np.zeros(len(rows)), relaxation, is_first_pass)

    def _visit(
        self,
        top_k: _TopKNeighbours,
        rows: np.ndarray,
        lower_bounds: np.ndarray,
        relaxation: float,
        is_first_pass: bool,
    ) -> None:
        """Search this subtree, given `lower_bounds` on the distance from each query to any point in it."""
        should_visit = (
            lower_bounds == 0
            if is_first_pass
            else lower_bounds * relaxation <= top_k.distances[rows, -1]
        )
        if self.is_leaf and not is_first_pass:
            should_visit &= lower_bounds > 0
        rows = rows[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(rows):
            return
        if self.is_leaf:
            top_k.offer(rows, self.ids, self.points)
            return
        distances = _euclidean_distances(top_k.queries[rows], self.vantage)
        margin = distances - self.radius
        tolerance = _ROUNDING_TOLERANCE * (distances + self.radius)
        self.inside._visit(
            top_k,
            rows,
            np.maximum(lower_bounds, margin - tolerance),
            relaxation,
            is_first_pass,
        )
        self.outside._visit(
            top_k,
            rows,
            np.maximum(lower_bounds, -margin - tolerance),
            relaxation,
            is_first_pass,
        )
