"""Approximate nearest-neighbour search using stable random projections (SRS: Sun et al., 2014).

Under a Gaussian projection to ``m`` dimensions, the ratio of squared projected distance to squared
true distance is chi-square with ``m`` degrees of freedom. A kd-tree yields candidates in order of
projected distance, and each is scored on the original vectors. The search stops once the squared
projected distance exceeds the chi-square quantile times the k-th best squared distance. Each true
neighbour is therefore found with at least the given confidence, for any data distribution.

The top of the tree is fitted on a sample and partitions all rows into cells. A query searches its
primary cell first, then any other cells that the same test cannot prune. Cells are split into
shards and their queries into blocks, so task size stays bounded under skew, even if a third of the
vectors are identical.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.llm.arrays import list_array_to_matrix
from plantlake.llm.tasks import Batches, map_batches
from plantlake.session import materialize, spread

SAMPLE_ROWS = 1 << 16

_LEAF_ROWS = 128
_DISTANCE_BATCH_VALUES = 15_000
_SAMPLES_PER_CELL = 8
_ROUTES_SCHEMA = "id bigint, vector array<double>, bound double, cell bigint"
_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Rounding error allowed between projections of identical vectors, relative to their squared norm.
_ROUNDING_TOLERANCE = 1e-20


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute a chi-square quantile by bisection on the regularised incomplete gamma series."""

    def cdf(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 200))
        log_terms = (
            power * math.log(value / 2) - math.lgamma(power + 1) for power in powers
        )
        return sum(math.exp(log_term - value / 2) for log_term in log_terms)

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _squared_distances(
    points: np.ndarray, rows: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute squared distances from ``point`` to ``points[rows]`` in CPU-cache-sized batches."""
    distances = np.empty(len(rows))
    batch_size = max(1, _DISTANCE_BATCH_VALUES // len(point))
    for start in range(0, len(rows), batch_size):
        deltas = points.take(rows[start : start + batch_size], axis=0)
        deltas -= point
        np.einsum("pd,pd->p", deltas, deltas, out=distances[start : start + batch_size])
    return distances


class KdTree:
    """A kd-tree with median splits on the highest-variance axis and up to ``leaf_rows`` per leaf.

    The leaf bounding boxes, given by ``lows`` and ``highs``, cover the entire space.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int) -> None:
        self._points = points
        self._leaf_rows = leaf_rows
        self._leaves = []
        infinite_bounds = np.full(points.shape[1], np.inf)
        self._root = self._grow(
            np.arange(len(points)), -infinite_bounds, infinite_bounds
        )
        self._members, lows, highs = zip(*self._leaves)
        self.lows = np.array(lows)
        self.highs = np.array(highs)

    def _grow(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple | int:
        if len(rows) <= self._leaf_rows:
            self._leaves.append((rows, low, high))
            return len(self._leaves) - 1
        axis = self._points[rows].var(axis=0).argmax()
        left_rows, right_rows = np.array_split(
            rows[np.argsort(self._points[rows, axis])], 2
        )
        split = self._points[right_rows[0], axis]
        axis_mask = np.arange(len(low)) == axis
        left = self._grow(left_rows, low, np.where(axis_mask, split, high))
        return (
            axis,
            split,
            left,
            self._grow(right_rows, np.where(axis_mask, split, low), high),
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        leaf_ids = np.empty(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            elif len(rows):
                axis, split, left, right = node
                is_left = points[rows, axis] < split
                stack += [(left, rows[is_left]), (right, rows[~is_left])]
        return leaf_ids

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        return np.square(point - np.clip(point, self.lows, self.highs)).sum(axis=1)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and squared distances to ``point``, nearest first, in doubling batches.

        A leaf is visited only if its bounding box is nearer than the last point of the next batch.
        """
        leaf_distances = self.gaps(point)
        unvisited = np.argsort(leaf_distances)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        size = self._leaf_rows // 2
        while len(unvisited) or len(rows):
            if len(rows) < size:
                num_leaves = min(len(unvisited), -(-size // self._leaf_rows))
            else:
                num_leaves = np.searchsorted(
                    leaf_distances[unvisited], distances[size - 1]
                )
            if num_leaves:
                new_rows = np.concatenate(
                    [self._members[leaf] for leaf in unvisited[:num_leaves]]
                )
                distances = np.append(
                    distances, _squared_distances(self._points, new_rows, point)
                )
                order = np.argsort(distances)
                rows = np.concatenate([rows, new_rows])[order]
                distances = distances[order]
                unvisited = unvisited[num_leaves:]
            else:
                yield rows[:size], distances[:size]
                rows = rows[size:]
                distances = distances[size:]
                size = 2 * size


@dataclass(frozen=True)
class _NeighbourSearch:
    neighbours: int
    projection: np.ndarray
    quantile: float

    def vectors(
        self, batch: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        originals = list_array_to_matrix(batch["vector"], len(self.projection))
        return originals, originals @ self.projection

    def horizon(self, point: np.ndarray, bound: float) -> float:
        """Convert a true distance ``bound`` to a pruning threshold on squared projected distance."""
        return self.quantile * bound * bound + _ROUNDING_TOLERANCE * (point @ point)

    def in_shard(self, shard: pa.Table, queries: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids, (originals, projected) = shard["id"].to_numpy(), self.vectors(shard)
        tree = KdTree(projected, _LEAF_ROWS)
        results = [(ids[:0], ids[:0], np.empty(0))]
        inputs = zip(
            queries["id"].to_numpy(),
            queries["bound"].to_numpy(),
            *self.vectors(queries),
        )
        for query_id, bound, vector, point in inputs:
            nearest_ids, scores = ids[:0], np.empty(0)
            for rows, distances in tree.nearest_first(point):
                rows = rows[
                    ~(distances > self.horizon(point, bound)) & (ids[rows] != query_id)
                ]
                exact_distances = np.sqrt(_squared_distances(originals, rows, vector))
                nearest_ids = np.concatenate(
                    [nearest_ids, ids[rows[exact_distances <= bound]]]
                )
                scores = np.concatenate(
                    [scores, exact_distances[exact_distances <= bound]]
                )
                top_k = np.lexsort((nearest_ids, scores))[: self.neighbours]
                nearest_ids = nearest_ids[top_k]
                scores = scores[top_k]
                bound = scores[-1] if len(top_k) == self.neighbours else bound
                if distances[-1] > self.horizon(point, bound):
                    break
            results.append((np.full(len(nearest_ids), query_id), nearest_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    has_id = F.col("vec_id").isNotNull()
    valid_df = df.filter(
        has_id & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )


def _deduplicate_vectors(df: DataFrame, dim: int) -> DataFrame:
    return (
        df.filter(F.size("vector") == dim)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _assign_primary_cells(
    df: DataFrame, search: _NeighbourSearch, cell_tree: Broadcast[KdTree]
) -> DataFrame:
    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            leaf_ids = cell_tree.value.leaves_of(search.vectors(batch)[1])
            yield batch.append_column("cell", pa.array(leaf_ids))

    unbounded = df.withColumn("bound", F.lit(math.inf))
    return materialize(map_batches(unbounded, assign_cells, _ROUTES_SCHEMA), "cells")


def _route_to_other_cells(
    queries: DataFrame, search: _NeighbourSearch, cell_tree: Broadcast[KdTree]
) -> DataFrame:
    def route_queries(batches: Batches) -> Batches:
        for batch in batches:
            bounds = batch["bound"].to_numpy()
            primary_cells = batch["cell"].to_numpy()
            for row, point in enumerate(search.vectors(batch)[1]):
                is_pruned = cell_tree.value.gaps(point) > search.horizon(
                    point, bounds[row]
                )
                target_cells = np.setdiff1d(
                    np.flatnonzero(~is_pruned), primary_cells[row]
                )
                replicas = batch.drop_columns("cell").take(
                    np.full(len(target_cells), row)
                )
                yield replicas.append_column("cell", pa.array(target_cells))

    return map_batches(
        queries.select("id", "vector", "bound", "cell"), route_queries, _ROUTES_SCHEMA
    )


def _search_cells(
    index: DataFrame, queries: DataFrame, search: _NeighbourSearch, shard_rows: int
) -> DataFrame:
    """Search each shard of a cell against each block of queries routed to that cell."""

    def count_buckets(df: DataFrame, count_col: str, bucket_size: float) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / bucket_size).alias(count_col)
        )

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    # Safe to broadcast: at most one row per cell, and the sample size bounds the number of cells.
    sizes = count_buckets(index, "shards", shard_rows).join(
        count_buckets(queries, "blocks", shard_rows / 4), "cell"
    )
    sizes = F.broadcast(materialize(sizes, "cell-sizes"))
    shards = index.join(sizes, "cell").select(
        "cell",
        hash_bucket("shards").alias("shard"),
        explode_buckets("blocks").alias("block"),
        "id",
        "vector",
    )
    blocks = queries.join(sizes, "cell").select(
        explode_buckets("shards").alias("shard"),
        hash_bucket("blocks").alias("block"),
        *queries.columns,
    )
    keys = "cell", "shard", "block"
    cogrouped = (
        spread(shards, *keys)
        .groupBy(*keys)
        .cogroup(spread(blocks, *keys).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda shard, block: search.in_shard(shard, block), _CANDIDATES_SCHEMA
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.98,
    num_projections: int = 12,
    shard_rows: int = 8192,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Find each query's ``k`` nearest ``vectors`` by Euclidean distance, excluding its own id.

    Both inputs require ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank``
    (1-based, ties broken by ascending id), ``vec_id`` and the exact distance as ``score``. If there
    are fewer than ``k`` candidates, all are returned. Cell boundaries are fitted on at most
    ``sample_rows`` vectors, but all vectors are indexed.

    Rows are dropped if the id is null, or if the vector is null, all zeros, contains a null or
    non-finite component, or differs from the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Extra columns are ignored, and the result is
    empty if either input is empty.
    """
    spark = vectors.sparkSession
    valid_df = _select_valid_vectors(vectors)
    dim_counts = valid_df.groupBy(F.size("vector").alias("width")).count()
    dim, total_rows = dim_counts.orderBy(F.desc("count"), F.desc("width")).first() or (
        1,
        1,
    )
    projection = np.random.default_rng(0).normal(size=(dim, num_projections))
    search = _NeighbourSearch(
        k, projection, chi_square_quantile(confidence, num_projections)
    )

    def project(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"id": batch["id"], "point": list(search.vectors(batch)[1])}
            )

    valid_df = _deduplicate_vectors(valid_df, dim)
    sample = valid_df.filter(F.pmod(F.xxhash64("id"), F.lit(total_rows)) < sample_rows)
    projected = map_batches(sample, project, "id bigint, point array<double>")
    points = list_array_to_matrix(
        projected.orderBy("id").limit(sample_rows).toArrow()["point"], num_projections
    )
    samples_per_cell = max(_SAMPLES_PER_CELL, shard_rows * len(points) // total_rows)
    cell_tree = spark.sparkContext.broadcast(KdTree(points, samples_per_cell))

    index = _assign_primary_cells(valid_df, search, cell_tree)
    routed_queries = _assign_primary_cells(
        _deduplicate_vectors(_select_valid_vectors(queries), dim), search, cell_tree
    )
    primary_hits = materialize(
        _select_top_k(_search_cells(index, routed_queries, search, shard_rows), k),
        "near",
    )
    kth_scores = primary_hits.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), "score"
    )
    bounded = routed_queries.join(kth_scores, "id", "left").withColumn(
        "bound", F.coalesce("score", "bound")
    )
    other_hits = _search_cells(
        index, _route_to_other_cells(bounded, search, cell_tree), search, shard_rows
    )
    return _select_top_k(primary_hits.drop("rank").unionByName(other_hits), k)
