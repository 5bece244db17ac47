"""Approximate nearest neighbour search using query-aware LSH (QALSH) with collision counting.

Vectors are read in shards, and each shard is sorted by its projections onto many random lines. A
vector collides with a query on a line if its projection falls in a window centred on the query's.
The windows widen with the search radius (virtual rehashing), and vectors that reach the collision
threshold are verified by computing their exact distance (Huang et al., "Query-Aware
Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015).

Queries are broadcast in blocks of bounded size so that the vectors can be searched in place. Each
task carries a query's radius from shard to shard, so later shards only verify candidates that could
improve the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, comb, erf, inf, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossdock.llm.frames import Batches, map_batches, require
from crossdock.operators.partitions import get_shuffle_partitions, repartition_if_small
from crossdock.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Half-width of the window around a query's projection, as a multiple of the search radius.
_BUCKET_HALF_WIDTH = 1.5

# Minimum and maximum radius growth factor per iteration.
_RADIUS_GROWTH_BOUNDS = 1.1, 8.0

_QUERIES_PER_BATCH = 128

_NEIGHBOUR_SCHEMA = {
    "query_id": pa.int64(),
    "vec_id": pa.int64(),
    "score": pa.float64(),
}


@dataclass(frozen=True)
class SearchOptions:
    """Tuning parameters for the nearest neighbour search.

    A vector within the radius reaches the collision threshold with probability ``certainty``. More
    ``lines`` (random projections) make the threshold more selective, so fewer distant vectors are
    verified. A query block and its results use about ``block_bytes`` of memory per task.
    """

    lines: int = 96
    certainty: float = 0.97
    shard_rows: int = 8192
    block_bytes: int = 64 * 2**20
    seed: int = 0

    def threshold(self) -> int:
        """Return the highest collision count a vector at the radius reaches with ``certainty``."""
        collision_prob = erf(_BUCKET_HALF_WIDTH / sqrt(2))
        tail_prob = 0.0
        for hits in range(self.lines, 0, -1):
            tail_prob += (
                comb(self.lines, hits)
                * collision_prob**hits
                * (1 - collision_prob) ** (self.lines - hits)
            )
            if tail_prob >= self.certainty:
                return hits
        return 1


class _QueryState:
    """Search state for one query in one shard, with verified ``rows`` and their ``distances``."""

    def __init__(
        self, query: np.ndarray, excluded: np.ndarray, count: int, radius: float
    ) -> None:
        self._query = query
        self._unverified = ~excluded
        self._count = count
        self._collisions = np.zeros(len(excluded), np.int16)
        self.rows = np.empty(0, np.int64)
        self.distances = np.empty(0)
        self.radius = radius

    def collide(self, colliding_rows: np.ndarray, index: CollisionIndex) -> bool:
        """Update collision counts and compute exact distances for rows that reach the threshold.

        Returns whether the search should continue with a larger radius.
        """
        self._collisions += np.bincount(colliding_rows, minlength=len(self._collisions))
        min_collisions = index.threshold if np.isfinite(self.radius) else 0
        candidates = np.flatnonzero(
            self._unverified & (self._collisions >= min_collisions)
        )
        self._unverified[candidates] = False
        diffs = index.vectors.take(candidates, axis=0)
        diffs -= self._query
        self.rows = np.append(self.rows, candidates)
        self.distances = np.append(
            self.distances, np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        )
        if not self._unverified.any():
            return False
        if len(self.rows) >= self._count:
            kth_distance = np.partition(self.distances, self._count - 1)[
                self._count - 1
            ]
            should_continue, self.radius = kth_distance > self.radius, min(
                kth_distance, self.radius * _RADIUS_GROWTH_BOUNDS[0]
            )
            return should_continue
        # Estimate the distance to the best rows from the fraction of lines on which they collide.
        kth_index = max(len(self._collisions) - self._count - 1, 0)
        collision_rate = (np.partition(self._collisions, kth_index)[kth_index] + 1) / (
            len(index.lines) + 2
        )
        self.radius *= np.clip(
            _BUCKET_HALF_WIDTH / NormalDist().inv_cdf(0.5 + collision_rate / 2),
            *_RADIUS_GROWTH_BOUNDS,
        )
        return True


class CollisionIndex:
    """LSH index over one shard, storing a sorted array of projections for each random line."""

    def __init__(self, vectors: np.ndarray, options: SearchOptions) -> None:
        rng = np.random.default_rng(options.seed)
        self.vectors = vectors
        self.threshold = options.threshold()
        self.lines = rng.standard_normal((options.lines, vectors.shape[1]))
        projections = self.lines @ vectors.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._members = order.ravel().astype(np.min_scalar_type(len(vectors)))

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return insertion points in the sorted projections for values indexed by (query, line)."""
        positions_by_line = map(np.searchsorted, self._sorted, values.swapaxes(0, 1))
        return np.stack(list(positions_by_line), axis=1)

    def search(
        self,
        queries: np.ndarray,
        count: int,
        excluded: np.ndarray,
        known: np.ndarray | float = inf,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return each query's verified rows and distances once ``count`` lie within its radius.

        A query that already has enough neighbours within a ``known`` radius is searched only at
        that radius.
        """
        centres = queries @ self.lines.T
        prev_windows = self._places(np.stack([centres, centres], axis=2))
        can_expand = np.broadcast_to(np.isinf(known), len(queries))
        radii = np.where(
            can_expand, self._first_radii(centres, prev_windows[..., 0], count), known
        )
        # The lower bound keeps the window wider than the rounding error of a projection.
        radii = np.maximum(
            radii, 1e-9 * np.abs(centres).max(axis=1) + np.finfo(float).tiny
        )
        states = [
            _QueryState(*args, count, radius)
            for *args, radius in zip(queries, excluded, radii)
        ]
        line_offsets = np.arange(len(self.lines))[:, None] * len(self.vectors)
        active = np.arange(len(queries))
        while len(active):
            extents = np.outer(
                [states[i].radius for i in active],
                [-_BUCKET_HALF_WIDTH, _BUCKET_HALF_WIDTH],
            )
            windows = self._places(centres[active, :, None] + extents[:, None])
            # Scan only the newly covered range on each side of a window.
            new_ranges = (
                np.dstack([windows[..., 0], prev_windows[active], windows[..., 1]])
                + line_offsets
            )
            prev_windows[active], should_continue = windows, []
            for i, bounds in zip(
                active, new_ranges.reshape(len(active), -1, 2).tolist()
            ):
                colliding_rows = np.concatenate(
                    [self._members[start:end] for start, end in bounds]
                )
                should_continue.append(states[i].collide(colliding_rows, self))
            active = active[can_expand[active] & should_continue]
        return ((state.rows, state.distances) for state in states)

    def _first_radii(
        self, centres: np.ndarray, positions: np.ndarray, count: int
    ) -> np.ndarray:
        """Choose initial radii so that a typical window covers a small fraction of the shard."""
        end_positions = np.minimum(
            positions + max(count, len(self.vectors) // 32), len(self.vectors) - 1
        )
        half_widths = np.abs(
            self._sorted[np.arange(len(self.lines)), end_positions] - centres
        )
        return np.median(half_widths, axis=1) / _BUCKET_HALF_WIDTH


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours in ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance in double precision. Ties are broken by the
    smaller id. Every vector is indexed, and a query with fewer than ``count`` candidates gets all
    of them. Vectors with the query's own id or a different dimension are not candidates.

    Rows with a null id are dropped, as are embeddings that are null, empty or all zero, or that
    contain a null or non-finite value. Ids are deduplicated: a candidate keeps its minimum
    distance, and a query keeps its lexicographically smallest embedding. Extra columns are ignored,
    and the result is empty if either input is empty.
    """
    require(count > 0, "count must be positive")
    require(0 < options.lines <= 1000, "lines is from 1 to 1000")
    require(0 < options.certainty < 1, "certainty lies between 0 and 1")
    vectors, n_vectors = materialize_with_count(
        _filter_valid_vectors(vectors), "vectors", F.lit(True)
    )
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    query_bytes = F.sum(8 * (F.size("embedding") + 1 + 2 * count))
    queries, metrics = materialize_with_metrics(queries, "queries", size=query_bytes)
    n_blocks = max(ceil((metrics.get("size") or 0) / options.block_bytes), 1)
    n_partitions = min(
        ceil(n_vectors / options.shard_rows),
        get_shuffle_partitions(vectors.sparkSession),
    )
    vectors = repartition_if_small(vectors).coalesce(max(n_partitions, 1))

    def search_block(block_id: int) -> DataFrame:
        block_queries = queries.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_id
        )
        broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
            _group_by_dimension(block_queries.toArrow())
        )

        def search_partition(batches: Batches) -> Iterator[list]:
            accumulators = {
                dim: _TopKAccumulator(*group, count)
                for dim, group in broadcast_queries.value.items()
            }
            for shard in _iter_shards(batches, options.shard_rows):
                for dim in shard.keys() & accumulators.keys():
                    ids, matrix = shard[dim]
                    accumulators[dim].search(ids, CollisionIndex(matrix, options))
            return (acc.columns() for acc in accumulators.values())

        block_results = materialize(
            map_batches(vectors, search_partition, _NEIGHBOUR_SCHEMA), "neighbours"
        )
        broadcast_queries.destroy()
        return block_results

    candidates = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), embedding.alias("embedding")
    )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the ids and embedding matrix of each group."""
    dims = table["embedding"].combine_chunks().value_lengths().to_numpy()
    groups = {}
    for dim in np.unique(dims).tolist():
        group = table.filter(dims == dim)
        values = group["embedding"].combine_chunks().flatten().to_numpy()
        groups[dim] = group["vec_id"].to_numpy(), values.reshape(-1, dim)
    return groups


def _iter_shards(batches: Iterable[pa.RecordBatch], shard_rows: int) -> Iterator[dict]:
    buffer, remaining = [], shard_rows
    for batch in batches:
        while len(batch) >= remaining:
            yield _group_by_dimension(
                pa.Table.from_batches([*buffer, batch[:remaining]])
            )
            batch = batch[remaining:]
            buffer = []
            remaining = shard_rows
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < shard_rows:
        yield _group_by_dimension(pa.Table.from_batches(buffer))


class _TopKAccumulator:
    """Track the running top-k neighbours of a group of queries across a task's shards."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._count = count
        self._sizes = np.zeros(len(queries), np.int64)
        self._ids = np.zeros((len(queries), count), np.int64)
        self._distances = np.full((len(queries), count), inf)

    def search(self, ids: np.ndarray, index: CollisionIndex) -> None:
        n_candidates = self._count + len(ids) - len(np.unique(ids))
        for start in range(0, len(self._queries), _QUERIES_PER_BATCH):
            batch_slice = slice(start, start + _QUERIES_PER_BATCH)
            is_self_match = ids == self._query_ids[batch_slice, None]
            radii = self._distances[batch_slice, -1]
            results = index.search(
                self._queries[batch_slice], n_candidates, is_self_match, radii
            )
            for query_index, (rows, distances) in enumerate(results, start):
                is_nearest = distances <= np.sort(distances)[:n_candidates].max(
                    initial=0
                )
                self._add(query_index, ids[rows[is_nearest]], distances[is_nearest])

    def _add(self, query: int, ids: np.ndarray, distances: np.ndarray) -> None:
        """Merge candidates into the query's top k by (distance, id), deduplicating by id."""
        ids = np.append(self._ids[query, : self._sizes[query]], ids)
        distances = np.append(self._distances[query, : self._sizes[query]], distances)
        order = np.lexsort((ids, distances))
        top_k = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self._count]
        ]
        self._sizes[query] = size = len(top_k)
        self._ids[query, :size], self._distances[query, :size] = (
            ids[top_k],
            distances[top_k],
        )

    def columns(self) -> list[np.ndarray]:
        is_filled = np.arange(self._count) < self._sizes[:, None]
        return [
            np.repeat(self._query_ids, self._sizes),
            self._ids[is_filled],
            self._distances[is_filled],
        ]
