"""Corpus-wide best-fit sequence packing, run as a tree reduction with partitions as leaves.

Each partition tokenizes and packs its own pieces, and finalizes nearly full bins immediately.
Only the underfilled bins, the *residual*, move up the tree. Each node runs best fit again on their
sizes alone and likewise finalizes the nearly full results. Token ids are therefore written once and
never shuffled, except for those in the few bins that are merged into another bin.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.batches import iter_text_slices
from crossdock.llm.frames import (
    Batches,
    map_batches,
    cache_per_worker,
    require,
    text_bytes,
)
from crossdock.llm.tokenizing import Encoder, TokenizerFile
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import estimate_size_bytes
from crossdock.storage import materialize, materialize_with_metrics

_TOKEN_ID_DTYPE = np.dtype("<u4")

# A bin id stores its leaf partition id above this many low bits.
_BIN_BITS = 33

# Smaller leaf partitions have too few pieces to pack efficiently.
_MIN_LEAF_BYTES = 4 * 2**20

_PLACEMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
    "leaf_bin": pa.int64(),
    "offset": pa.int64(),
    "fill": pa.int64(),
}
_RESIDUAL_COLUMNS = ["node", "leaf_bin", "bin", "shift", "fill"]
_ROWS_PER_BATCH = 1024


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class BinAssignment(NamedTuple):
    """Per item: the index of its bin's first item, its offset in the bin, and the bin's total size."""

    hosts: np.ndarray
    offsets: np.ndarray
    fills: np.ndarray


def best_fit(sizes: Sequence[int], capacity: int) -> BinAssignment:
    """Assign items to bins using best-fit decreasing.

    The bins' free capacities are tracked in a bitmask, so the tightest fit is the lowest set bit at
    or above the item's size. Items of equal size are placed in input order.
    """
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    free_space_mask = 0
    bins_by_free_space = defaultdict(list)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        bin_id = item
        free_space = capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    bin_ids = np.array(bin_ids, np.int64)
    fills = np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]
    return BinAssignment(bin_ids, np.array(offsets, np.int64), fills)


def pack_pieces(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    *,
    capacity: int,
    end_id: int,
    nearly_full: float = 0.995,
    pool_items: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Tokenize documents and pack them densely into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds
    ``capacity``, in which case every piece but the first is full length. Returns one row per piece:
    ``doc_id``, ``piece`` (0-based), ``start`` (within the document), ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` (unique, not consecutive) and ``offset`` (contiguous
    from 0).

    A bin is finalized once its fill ratio reaches ``nearly_full``. Each best-fit pass handles about
    ``pool_items`` items, which bounds task memory, and each tree node has ``fan_in`` children.

    Null or empty text is encoded as ``end_id`` alone, and long text is never truncated. Duplicate
    rows are each packed, null ids are preserved, other columns are ignored, and empty input yields
    empty output. Pieces of equal length are placed in read order.
    """
    require(capacity > 0 and pool_items > 0, "capacity and pool_items must be positive")
    require(
        0.5 < nearly_full <= 1 and fan_in > 1,
        "nearly_full is over a half, fan_in at least 2",
    )
    require(0 <= end_id < 2**32, "end_id must fit four bytes")
    get_encoder = cache_per_worker(documents.sparkSession, tokenizer.encoder)

    def pack_partition(batches: Batches) -> Iterator[list]:
        id_counter = count(TaskContext.get().partitionId() << _BIN_BITS)
        for pool in _iter_pools(
            _pieces(batches, get_encoder(), capacity, end_id), capacity, pool_items
        ):
            local_bin_ids, offsets, fills = best_fit(
                [piece.length for piece in pool], capacity
            )
            bin_ids = np.fromiter(id_counter, np.int64, len(pool))[local_bin_ids]
            for start in range(0, len(pool), _ROWS_PER_BATCH):
                rows = slice(start, start + _ROWS_PER_BATCH)
                yield [
                    *map(list, zip(*pool[rows])),
                    bin_ids[rows],
                    offsets[rows],
                    fills[rows],
                ]

    texts = _as_leaves(
        documents.select(F.col("doc_id").cast("bigint"), text_bytes()), documents
    )
    # A merge keeps the larger bin in place, so a bin that is more than half full never moves.
    may_move = (2 * F.col("fill") <= capacity).cast("int")
    placements, metrics = materialize_with_metrics(
        map_batches(texts, pack_partition, _PLACEMENT_SCHEMA).withColumn(
            "may_move", may_move
        ),
        "pieces",
        ["may_move"],
        last_bin=F.max("leaf_bin"),
    )
    is_final = F.col("fill") >= nearly_full * capacity
    residual = placements.filter((F.col("offset") == 0) & ~is_final).select(
        F.shiftright("leaf_bin", _BIN_BITS).alias("node"),
        "leaf_bin",
        F.col("leaf_bin").alias("bin"),
        F.lit(0).cast("bigint").alias("shift"),
        "fill",
    )
    finalized_dfs = []
    max_node_id = (metrics.get("last_bin") or 0) >> _BIN_BITS
    while max_node_id or not finalized_dfs:
        level_bins = materialize(
            _merge_residual_bins(residual, capacity, pool_items, fan_in), "bins"
        )
        finalized_dfs.append(level_bins.filter(is_final))
        residual = level_bins.filter(~is_final)
        max_node_id = max_node_id // fan_in

    bin_moves = (
        reduce(DataFrame.union, finalized_dfs, residual)
        .filter("bin != leaf_bin")
        .drop("fill")
    )
    movable_pieces = placements.filter("may_move = 1").join(
        bin_moves, "leaf_bin", "left"
    )
    position_exprs = (
        "coalesce(bin, leaf_bin) AS sequence_id",
        "offset + coalesce(shift, 0) AS offset",
    )
    fixed_pieces = placements.filter("may_move = 0").select(
        *_Piece._fields, "leaf_bin", "offset"
    )
    return movable_pieces.selectExpr(*_Piece._fields, *position_exprs).union(
        fixed_pieces
    )


def _as_leaves(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Coalesce small partitions, shuffling only if the input is too small to use every core."""
    n_leaves = min(estimate_size_bytes(documents) // _MIN_LEAF_BYTES, 2**30)
    if n_leaves >= texts.sparkSession.sparkContext.defaultParallelism:
        return texts.coalesce(n_leaves)
    return texts.repartition(max(n_leaves, 1))


def _pieces(
    batches: Batches, encoder: Encoder, capacity: int, end_id: int
) -> Iterator[_Piece]:
    for batch in iter_text_slices(batches):
        ids, offsets = encoder.encode(batch["text"])
        tokens = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_ID_DTYPE, copy=False)
        bounds = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), bounds, bounds[1:]
        ):
            for piece_index, end in enumerate(
                reversed(range(doc_end, doc_start, -capacity))
            ):
                start = max(end - capacity, doc_start)
                yield _Piece(
                    doc_id,
                    piece_index,
                    start - doc_start,
                    end - start,
                    tokens[start:end].tobytes(),
                )


def _iter_pools(
    pieces: Iterator[_Piece], capacity: int, pool_items: int
) -> Iterator[list[_Piece]]:
    """Yield bounded lists of pieces. Full-length pieces don't count toward ``pool_items``."""
    short_pool, full_pool = [], []
    for piece in pieces:
        pool, limit = (
            (full_pool, _ROWS_PER_BATCH)
            if piece.length == capacity
            else (short_pool, pool_items)
        )
        pool.append(piece)
        if len(pool) == limit:
            yield pool.copy()
            pool.clear()
    yield from filter(None, (short_pool, full_pool))


def _merge_residual_bins(
    residual: DataFrame, capacity: int, pool_items: int, fan_in: int
) -> DataFrame:
    """Repack residual bins at their parent nodes, salting nodes that exceed ``pool_items`` rows.

    A merged bin has one row for each leaf bin it contains.
    """

    def pack_node(table: pa.Table) -> pa.Table:
        bin_ids, first_rows, inverse = np.unique(
            table["bin"], return_index=True, return_inverse=True
        )
        targets, offsets, fills = best_fit(
            table["fill"].take(first_rows).to_pylist(), capacity
        )
        placements = (
            bin_ids[targets][inverse],
            table["shift"].to_numpy() + offsets[inverse],
            fills[inverse],
        )
        return pa.table(
            [table["node"], table["leaf_bin"], *placements], _RESIDUAL_COLUMNS
        )

    bins = residual.withColumn("node", F.expr(f"node DIV {fan_in}"))
    salt_counts = bins.groupBy("node").agg(
        F.ceil(F.count("*") / pool_items).alias("shares")
    )
    joined = skew_join(
        bins, materialize(salt_counts.filter("shares > 1"), "shares"), ["node"], "left"
    )
    salt = F.pmod(F.xxhash64("bin"), F.coalesce("shares", F.lit(1)))
    groups = joined.select(*_RESIDUAL_COLUMNS, salt.alias("share")).groupBy(
        "node", "share"
    )
    return groups.applyInArrow(
        pack_node, ", ".join(f"{name} bigint" for name in _RESIDUAL_COLUMNS)
    )
