"""Near-duplicate detection using SimHash fingerprints and an exact, tiled Hamming-distance join.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and
the same holds for each segment of them. Fingerprints are therefore bucketed into tiles by the
popcounts of their two halves, and two tiles are compared only if those counts differ by at most the
radius in total. Each tile comparison applies the same filter to the four 16-bit segments and, for
large tiles, to the eight bytes. The fraction of pairs pruned grows with the number of fingerprints,
and there are no false negatives. The remaining pairs, still quadratic in the number of distinct
fingerprints, are compared in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crossdock.llm.batches import (
    WordSequence,
    ranges,
    iter_text_slices,
    iter_window_slices,
)
from crossdock.llm.frames import (
    DOCUMENT_IDENTITY_TYPE,
    Batches,
    compute_and_checkpoint,
    document_identity,
    map_batches,
    require,
    text_bytes,
    wrap_with_identity,
)
from crossdock.operators.graphs import connected_components
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import get_shuffle_partitions, repartition_if_small
from crossdock.sources.literals import create_local_df
from crossdock.storage import materialize, materialize_with_count

HASH_SEED = 42
TILE_ROWS = 1 << 16

# Number of pairs compared at once, and number of edges buffered before they are merged.
_PAIRS_PER_BATCH = 1 << 18

# Popcount prefilters, coarse to fine: (segment dtype, minimum tile size that justifies the cost).
_PREFILTER_STAGES = ((np.uint16, 32), (np.uint8, 512))

_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bitwise majority of its shingle hashes, or 0 without words."""
    votes = np.zeros((len(texts), 64))
    for text_indices, slices in iter_window_slices(texts, shingle_words):
        votes[text_indices] += _compute_bit_votes(slices, shingle_words)
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()


def _compute_bit_votes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus those without."""
    words = WordSequence([text.lower() for text in texts])
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = ranges(words.offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    hashes = np.fromiter(
        map(xxh64_intdigest, words.runs(starts, ends), repeat(HASH_SEED)), "<u8"
    )

    # Deriving bit counts from byte histograms is much cheaper than unpacking every hash.
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    set_bit_counts = [
        np.bincount(histogram_offsets + lane, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for lane in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - shingle_counts[:, None]


def simhash_components(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for every input row.

    Texts are ASCII-lowercased and hashed in full, in shingles of ``shingle_words`` words; a shorter
    text forms a single shingle. Fingerprints within Hamming distance ``radius`` are connected, and
    ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows each get
    an output row. ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input yields empty output.
    """
    members = _members(documents, shingle_words, radius, tile_rows)
    component_id = F.col("first.doc_id").alias("component_id")
    return members.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`simhash_components`.

    All columns are preserved. Documents are anti-joined against the rows to drop, which are far
    fewer than the rows to keep. As long as those can be broadcast, only duplicate rows are shuffled.
    """
    members = _members(documents, shingle_words, radius, tile_rows)
    identity_counts = members.groupBy(
        "identity", F.expr("identity = first").alias("stays")
    ).count()
    duplicates = (
        identity_counts.filter("count > 1 OR NOT stays").drop("count").hint("rebalance")
    )
    duplicates, n_repeated = materialize_with_count(
        duplicates, "surplus", F.col("stays")
    )
    rows = wrap_with_identity(documents)
    deduplicated = rows.join(duplicates, "identity", "left_anti")
    if n_repeated:
        repeated_rows = rows.join(duplicates.filter("stays"), "identity", "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _members(
    documents: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and component representative (``first``)."""
    require(
        shingle_words > 0 and tile_rows > 0,
        "shingle_words and tile_rows must be positive",
    )
    require(0 <= radius <= 64, "the radius is from 0 to 64 bits")

    def fingerprint_batches(batches: Batches) -> Iterator[list]:
        for batch in iter_text_slices(batches):
            yield [
                batch["identity"],
                compute_fingerprints(batch["text"].to_pylist(), shingle_words),
            ]

    def min_identity() -> Column:
        return F.min_by("identity", F.struct(F.isnull("identity.doc_id"), "identity"))

    texts = repartition_if_small(documents.select(document_identity(), text_bytes()))
    schema = {"identity": DOCUMENT_IDENTITY_TYPE, "fingerprint": pa.int64()}
    rows = materialize(map_batches(texts, fingerprint_batches, schema), "fingerprints")

    def find_representatives() -> DataFrame:
        distinct = rows.groupBy("fingerprint").agg(min_identity().alias("identity"))
        distinct = materialize(distinct, "distinct")
        roots = connected_components(
            find_fingerprint_edges(distinct, radius, tile_rows)
        )
        with_roots = distinct.join(
            roots, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint", "identity", F.coalesce("root", "fingerprint").alias("root")
        )
        with_roots = materialize(with_roots, "rooted")
        representatives = materialize(
            with_roots.groupBy("root").agg(min_identity().alias("first")), "names"
        )
        return skew_join(with_roots.drop("identity"), representatives, ["root"]).drop(
            "root"
        )

    return skew_join(
        rows,
        compute_and_checkpoint(documents.sparkSession, "firsts", find_representatives),
        ["fingerprint"],
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same components as all pairs within ``radius``.

    The ``fingerprint`` values must be distinct. Each tile comparison emits only a spanning forest,
    so dense clusters produce few edges.
    """
    spark = fingerprints.sparkSession
    high_popcount = F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    low_popcount = F.bit_count(F.shiftleft("fingerprint", 32))
    with_cells = fingerprints.select(
        "fingerprint", (high_popcount * 33 + low_popcount).alias("cell")
    )
    # There are at most 33 * 33 cells, which bounds the size of both broadcast tables.
    cell_sizes = with_cells.groupBy("cell").count().collect()
    tile_counts = {cell: ceil(n_rows / tile_rows) for cell, n_rows in cell_sizes}

    def find_neighbor_cells(cell: int) -> list[int]:
        distances = (
            (c, abs(c // 33 - cell // 33) + abs(c % 33 - cell % 33))
            for c in tile_counts
        )
        return [
            other
            for other, distance in distances
            if other >= cell and distance <= radius
        ]

    neighbors = {cell: find_neighbor_cells(cell) for cell in tile_counts}
    cells = [
        (cell, tile_counts[cell], max(map(tile_counts.get, neighbors[cell])))
        for cell in neighbors
    ]
    cell_pairs = [
        (other, cell, tile_counts[cell])
        for cell in neighbors
        for other in neighbors[cell]
    ]
    cells = F.broadcast(create_local_df(spark, cells, "cell int, tiles int, turns int"))
    cell_pairs = F.broadcast(
        create_local_df(spark, cell_pairs, "cell int, host_cell int, host_tiles int")
    )

    tile = F.pmod(F.hash("fingerprint"), F.col("tiles")).alias("tile")
    tiles = with_cells.join(cells, "cell").groupBy("cell", "turns", tile)
    tiles = tiles.agg(F.collect_list("fingerprint").alias("members"))

    def explode_range(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    # For turn t, each left ("host") tile is grouped with tile t of every neighboring cell.
    group_keys = ["host_cell", "host_tile", "turn"]
    left_tiles = tiles.select(
        "cell", "tile", explode_range("turns"), F.lit(True), "members"
    )
    right_tiles = tiles.join(cell_pairs, "cell").select(
        "host_cell", explode_range("host_tiles"), "tile", F.lit(False), "members"
    )
    all_tiles = left_tiles.union(right_tiles).toDF(*group_keys, "hosts", "members")

    def compare_tiles(table: pa.Table) -> pa.Table:
        members = table["members"].combine_chunks()
        is_left = table["hosts"].to_numpy()
        left, right = (
            members.filter(mask).flatten().to_numpy() for mask in (is_left, ~is_left)
        )
        return pa.table(
            list(_find_spanning_edges(left, right, radius)), names=["a", "b"]
        )

    groups = all_tiles.repartition(get_shuffle_partitions(spark), *group_keys).groupBy(
        *group_keys
    )
    return groups.applyInArrow(compare_tiles, "a bigint, b bigint")


class _Tiles(NamedTuple):
    """Fingerprints sorted into tiles that share the same per-segment popcounts.

    ``tallies`` holds each tile's signature, which encodes every segment's popcount in unary. The
    Hamming distance between two signatures equals the total difference of their popcounts, so tiles
    can be compared the same way as fingerprints.
    """

    prints: np.ndarray
    tallies: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _build_tiles(fingerprints: np.ndarray, part: type) -> _Tiles:
    popcounts = np.bitwise_count(fingerprints.view(part))
    signatures = ((np.uint32(1) << popcounts) - 1).astype(part).view(np.int64)
    order = np.argsort(signatures)
    return _Tiles(
        fingerprints[order],
        *np.unique(signatures[order], return_index=True, return_counts=True),
    )


def _indices_within_radius(xor_values: np.ndarray, radius: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(xor_values.view(np.uint64)) <= radius)


def _iter_near_pairs(
    left: np.ndarray,
    right: np.ndarray,
    radius: int,
    stages: Sequence[tuple[type, int]] = _PREFILTER_STAGES,
) -> Iterator[np.ndarray]:
    """Yield all left-right pairs within ``radius``. The prefilter ``stages`` only affect speed."""
    if not stages or len(left) < stages[0][1]:
        yield from _compared(left, right, radius)
        return
    left_tiles, right_tiles = (
        _build_tiles(side, stages[0][0]) for side in (left, right)
    )
    for signature, tile in zip(
        left_tiles.tallies, np.split(left_tiles.prints, left_tiles.starts[1:])
    ):
        if len(
            matches := _indices_within_radius(right_tiles.tallies ^ signature, radius)
        ):
            candidates = right_tiles.prints.take(
                ranges(right_tiles.starts[matches], right_tiles.sizes[matches])
            )
            yield from _iter_near_pairs(tile, candidates, radius, stages[1:])


def _compared(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    step = ceil(_PAIRS_PER_BATCH / max(len(right), 1))
    for start in range(0, len(left), step):
        if len(
            matches := _indices_within_radius(
                left[start : start + step, None] ^ right, radius
            )
        ):
            rows, columns = np.divmod(matches, len(right))
            yield np.stack([left[start + rows], right[columns]])


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    nodes = np.union1d(left, right)
    roots = np.arange(len(nodes))
    pending_pairs = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for pairs in _iter_near_pairs(left, right, radius):
        if n_pending > _PAIRS_PER_BATCH:
            _union_pairs(roots, np.searchsorted(nodes, np.hstack(pending_pairs)))
            pending_pairs, n_pending = [], 0
        pending_pairs.append(pairs)
        n_pending += pairs.shape[1]
    _union_pairs(roots, np.searchsorted(nodes, np.hstack(pending_pairs)))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[roots[non_roots]]])


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union each pair in place, so ``roots`` maps every node to the smallest in its component."""
    while (pairs := roots[pairs]).size:
        pairs = pairs[:, pairs[0] != pairs[1]]
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
