"""Pack token ids into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Each task packs its own input in bounded-size pools, so packing needs no shuffle;
a pool of a few thousand chunks is enough to keep padding well under one percent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.batches import (
    flatten_binary_array,
    lengths_to_offsets,
    iter_text_slices,
)
from crossdock.llm.frames import (
    Batches,
    map_batches,
    cache_per_worker,
    require,
    text_bytes,
)
from crossdock.llm.tokenizing import TokenizerFile
from crossdock.operators.partitions import repartition_if_small

_SEQUENCE_SCHEMA = {
    "doc_ids": pa.list_(pa.int64()),
    "chunk_nos": pa.list_(pa.int32()),
    "cu_seqlens": pa.list_(pa.int32()),
    "input_ids": pa.binary(),
    "position_ids": pa.binary(),
}


class _Chunk(NamedTuple):
    doc_id: int | None
    chunk_no: int
    ids: np.ndarray


class CapacityTree:
    """A segment tree that indexes open sequences by remaining capacity.

    Leaf ``c`` stores ``c`` if any sequence has that capacity, and each internal node stores the
    maximum of its subtree, so a best-fit lookup takes O(log length) time.
    """

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, capacity: int, sequence_idx: int) -> None:
        self._sequences[capacity].append(sequence_idx)
        self._set(capacity, capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence and return its capacity and index, or None if none fits."""
        if self._most[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequence_idx = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set(capacity, 0)
        return capacity, sequence_idx

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        self._most[node] = value
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Pack ``sizes`` (each from 1 to ``length``) and return the item indices for each sequence."""
    sequences: list[list[int]] = []
    tree = CapacityTree(length)
    for item_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        capacity, sequence_idx = tree.take(sizes[item_idx]) or (length, len(sequences))
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(item_idx)
        tree.put(capacity - sizes[item_idx], sequence_idx)
    return sequences


def write_packed_sequences(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    *,
    length: int = 2048,
    end_id: int | None = None,
    pool_tokens: int = 4 * 2**20,
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens and write them to a new Parquet folder.

    Each document is tokenized and terminated with ``end_id``, which defaults to the tokenizer's end
    token. Longer documents are split into chunks of ``length`` plus a remainder. Returns the
    written rows, one per sequence:

    - ``input_ids``: token ids padded with ``end_id``, stored little-endian with two bytes per id,
      or four if the vocabulary requires it. Decode with :func:`sequences_to_matrix`.
    - ``position_ids``: encoded similarly; positions restart at 0 in each segment and padding is 0.
    - ``cu_seqlens``: cumulative segment lengths, starting at 0 and ending at ``n_tokens``.
    - ``doc_ids`` and ``chunk_nos``: the source of each segment, so documents can be reconstructed.
    - ``sequence_id`` (unique but not consecutive) and ``length``.

    A null or empty text produces only the end token. Duplicate rows are not removed, null ids are
    preserved, extra columns are ignored, and empty input produces no sequences. Chunks of equal
    size are placed in input order.
    """
    require(length > 0 and pool_tokens > 0, "length and pool_tokens must be positive")
    driver_encoder = tokenizer.encoder()
    end_id = driver_encoder.end_id if end_id is None else end_id
    require(end_id is not None and end_id >= 0, "this tokenizer needs an end_id")
    id_dtype = _select_unsigned_dtype(max(driver_encoder.size, end_id + 1))
    get_encoder = cache_per_worker(documents.sparkSession, tokenizer.encoder)

    def iter_chunks(batches: Batches) -> Iterator[_Chunk]:
        for batch in iter_text_slices(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            bounds = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, doc_start, doc_end in zip(
                batch["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                for chunk_no, start in enumerate(range(doc_start, doc_end, length)):
                    yield _Chunk(
                        doc_id,
                        chunk_no,
                        terminated_ids[start : min(start + length, doc_end)],
                    )

    def pack_partition(batches: Batches) -> Iterator[list]:
        return (
            _pack_pool(pool, length, end_id)
            for pool in _iter_pools(iter_chunks(batches), pool_tokens)
        )

    texts = repartition_if_small(
        documents.select(F.col("doc_id").cast("bigint"), text_bytes())
    )
    sequences = map_batches(texts, pack_partition, _SEQUENCE_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(length).alias("length"),
        F.element_at("cu_seqlens", -1).alias("n_tokens"),
        "*",
    )
    sequences.write.parquet(folder)
    return documents.sparkSession.read.schema(sequences.schema).parquet(folder)


def sequences_to_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` into a matrix with one row per sequence."""
    if not len(sequences):
        return np.empty((0, 0), "<u2")
    data, _ = flatten_binary_array(
        sequences[column].cast(pa.large_binary()).combine_chunks()
    )
    itemsize = len(data) // len(sequences) // sequences["length"][0].as_py()
    return data.view(f"<u{itemsize}").reshape(len(sequences), -1)


def _select_unsigned_dtype(n_values: int) -> str:
    return "<u2" if n_values <= 2**16 else "<u4"


def _iter_pools(chunks: Iterator[_Chunk], pool_tokens: int) -> Iterator[list[_Chunk]]:
    # Even a very short chunk uses as much memory as this many tokens.
    min_chunk_tokens = 128
    pool, n_tokens = [], 0
    for chunk in chunks:
        pool.append(chunk)
        n_tokens += max(len(chunk.ids), min_chunk_tokens)
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_pool(pool: list[_Chunk], length: int, end_id: int) -> list[list]:
    position_range = np.arange(length, dtype=_select_unsigned_dtype(length))
    rows = []
    for chunk_indices in best_fit_decreasing(
        [len(chunk.ids) for chunk in pool], length
    ):
        doc_ids, chunk_nos, segments = zip(*(pool[i] for i in chunk_indices))
        cu_seqlens = lengths_to_offsets([len(segment) for segment in segments]).tolist()
        ids = np.full(length, end_id, segments[0].dtype)
        positions = np.zeros_like(position_range)
        ids[: cu_seqlens[-1]] = np.concatenate(segments)
        positions[: cu_seqlens[-1]] = np.concatenate(
            [position_range[: len(segment)] for segment in segments]
        )
        rows.append(
            (doc_ids, chunk_nos, cu_seqlens, ids.tobytes(), positions.tobytes())
        )
    return [list(column) for column in zip(*rows)]
