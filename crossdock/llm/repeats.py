"""Suffix sampling, context lookup and span removal shared by word- and byte-level deduplication.

Both operators find windows of symbols (words or bytes) that occur at two or more positions. A full
suffix index would be many times the size of the corpus, so only suffixes that start at an anchor
are indexed. A window's anchor is the position with the minimum hash among those with at least
``head`` symbols remaining in the window (Schleimer et al., "Winnowing", 2003). Identical windows
have their anchors at the same offset, so their suffixes share a head and no duplicate is missed.
Extending the match symbol by symbol in both directions gives the exact duplicate span.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from heapq import nlargest
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.llm.batches import (
    SLICE_BYTES,
    ByteSequence,
    WordSequence,
    hash_ngrams,
    find_segment_indices,
    iter_text_slices,
    rebatch_by_key,
    iter_word_chunks,
)
from crossdock.llm.frames import (
    DOCUMENT_IDENTITY_TYPE,
    Batches,
    document_identity,
    map_batches,
    text_bytes,
)
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import get_shuffle_partitions, repartition_if_small
from crossdock.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum number of suffixes from one group that a task holds in memory.
MAX_GROUP_SUFFIXES = 20_000
_MIN_GROUP_LIMIT = 200

# Number of symbols hashed to select an anchor, capped at the head length.
_ANCHOR_NGRAM_SIZE = 8
_WINDOWS_AT_ONCE = 1 << 16
_SUFFIXES_PER_BATCH = 1 << 14
_MAX_TRACKED_VALUES = 1 << 16
_LOW_32_BITS_MASK = 2**32 - 1

# Longer words are compared by digest to bound the byte size of a suffix.
_MAX_WORD_LENGTH = 400

_SUFFIX_SCHEMA = {
    "identity": DOCUMENT_IDENTITY_TYPE,
    "position": pa.int64(),
    "back": pa.int64(),
    "ahead": pa.int64(),
}
_SUFFIX_SCHEMA |= {"before": pa.binary(), "suffix": pa.binary()}
_SPAN_SCHEMA = {"start": pa.int64(), "end": pa.int64()}


class TextSlice(NamedTuple):
    """A batch of ``rows`` and their ``texts``, or one row and a text chunk from word ``first``."""

    rows: pa.RecordBatch
    texts: list[bytes]
    first: int = 0
    reaches_end: bool = True


@dataclass(frozen=True)
class WindowConfig:
    """The symbol type, and the lengths in symbols of a window and of a suffix's head."""

    units: type[ByteSequence] | type[WordSequence]
    window: int
    head: int
    slice_bytes: int = SLICE_BYTES

    @property
    def slack(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.window - self.head

    def slices(self, batches: Batches, width: int) -> Iterator[TextSlice]:
        """Yield bounded-size slices so that each run of ``width`` symbols falls in exactly one.

        Words use many times the memory of their text, so long texts are chunked in word mode.
        Bytes are processed in place.
        """
        for batch in iter_text_slices(batches, self.slice_bytes):
            *texts, last_text = batch["text"].to_pylist()
            if self.units is ByteSequence or len(last_text) <= self.slice_bytes:
                yield TextSlice(batch, [*texts, last_text])
                continue
            if texts:
                yield TextSlice(batch[:-1], texts)
            for offset, words, is_last in iter_word_chunks(
                last_text, width - 1, self.slice_bytes
            ):
                yield TextSlice(batch[-1:], [b" ".join(words)], offset, is_last)


class SkewedPrefixes(NamedTuple):
    """Prefixes with too many suffixes for one task, and the heads among them; each None if empty."""

    prefixes: DataFrame | None
    heads: DataFrame | None


def document_key() -> Column:
    """Return a compact join key for a document. Hash collisions only cause extra comparisons."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("document_key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``document_key`` and ``text``, sorted so task retries flag the same excess copies."""
    texts = repartition_if_small(documents.select(document_key(), text_bytes()))
    return texts.sortWithinPartitions("document_key")


def iter_anchors(
    symbols: np.ndarray, offsets: np.ndarray, config: WindowConfig
) -> Iterator[np.ndarray]:
    """Yield the anchors of all windows contained in one text, ascending and in bounded batches."""
    last_anchor = -1
    for chunk_start in range(0, len(symbols) - config.window + 1, _WINDOWS_AT_ONCE):
        chunk = symbols[
            chunk_start : chunk_start + _WINDOWS_AT_ONCE + config.window - 1
        ]
        min_hashes = hash_ngrams(
            chunk, min(_ANCHOR_NGRAM_SIZE, config.head)
        ) & np.uint64(_LOW_32_BITS_MASK << 32)
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered = 1
        while covered <= config.slack:
            step = min(covered, config.slack + 1 - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        min_hashes = min_hashes[: len(chunk) - config.window + 1]

        # Windows sharing an anchor are consecutive. Keep the anchor if any of them fits in its text.
        run_starts = np.append(0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1)
        anchors = chunk_start + (
            min_hashes[run_starts] & np.uint64(_LOW_32_BITS_MASK)
        ).view(np.int64)
        text_indices = find_segment_indices(anchors, offsets)
        min_start = np.maximum(chunk_start + run_starts, offsets[text_indices])
        max_start = chunk_start + np.append(run_starts[1:], len(min_hashes)) - 1
        anchors = anchors[
            min_start
            <= np.minimum(max_start, offsets[text_indices + 1] - config.window)
        ]
        if len(anchors := anchors[anchors > last_anchor]):
            last_anchor = anchors[-1]
            yield anchors


class ExcessCopyTracker:
    """Flags values that a task has already emitted twice, which is enough to detect a duplicate.

    Further copies can skip the shuffle, so very frequent text cannot overload a single task.
    Infrequent values are evicted to bound memory, which only lets a few extra copies through.
    """

    def __init__(self) -> None:
        self._seen: dict[Hashable, int] = {}

    def among(self, values: Iterable[Hashable]) -> np.ndarray:
        if len(self._seen) > _MAX_TRACKED_VALUES:
            frequent = (item for item in self._seen.items() if item[1] > 2)
            self._seen = dict(
                nlargest(_MAX_TRACKED_VALUES // 4, frequent, key=itemgetter(1))
            )
        seen, counts = self._seen, []
        for value in values:
            seen[value] = count = seen.get(value, 0) + 1
            counts.append(count)
        return np.array(counts) > 2


def _to_comparison_units(
    texts: list[bytes], config: WindowConfig
) -> ByteSequence | WordSequence:
    units = config.units(texts)
    if (
        config.units is ByteSequence
        or np.diff(units.starts).max(initial=0) <= _MAX_WORD_LENGTH
    ):
        return units

    def hash_if_long(word: bytes) -> bytes:
        return (
            word
            if len(word) < _MAX_WORD_LENGTH
            else b"\xff" + sha256(word).hexdigest().encode()
        )

    return WordSequence([b" ".join(map(hash_if_long, text.split())) for text in texts])


def fetch_suffixes(
    documents: DataFrame, places: DataFrame, config: WindowConfig, group_suffixes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Fetch the text surrounding each row of ``places`` (``document_key``, ``position``).

    Returns the suffixes that need comparing, the spans of excess copies (already known to be
    duplicates), and the maximum group size for one task. Each ``suffix`` is ``ahead`` symbols long,
    and ``before`` holds the ``back`` symbols that precede it.
    """

    def extract_suffixes(batches: Batches) -> Iterator[list]:
        tracker = ExcessCopyTracker()
        for part in config.slices(batches, config.slack + config.window):
            units = _to_comparison_units(part.texts, config)
            rows, positions = _find_positions_in_slice(part, units, config)
            for start in range(0, len(rows), _SUFFIXES_PER_BATCH):
                batch_slice = slice(start, start + _SUFFIXES_PER_BATCH)
                suffix_batches = _iter_suffix_batches(
                    units, rows[batch_slice], positions[batch_slice], config, tracker
                )
                for row_indices, local_positions, *rest in suffix_batches:
                    yield [
                        part.rows["identity"].take(row_indices),
                        part.first + local_positions,
                        *rest,
                    ]

    positions = F.sort_array(F.collect_set("position")).alias("positions")
    positions_by_doc = places.groupBy("document_key").agg(positions)
    texts = repartition_if_small(
        documents.select(document_key(), document_identity(), text_bytes())
    )
    fetched = map_batches(
        texts.join(positions_by_doc, "document_key"), extract_suffixes, _SUFFIX_SCHEMA
    )
    is_candidate = F.isnotnull("suffix")
    suffixes, n_candidates = materialize_with_count(fetched, "suffixes", is_candidate)
    rows_per_partition = max(
        n_candidates // get_shuffle_partitions(documents.sparkSession), _MIN_GROUP_LIMIT
    )
    limit = min(rows_per_partition, group_suffixes)
    return suffixes.filter(is_candidate), _spans(suffixes.filter(~is_candidate)), limit


def _find_positions_in_slice(
    part: TextSlice, units: ByteSequence | WordSequence, config: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Return row indices and local offsets of the sorted ``positions`` with full context in ``part``."""
    position_lists = part.rows["positions"]
    positions = position_lists.flatten().to_numpy()
    counts = position_lists.value_lengths()
    if part.first or not part.reaches_end:
        lower_bound = part.first + config.slack if part.first else 0
        upper_bound = (
            part.first
            + units.offsets[-1]
            - (0 if part.reaches_end else config.window - 1)
        )
        start, end = np.searchsorted(positions, [lower_bound, upper_bound])
        positions = positions[start:end] - part.first
        counts = end - start
    return np.repeat(np.arange(len(position_lists)), counts), positions


def _iter_suffix_batches(
    units: ByteSequence | WordSequence,
    rows: np.ndarray,
    positions: np.ndarray,
    config: WindowConfig,
    tracker: ExcessCopyTracker,
) -> Iterator[list]:
    """Yield the suffixes to compare, then one null-text row per merged span of excess copies."""
    back = np.minimum(positions, config.slack)
    ahead = np.minimum(np.diff(units.offsets)[rows] - positions, config.window)
    extents = np.stack([rows, positions, back, ahead])[:, back + ahead >= config.window]
    rows, positions, back, ahead = extents
    anchors = units.offsets[rows] + positions
    contexts = units.runs(anchors - back, anchors), units.runs(anchors, anchors + ahead)
    is_excess = tracker.among(zip(*contexts))
    yield [
        *extents[:, ~is_excess],
        *(pa.array(context, pa.binary()).filter(~is_excess) for context in contexts),
    ]
    if is_excess.any():
        packed_positions = (rows << 32 | positions)[is_excess]
        starts, ends = _merge_spans(
            packed_positions - back[is_excess], packed_positions + ahead[is_excess]
        )
        null_text = pa.nulls(len(starts), pa.binary())
        yield [
            starts >> 32,
            starts & _LOW_32_BITS_MASK,
            0 * starts,
            ends - starts,
            null_text,
            null_text,
        ]


def _spans(suffixes: DataFrame) -> DataFrame:
    return suffixes.selectExpr(
        "identity", "position - back AS start", "position + ahead AS end"
    )


def find_skewed_prefixes(
    suffixes: DataFrame, prefixes: Sequence[Column], limit: int
) -> SkewedPrefixes:
    """Find hashed ``prefixes`` with more than ``limit`` suffixes. The last prefix is the head."""
    exploded = suffixes.select(F.posexplode(F.array(*prefixes)).alias("level", "group"))
    oversized = (
        exploded.groupBy("level", "group")
        .count()
        .filter(F.col("count") > limit)
        .drop("count")
    )
    skewed, metrics = materialize_with_metrics(
        oversized, "crowded", deepest=F.max("level")
    )
    max_level = metrics.get("deepest")
    head_level = len(prefixes) - 1
    heads = skewed.filter(F.col("level") == head_level)
    return SkewedPrefixes(
        None if max_level is None else skewed,
        heads if max_level == head_level else None,
    )


def split_skewed_suffixes(
    suffixes: DataFrame, head: Column, skewed: SkewedPrefixes, config: WindowConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the suffixes whose head group fits in one task, and the duplicate spans of the rest."""
    if skewed.heads is None:
        return suffixes, []
    keyed = suffixes.withColumn("group", head)
    skewed_suffixes = materialize(
        skew_join(keyed, skewed.heads, ["group"], "left_semi"), "too-many"
    )
    regular_suffixes = skew_join(keyed, skewed.heads, ["group"], "left_anti")
    return regular_suffixes, [_find_spans_by_counting(skewed_suffixes, config)]


class SortedRuns:
    """Symbol runs with their lexicographic ``order`` and longest-common-prefix array ``shared``.

    ``shared`` compares each sorted run with the next. If ``backwards`` is set, runs are reversed.
    """

    def __init__(
        self, runs: pa.Array, config: WindowConfig, *, backwards: bool = False
    ) -> None:
        units = config.units(runs.to_numpy(False).tolist())
        symbols = units.symbols()
        starts = units.offsets[:-1]
        if backwards:
            symbols, starts = symbols[::-1], len(symbols) - units.offsets[1:]
        # Shift symbols up by 1 to reserve 0 as the end-of-run sentinel.
        width = config.window + 1
        padded = np.zeros(
            len(symbols) + width, np.promote_types(symbols.dtype, np.int16)
        )
        np.add(symbols, 1, out=padded[: len(symbols)], dtype=padded.dtype)
        self._rows = sliding_window_view(padded, width)[starts]
        self._rows *= np.arange(width) < np.diff(units.offsets)[:, None]
        self.order = np.argsort(self._rows.view(f"V{self._rows.strides[0]}").ravel())
        self.shared = self.common(self.order[:-1], self.order[1:])

    def common(self, left_indices: np.ndarray, right_indices: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each pair of runs."""
        rows = self._rows[left_indices]
        return ((rows != self._rows[right_indices]) | (rows == 0)).argmax(axis=1)


# Returns the backward and forward match lengths at each anchor; forward is 0 if there is no match.
MatchExtender = Callable[
    [SortedRuns, SortedRuns, WindowConfig], tuple[np.ndarray, np.ndarray]
]


def find_spans_by_group(
    suffixes: DataFrame, config: WindowConfig, extend_matches: MatchExtender
) -> DataFrame:
    """Find duplicate spans by applying ``extend_matches`` to batches of complete suffix groups."""

    def compare_suffixes(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "group"):
            before = SortedRuns(batch["before"], config, backwards=True)
            back, ahead = extend_matches(
                before, SortedRuns(batch["suffix"], config), config
            )
            rows = np.flatnonzero(ahead)
            positions = batch["position"].to_numpy()[rows]
            yield [
                batch["identity"].take(rows),
                positions - back[rows],
                positions + ahead[rows],
            ]

    projected = suffixes.select("group", "identity", "position", "before", "suffix")
    partitioned = projected.repartition(
        get_shuffle_partitions(suffixes.sparkSession), "group"
    )
    return map_batches(
        partitioned.sortWithinPartitions("group"),
        compare_suffixes,
        {"identity": DOCUMENT_IDENTITY_TYPE} | _SPAN_SCHEMA,
    )


def _find_spans_by_counting(suffixes: DataFrame, config: WindowConfig) -> DataFrame:
    """Find duplicate spans for suffixes whose head group is too large for one task.

    Each suffix is expanded into the full windows it anchors, so a group count directly shows
    whether a window is duplicated. Windows are grouped by SHA-256 digest, and only those that occur
    once are joined back.
    """
    shift = F.col("shift")
    window_start = F.col("back") - shift + 1
    if config.units is WordSequence:
        before, suffix = (F.col(name).cast("string") for name in ("before", "suffix"))
        symbols = F.array_remove(F.split(F.concat_ws(" ", before, suffix), " "), "")
        window = F.array_join(
            F.slice("symbols", window_start.cast("int"), config.window), " "
        )
    else:
        symbols = F.concat("before", "suffix")
        window = F.substring("symbols", window_start.cast("int"), config.window)
    key_cols = ["identity", "position"]
    shifts = F.sequence(config.window - F.col("ahead"), "back")
    anchored = suffixes.select(
        *key_cols, "back", symbols.alias("symbols"), shifts.alias("shifts")
    )
    windows = anchored.select(
        *key_cols, "back", "symbols", F.explode("shifts").alias("shift")
    )

    window_counts = windows.groupBy("shift", F.unhex(F.sha2(window, 256))).agg(
        F.count("*").alias("copies"),
        F.min("identity.doc_id").alias("doc_id"),
        F.min("identity.text_hash").alias("text_hash"),
        F.min("position").alias("position"),
    )
    window_counts = window_counts.filter("copies = 1").withColumn(
        "identity", F.struct("doc_id", "text_hash")
    )
    unique_shifts = window_counts.groupBy(*key_cols).agg(
        F.collect_list("shift").alias("unique")
    )
    duplicate_shifts = F.array_except("shifts", F.coalesce("unique", F.array()))
    # Force a sort-merge join: Spark underestimates the exploded size and would broadcast this side.
    joined = anchored.select(*key_cols, "shifts").join(
        unique_shifts.hint("merge"), key_cols, "left"
    )
    extent_cols = {
        "back": F.array_max(duplicate_shifts),
        "ahead": config.window - F.array_min(duplicate_shifts),
    }
    return _spans(joined.withColumns(extent_cols).filter(F.isnotnull("back")))


def remove_spans(
    documents: DataFrame, spans: DataFrame, config: WindowConfig
) -> DataFrame:
    """Remove ``spans`` from the documents.

    Returns ``doc_id``, ``n_symbols``, ``n_removed``, the merged ``spans`` and the ``kept`` bytes.
    """
    is_word_level = config.units is WordSequence

    def remove_from_text(text: bytes, bounds: np.ndarray) -> tuple:
        starts, ends = (
            _merge_spans(*np.divmod(np.sort(bounds), 2**32))
            if len(bounds)
            else (bounds,) * 2
        )
        merged = list(zip(starts.tolist(), ends.tolist()))
        boundaries = [boundary for span in merged for boundary in span]
        kept_segments = []
        n_removed = sum(boundaries[1::2]) - sum(boundaries[::2])
        if not is_word_level:
            return (
                len(text),
                n_removed,
                merged,
                b"".join(_slice_outside_spans(text, 0, boundaries)),
            )
        for offset, words, _ in iter_word_chunks(text, 0, config.slice_bytes):
            kept_segments += map(
                b" ".join, _slice_outside_spans(words, offset, boundaries)
            )
        return offset + len(words), n_removed, merged, b" ".join(kept_segments)

    def remove_from_batches(batches: Batches) -> Iterator[list]:
        for batch in iter_text_slices(batches):
            results = map(
                remove_from_text,
                batch["text"].to_pylist(),
                batch["bounds"].to_numpy(False),
            )
            yield [batch["doc_id"], *map(list, zip(*results))]

    bounds = F.collect_set(F.shiftleft("start", 32) + F.col("end"))
    texts = repartition_if_small(documents.select(document_identity(), text_bytes()))
    joined = texts.join(
        spans.groupBy("identity").agg(bounds.alias("bounds")), "identity", "left"
    )
    texts_with_bounds = joined.select(
        "identity.doc_id", "text", F.coalesce("bounds", F.array()).alias("bounds")
    )
    schema = dict.fromkeys(("doc_id", "n_symbols", "n_removed"), pa.int64())
    schema |= {"spans": pa.list_(pa.struct(_SPAN_SCHEMA)), "kept": pa.binary()}
    return map_batches(texts_with_bounds, remove_from_batches, schema)


def _slice_outside_spans(
    symbols: Sequence, offset: int, boundaries: list[int]
) -> list[Sequence]:
    """Return the slices of ``symbols`` outside the spans given by ``boundaries``.

    ``offset`` is the position of the first symbol in the full text.
    """
    lo = bisect_right(boundaries, offset)
    hi = bisect_left(boundaries, offset + len(symbols))
    split_points = [
        0,
        *(boundary - offset for boundary in boundaries[lo:hi]),
        len(symbols),
    ][lo % 2 :]
    return [
        symbols[start:end]
        for start, end in zip(split_points[::2], split_points[1::2])
        if start < end
    ]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]
