"""Benchmark decontamination: find exact and approximate matches of benchmark passages in documents.

By the q-gram lemma, a text within ``k`` edits of a passage of ``n`` characters shares at least
``n + 1 - q * (k + 1)`` of its q-grams, all on ``k + 1`` adjacent diagonals. Shared q-grams are
therefore counted in overlapping diagonal bands, using a sliding window over every item offset,
and only windows that reach this threshold are aligned (Rasmussen et al., "Efficient q-Gram Filters
for Finding All Epsilon-Matches over a Given Length", 2006). The filter has no false negatives, and
the alignment step removes its false positives.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.batches import (
    hash_ngrams,
    lengths_to_offsets,
    find_segment_indices,
    iter_weighted_ranges,
    ranges,
    iter_text_slices,
)
from crossdock.llm.frames import (
    DOCUMENT_IDENTITY_TYPE,
    Batches,
    document_identity,
    map_batches,
    cache_per_worker,
    require,
    text_bytes,
    wrap_with_identity,
)
from crossdock.operators.partitions import repartition_if_small
from crossdock.storage import materialize, materialize_with_metrics

_SLICE_BYTES, _SLICE_CHARS = 1 << 18, 1 << 19
_HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 12

# Long items are split into overlapping pieces, each owning this many passage start offsets.
_OFFSETS_PER_PIECE = 1 << 10

# Texts are scanned in segments of this length. Duplicate segments within a text are skipped.
_SEGMENT_CHARS = 1 << 11

_SPACE, _NO_CHARACTER = ord(" "), 0

# A lone surrogate never appears in decoded text, so it is safe to use as a separator.
_TEXT_SEPARATOR = "\ud800"

# Characters that indicate a word boundary: the text separator (NUL), a space, or Thai, kana and
# Han characters, since those scripts don't put spaces between words.
_WORD_BOUNDARY = re.compile(r"[\x00 \u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]")

_PIECE_SCHEMA = {"item_id": pa.int64(), "offset": pa.int32(), "piece": pa.string()}
_LEAK_FIELDS = {
    name: pa.int64()
    for name in ("passage_no", "last_passage_no", "start", "end", "edits")
}
_LEAK_FIELDS = {"item_id": pa.int64(), **_LEAK_FIELDS, "short": pa.bool_()}
_LEAK_SCHEMA = {
    "identity": DOCUMENT_IDENTITY_TYPE,
    **_LEAK_FIELDS,
    "counts": pa.bool_(),
}


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. A leak is a benchmark passage matched within an edit budget.

    Texts are normalized before comparison: lowercased, with a single space between words. Every
    substring of ``passage_chars`` characters in an item is a passage, at any offset. A shorter item
    is a single passage. The edit budget is ``edit_share`` of the passage length, capped so that at
    least one q-gram of ``gram_chars`` characters is guaranteed to stay intact.

    Any run of ``quote_words`` consecutive words that is shorter than ``passage_chars`` but at least
    ``least_chars`` long is also a passage, and must match exactly.

    An item shorter than ``least_chars`` is *short* and must match exactly, on word boundaries. If
    it is also under ``telling_bytes`` in UTF-8 (e.g. 'yes'), it is likely to match by chance, so
    its matches are reported but don't mark a document as contaminated.

    The documents are scanned once per block of items. Each block holds roughly
    ``block_passages * passage_chars`` characters.
    """

    passage_chars: int = 100
    least_chars: int = 30
    edit_share: float = 0.1
    gram_chars: int = 8
    block_passages: int = 20_000
    quote_words: int = 13
    telling_bytes: int = 16

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        uncapped_budget = np.floor(self.edit_share * length + 1e-9).astype(np.int64)
        return np.minimum(uncapped_budget, length // self.gram_chars - 1)


def _folding() -> np.ndarray:
    """Build the case-folding table: BMP letters, marks and digits to lowercase, others to space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x10000] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else _SPACE
        )
        for character in map(chr, range(0x10000))
    ]
    table[ord(_TEXT_SEPARATOR)] = _NO_CHARACTER
    return table


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _from_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


class _NormalizedTexts:
    """Concatenated, normalized texts, each followed by ``padding`` separators that never match."""

    def __init__(
        self, texts: list[bytes], folding_table: np.ndarray, padding: int
    ) -> None:
        decoded = [
            text.decode(errors="replace") + _TEXT_SEPARATOR * padding for text in texts
        ]
        self.offsets = lengths_to_offsets([len(text) for text in decoded])
        self.lengths = np.diff(self.offsets) - padding
        self._joined = "".join(decoded)
        self._folding = folding_table
        self._gap = padding

    def slices(self, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded, overlapping slices of normalized code points and their source offsets.

        The code points end with extra padding, which has no source offsets.
        """
        codes = np.empty(0, np.uint32)
        source_offsets = np.empty(0, np.int64)
        for start in range(0, len(self._joined), _SLICE_CHARS):
            new_codes = self._folding.take(
                _to_code_points(self._joined[start : start + _SLICE_CHARS])
            )
            keep_mask = new_codes != _SPACE
            keep_mask[1:] |= new_codes[:-1] > _SPACE
            keep_mask[0] |= codes[-1:].max(initial=0) > _SPACE
            positions = np.flatnonzero(keep_mask)
            overlap_start = max(len(codes) - overlap, 0)
            codes = np.append(codes[overlap_start:], new_codes.take(positions))
            source_offsets = np.append(
                source_offsets[overlap_start:], positions + start
            )
            yield np.pad(codes, (0, self._gap)), source_offsets

    def repeats(
        self, codes: np.ndarray, source_offsets: np.ndarray, margin: int
    ) -> np.ndarray:
        """Return a mask of segments that duplicate an earlier segment of the same text.

        The comparison includes ``margin`` characters on each side, so any match overlapping a
        duplicate has an identical earlier match, which takes precedence anyway.
        """
        is_duplicate = np.zeros(len(codes), bool)
        seen = set()
        starts = range(
            margin, len(source_offsets) - _SEGMENT_CHARS - margin, _SEGMENT_CHARS
        )
        for start, row in zip(
            starts, find_segment_indices(source_offsets[starts], self.offsets).tolist()
        ):
            segment_key = (
                row,
                codes[start - margin : start + _SEGMENT_CHARS + margin].tobytes(),
            )
            is_duplicate[start : start + _SEGMENT_CHARS] = segment_key in seen
            seen.add(segment_key)
        return is_duplicate


class _ShortItemMatcher:
    """Aho-Corasick exact matcher for items that are too short for the q-gram filter."""

    def __init__(self, items: list[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for item_index, item in enumerate(items):
            _, duplicate_indices = self._automaton.get(item, (0, ()))
            self._automaton.add_word(
                item, (len(item), (*duplicate_indices, item_index))
            )
        self._automaton.make_automaton()

    def matches(self, codes: np.ndarray, is_first: bool) -> Iterator[np.ndarray]:
        """Yield each item's first match per text, in the format of :meth:`PassageIndex.matches`.

        The character after ``codes`` is unknown, as is the one before it unless ``is_first`` is
        set, so matches touching those edges are ignored.
        """
        if not len(self._automaton):
            return
        text = _from_code_points(codes)
        matches = []
        skip_until = {}
        for last_pos, (length, item_indices) in self._automaton.iter(text[:-1]):
            start, end = last_pos + 1 - length, last_pos + 1
            if start >= skip_until.get(item_indices, 0) and _WORD_BOUNDARY.search(
                text, last_pos, end + 1
            ):
                if (
                    _WORD_BOUNDARY.search(text, start - 1, start + 1)
                    if start
                    else is_first
                ):
                    matches += [
                        (item_index, start, end, 0) for item_index in item_indices
                    ]
                    skip_until[item_indices] = text.find("\0", end) % (len(text) + 1)
        if matches:
            yield np.array(matches).T


def _extract_passages(text: str, rules: LeakRules) -> np.ndarray:
    """Return a normalized text's passages as rows (start, length, edit budget), sorted by start."""
    window_size = min(len(text), rules.passage_chars)
    windows = np.broadcast_arrays(
        np.arange(len(text) - window_size + 1),
        window_size,
        rules.edit_budget(window_size),
    )
    word_starts = np.flatnonzero(_to_code_points(f" {text} ") == _SPACE)
    starts = word_starts[: -rules.quote_words]
    lengths = word_starts[rules.quote_words :] - 1 - starts
    quotes = np.stack([starts, lengths, np.zeros_like(starts)])
    quotes = quotes[:, (lengths >= rules.least_chars) & (lengths < window_size)]
    passages = np.hstack([np.stack(windows), quotes])
    return passages[:, np.argsort(passages[0], kind="stable")]


class PassageIndex:
    """Inverted index from q-gram hash to positions, over one block of normalized items or pieces.

    Passage ``i`` starts at character ``offsets[i]`` of the piece ``pieces[i]``.
    """

    def __init__(self, pieces: list[str], rules: LeakRules) -> None:
        self._gram = rules.gram_chars
        self._longest = rules.passage_chars
        self.most_edits = int(rules.edit_budget(self._longest))
        piece_lengths = np.array([len(piece) for piece in pieces], np.int64)
        self._piece_starts = lengths_to_offsets(piece_lengths)[:-1]
        self._place_bits = int(piece_lengths.max(initial=0)).bit_length()
        self._codes = _to_code_points("".join(pieces) + " " * self._longest)

        passages_by_piece = [
            _extract_passages(piece, rules).astype(np.int32) for piece in pieces
        ]
        self.offsets, self._lengths, self._budgets = np.hstack(
            [np.empty((3, 0), "i"), *passages_by_piece]
        )
        self.pieces = np.repeat(
            np.arange(len(pieces)),
            [passages.shape[1] for passages in passages_by_piece],
        )
        self._starts = self._piece_starts[self.pieces] + self.offsets
        self._bounds = self._lengths + 1 - self._gram * (self._budgets + 1)
        first_passages = np.searchsorted(self._starts, self._piece_starts)
        self._least_bounds = np.minimum.reduceat(self._bounds, first_passages)

        positions = ranges(self._piece_starts, piece_lengths - self._gram + 1)
        # Hash collisions only inflate the hit counts, so they can't cause false negatives.
        self._slot_bits = min(len(positions).bit_length() + 4, 24)
        slots = self._slots(self._codes)[positions]
        positions = positions[np.argsort(slots)]
        self._owners = find_segment_indices(positions, self._piece_starts)
        self._places = positions - self._piece_starts[self._owners]
        self._is_used = np.zeros(1 << self._slot_bits, bool)
        self._is_used[slots] = True
        self._slot_starts = np.zeros(len(self._is_used) + 1, np.int32)
        np.add.at(self._slot_starts, slots + 1, 1)
        np.cumsum(self._slot_starts, dtype=np.int32, out=self._slot_starts)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (hash_ngrams(codes, self._gram) >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )

    def matches(
        self, codes: np.ndarray, skipped: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the best alignment in each band, as arrays of rows (passage, start, end, edits)."""
        slots = self._slots(codes)
        shared_positions = np.flatnonzero(self._is_used.take(slots))
        if skipped is not None:
            shared_positions = shared_positions[~skipped[shared_positions]]
        slots = slots.take(shared_positions)
        posting_starts = self._slot_starts.take(slots)
        hit_counts = self._slot_starts.take(slots + 1) - posting_starts
        for start, end in iter_weighted_ranges(hit_counts, _HITS_AT_ONCE):
            # Chunks overlap by the maximum match length, so every match fits entirely in one chunk.
            end = np.searchsorted(
                shared_positions,
                shared_positions[end - 1] + self._longest + self.most_edits,
            )
            hits = ranges(posting_starts[start:end], hit_counts[start:end])
            text_positions = np.repeat(
                shared_positions[start:end], hit_counts[start:end]
            )
            bands = self._full_bands(hits, text_positions, len(codes))
            for passages, min_diagonals in self._full_windows(codes, *bands):
                for batch_start in range(0, len(passages), _BANDS_PER_BATCH):
                    batch = slice(batch_start, batch_start + _BANDS_PER_BATCH)
                    yield from self._verified(
                        codes, passages[batch], min_diagonals[batch] - self.most_edits
                    )

    def _full_bands(
        self, hits: np.ndarray, text_positions: np.ndarray, text_length: int
    ) -> tuple[np.ndarray, ...]:
        """Find the bands with enough q-gram hits to reach the threshold of at least one passage.

        A band is two adjacent strips of ``k + 1`` diagonals, and one starts at every strip. Returns
        each band's piece, lowest diagonal and hit count, plus the positions of the hits within
        their pieces, grouped by band.
        """
        strip_width = self.most_edits + 1
        position_range = 1 << self._place_bits
        num_strips = (text_length + position_range) // strip_width + 2
        positions = self._places.take(hits)
        keys = (
            self._owners.take(hits) * num_strips
            + (text_positions - positions + position_range) // strip_width
        )
        packed_hits = np.sort(keys << self._place_bits | positions)
        keys = packed_hits >> self._place_bits
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys.take(group_starts), np.diff(group_starts, append=len(keys))
        counts[:-1] += counts[1:] * (np.diff(keys) == 1)
        candidates = np.flatnonzero(
            counts >= self._least_bounds.take(keys // num_strips)
        )
        pieces, strip_indices = np.divmod(keys[candidates], num_strips)
        positions = (
            packed_hits[ranges(group_starts[candidates], counts[candidates])]
            % position_range
        )
        return (
            pieces,
            strip_indices * strip_width - position_range,
            counts[candidates],
            positions,
        )

    def _full_windows(
        self,
        codes: np.ndarray,
        pieces: np.ndarray,
        min_diagonals: np.ndarray,
        counts: np.ndarray,
        places: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages whose hits in a band reach the threshold, with their lowest diagonals.

        A single common phrase is enough for every window around it to pass. The lemma holds for any
        q, so a second filter checks half-length q-grams against their much higher threshold.
        """
        packed_hits = np.sort(
            np.repeat(np.arange(len(pieces)), counts) << self._place_bits | places
        )
        places = packed_hits % (1 << self._place_bits)
        band_offsets = lengths_to_offsets(counts)
        min_offsets = np.maximum(
            places[band_offsets[:-1]] + self._gram - self._longest, 0
        )
        offset_spans = places[band_offsets[1:] - 1] - min_offsets
        region_starts = self._piece_starts[pieces] + min_offsets
        half_gram = ceil(self._gram / 2)
        first_passages = np.searchsorted(self._starts, region_starts)
        passage_counts = (
            np.searchsorted(self._starts, region_starts + offset_spans, "right")
            - first_passages
        )
        region_lengths = offset_spans + self._longest + 3 * self.most_edits
        text_starts = min_diagonals + min_offsets - self.most_edits
        for start, end in iter_weighted_ranges(region_lengths, _HITS_AT_ONCE):
            batch = slice(start, end)
            passages = ranges(first_passages[batch], passage_counts[batch])
            bands = np.repeat(np.arange(start, end), passage_counts[batch])
            offsets = self.offsets[passages]
            lengths = self._lengths[passages]
            first_gram = bands << self._place_bits | offsets
            last_gram = first_gram + lengths - self._gram
            window_hits = np.searchsorted(
                packed_hits, last_gram, "right"
            ) - np.searchsorted(packed_hits, first_gram)
            is_candidate = window_hits >= self._bounds[passages]

            pattern = self._codes.take(
                ranges(region_starts[batch], region_lengths[batch]), mode="clip"
            )
            text = codes.take(
                ranges(text_starts[batch], region_lengths[batch]), mode="clip"
            )
            prefix_sums = lengths_to_offsets(
                self._shared_in_band(pattern, text, half_gram)
            )
            first_gram = (
                lengths_to_offsets(region_lengths[batch])[bands - start]
                + offsets
                - min_offsets[bands]
            )
            window_hits = (
                prefix_sums[first_gram + lengths - half_gram + 1]
                - prefix_sums[first_gram]
            )
            is_candidate &= window_hits >= lengths + 1 - half_gram * (
                self._budgets[passages] + 1
            )
            yield passages[is_candidate], (min_diagonals[bands] + offsets)[is_candidate]

    def _shared_in_band(
        self, pattern: np.ndarray, text: np.ndarray, gram_size: int
    ) -> np.ndarray:
        """Return a mask of the ``pattern`` q-grams found in ``text`` at a shift of 0 to ``3k``."""
        pattern = hash_ngrams(pattern, gram_size)
        text = hash_ngrams(text, gram_size)
        is_shared = pattern == text
        for shift in range(1, 3 * self.most_edits + 1):
            is_shared[:-shift] |= pattern[:-shift] == text[shift:]
        return is_shared

    def _verified(
        self, codes: np.ndarray, passages: np.ndarray, min_diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidates within their bands and yield matches. Exact matches skip alignment."""
        width = 3 * self.most_edits + 1
        lengths = self._lengths[passages]
        rows = np.arange(self._longest)[:, None]
        positions = min_diagonals + np.arange(self._longest + width)[:, None]
        text = np.where(
            positions < 0, _NO_CHARACTER, codes.take(positions, mode="clip")
        )
        pattern = self._codes.take(self._starts[passages] + rows)
        is_equal = np.ones((width, len(passages)), bool)
        for row in range(lengths.max()):
            is_equal &= (text[row : row + width] == pattern[row]) | (row >= lengths)
        start = min_diagonals + is_equal.argmax(axis=0)
        is_exact = is_equal.any(axis=0)
        yield np.stack([passages, start, start + lengths, np.zeros_like(start)])[
            :, is_exact
        ]
        if len(to_align := np.flatnonzero(~is_exact & (self._budgets[passages] > 0))):
            text = text.take(to_align, axis=1)
            pattern = pattern.take(to_align, axis=1)
            yield self._aligned(
                text, pattern, passages[to_align], min_diagonals[to_align]
            )

    def _aligned(
        self,
        text: np.ndarray,
        pattern: np.ndarray,
        passages: np.ndarray,
        min_diagonals: np.ndarray,
    ) -> np.ndarray:
        """Run a banded semi-global alignment and return the matches within their edit budget.

        Each DP cell stores ``edits * width + start_diagonal``, so the start of the best path can
        be recovered without a traceback.
        """
        width = len(text) - len(pattern)
        lengths = self._lengths[passages]
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        edit_cost = np.int32(width)
        costs = np.repeat(diagonals, len(passages), axis=1)
        for row in range(lengths.max()):
            next_costs = costs + edit_cost * (text[row : row + width] != pattern[row])
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            next_costs = (
                np.minimum.accumulate(next_costs - diagonals * width)
                + diagonals * width
            )
            costs = np.where(row < lengths, next_costs, costs)
        edits, start_diagonal = np.divmod(costs.min(axis=0), width)
        alignments = np.stack(
            [
                passages,
                min_diagonals + start_diagonal,
                min_diagonals + lengths + costs.argmin(axis=0),
                edits,
            ]
        )
        return alignments[:, edits <= self._budgets[passages]]


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``leaks`` for each document row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Only the best match of each passage in
    a document is kept (the earliest on ties), and overlapping matches of the same item are merged
    into one entry of ``leaks``. Each entry has the ``item_id``; ``passage_no`` and
    ``last_passage_no``, the offsets of its first and last passages in the normalized item;
    ``start`` and ``end``, character offsets in the original text (zero-based, end exclusive); the
    minimum ``edits`` across its passages; and whether the item is ``short``. ``item_ids`` lists the
    items that mark the document as contaminated.

    Texts of any length are searched in full, slice by slice. Null and empty documents are clean.
    Null items, empty items and an empty benchmark match nothing. Null ids are preserved, duplicate
    documents each get a row, duplicate items are deduplicated, extra columns are ignored, and an
    empty input produces an empty result.
    """
    matches_by_document = _find_leak_matches(documents, benchmark, rules).groupBy(
        "identity"
    )
    leaks_df = matches_by_document.agg(
        F.sort_array(F.collect_set(F.struct(*_LEAK_FIELDS))).alias("leaks"),
        F.sort_array(F.collect_set(F.when(F.col("counts"), F.struct("item_id")))).alias(
            "items"
        ),
    )
    item_ids = F.coalesce("items.item_id", F.array())
    return (
        documents.select(document_identity())
        .join(leaks_df, "identity", "left")
        .select(
            "identity.doc_id",
            (F.size(item_ids) > 0).alias("contaminated"),
            item_ids.alias("item_ids"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    contaminated_keys_df = (
        _find_leak_matches(documents, benchmark, rules)
        .filter("counts")
        .select("identity")
        .distinct()
    )
    clean_df = wrap_with_identity(documents).join(
        materialize(contaminated_keys_df, "leaking"), "identity", "left_anti"
    )
    return clean_df.select("row.*")


def _find_leak_matches(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    require(
        0 < rules.gram_chars <= rules.least_chars <= rules.passage_chars,
        "gram_chars, least_chars and passage_chars must be positive and in rising order",
    )
    require(
        0 <= rules.edit_share < 0.5, "edit_share is at least 0 and less than a half"
    )
    require(rules.quote_words > 0, "quote_words must be positive")
    total_chars = F.sum(F.length("piece"))
    pieces_df, metrics = materialize_with_metrics(
        _pieces(benchmark, rules), "pieces", size=total_chars
    )
    num_blocks = max(
        ceil((metrics.get("size") or 0) / (rules.block_passages * rules.passage_chars)),
        1,
    )
    block_col = F.pmod(F.xxhash64(*pieces_df.columns), F.lit(num_blocks))
    texts_df = repartition_if_small(documents.select(document_identity(), text_bytes()))
    match_dfs = (
        materialize(
            _search_block(
                texts_df, pieces_df.filter(block_col == block_id).toArrow(), rules
            ),
            "leaks",
        )
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.union, match_dfs)


def _pieces(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Normalize benchmark items and split them into overlapping pieces.

    Each piece contains its passages in full, plus a character on each side for word boundaries.
    """

    def split_items(batches: Batches) -> Iterator[list]:
        folding_table = _folding()
        piece_length = _OFFSETS_PER_PIECE + rules.passage_chars
        for batch in iter_text_slices(batches):
            rows = []
            for item_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                codes = folding_table.take(
                    _to_code_points(text.decode(errors="replace"))
                )
                item = " ".join(_from_code_points(codes).split())
                num_offsets = max(len(item) - rules.least_chars + 1, 1) if item else 0
                starts = range(0, num_offsets, _OFFSETS_PER_PIECE)
                rows += [
                    (item_id, start, item[max(start - 1, 0) : start + piece_length])
                    for start in starts
                ]
            if rows:
                yield [list(column) for column in zip(*rows)]

    items_df = benchmark.select(F.col("item_id").cast("bigint"), text_bytes())
    return map_batches(items_df, split_items, _PIECE_SCHEMA).distinct()


class _BlockSearcher:
    """Searches texts for matches against one block of benchmark pieces."""

    def __init__(self, block: pa.Table, rules: LeakRules) -> None:
        pieces = block["piece"].to_pylist()
        self._offsets = block["offset"].to_numpy()
        self._item_ids = block["item_id"].combine_chunks()
        self._items = self._item_ids.dictionary_encode("encode").indices.to_numpy()
        self._is_short = np.array(
            [len(piece) < rules.least_chars for piece in pieces], bool
        )
        meets_min_bytes = np.array(
            [len(p.encode()) >= rules.telling_bytes for p in pieces], bool
        )
        self._counts = meets_min_bytes | ~self._is_short
        self._short, self._long = np.flatnonzero(self._is_short), np.flatnonzero(
            ~self._is_short
        )
        self._short_items = _ShortItemMatcher([pieces[piece] for piece in self._short])
        self._index = PassageIndex([pieces[piece] for piece in self._long], rules)
        self._folding, self._reach = (
            _folding(),
            rules.passage_chars + self._index.most_edits + 2,
        )

    def leaks(self, texts: list[bytes]) -> list:
        """Return leaks as columns: the index into ``texts``, then the remaining leak columns."""
        normalized = _NormalizedTexts(texts, self._folding, self._index.most_edits + 1)
        match_buffer = [np.empty((5, 0), np.int64)]
        num_pending = 0
        for slice_index, (codes, source_offsets) in enumerate(
            normalized.slices(self._reach)
        ):
            long_matches = self._index.matches(
                codes, normalized.repeats(codes, source_offsets, self._reach)
            )
            short_matches = self._short_items.matches(
                codes[: len(source_offsets)], is_first=not slice_index
            )
            for matches in chain(
                map(self._of_long, long_matches), map(self._of_short, short_matches)
            ):
                match_buffer.append(
                    _map_to_original_offsets(matches, source_offsets, normalized)
                )
                if (num_pending := num_pending + matches.shape[1]) > match_buffer[
                    0
                ].shape[1] + _BANDS_PER_BATCH:
                    match_buffer = [_select_best_matches(np.hstack(match_buffer))]
                    num_pending = 0
        rows, piece, *span_columns = self._spans(
            _select_best_matches(np.hstack(match_buffer))
        )
        return [
            rows,
            self._item_ids.take(piece),
            *span_columns,
            self._is_short[piece],
            self._counts[piece],
        ]

    def _of_long(self, matches: np.ndarray) -> np.ndarray:
        """Keep the matches at offsets their piece owns, encoding passages as piece and offset."""
        passage, *alignment = matches
        piece = self._long[self._index.pieces[passage]]
        offset = self._index.offsets[passage] - (self._offsets[piece] > 0)
        is_owned = (offset >= 0) & (offset < _OFFSETS_PER_PIECE)
        return np.stack([piece * _OFFSETS_PER_PIECE + offset, *alignment])[:, is_owned]

    def _of_short(self, matches: np.ndarray) -> np.ndarray:
        return np.vstack([self._short[matches[0]] * _OFFSETS_PER_PIECE, matches[1:]])

    def _spans(self, best_matches: np.ndarray) -> list[np.ndarray]:
        """Merge overlapping matches of the same item in the same text into spans.

        Returns each span's text index, piece, first and last passage, start, end and edits.
        """
        group_keys = (
            best_matches[0] << 32 | self._items[best_matches[1] // _OFFSETS_PER_PIECE]
        )
        order = np.lexsort((best_matches[2], group_keys))
        rows, passage, start, end, edits = best_matches[:, order]
        piece, offset = np.divmod(passage, _OFFSETS_PER_PIECE)
        offset += self._offsets[piece]
        group_base = np.unique(group_keys[order], return_inverse=True)[1] << 32
        prev_max_end = np.append(-1, np.maximum.accumulate(group_base + end))[:-1]
        span_starts = np.flatnonzero(group_base + start > prev_max_end)
        agg_min = np.minimum.reduceat
        agg_max = np.maximum.reduceat
        aggregations = (
            (agg_min, offset),
            (agg_max, offset),
            (agg_min, start),
            (agg_max, end),
            (agg_min, edits),
        )
        return [
            rows[span_starts],
            piece[span_starts],
            *(agg(values, span_starts) for agg, values in aggregations),
        ]


def _search_block(texts_df: DataFrame, block: pa.Table, rules: LeakRules) -> DataFrame:
    get_searcher = cache_per_worker(
        texts_df.sparkSession, lambda: _BlockSearcher(block, rules)
    )

    def search_batches(batches: Batches) -> Iterator[list]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            rows, *leak_columns = get_searcher().leaks(batch["text"].to_pylist())
            if len(rows):
                yield [batch["identity"].take(rows), *leak_columns]

    return map_batches(texts_df, search_batches, _LEAK_SCHEMA)


def _map_to_original_offsets(
    matches: np.ndarray, source_offsets: np.ndarray, normalized: _NormalizedTexts
) -> np.ndarray:
    """Return matches as rows (text index, passage, start, end, edits) in original text offsets."""
    passage, start, end, edits = matches
    first, middle, last = source_offsets.take(
        [start, (start + end) // 2, end - 1], mode="clip"
    )
    rows = find_segment_indices(middle, normalized.offsets)
    start = np.maximum(first - normalized.offsets[rows], 0)
    end = np.minimum(last + 1 - normalized.offsets[rows], normalized.lengths[rows])
    return np.stack([rows, passage, start, end, edits])


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the best match per text and passage: fewest edits, then earliest, then longest."""
    rows, passage, start, end, edits = matches
    order = np.lexsort((-end, start, edits))
    return matches[
        :, order[np.unique((rows << 32 | passage)[order], return_index=True)[1]]
    ]
