"""Utilities for viewing Arrow batches as flat NumPy arrays and slicing them to bound task memory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SLICE_BYTES = 1 << 20

_WORD_END = re.compile(rb"\s|\Z")

# 2**64 divided by the golden ratio. Multiplying by it mixes all input bits into the high bits.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_segment_indices(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position in ``places``."""
    return np.searchsorted(offsets, places, side="right") - 1


def iter_weighted_ranges(weights: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with total weight below ``most``, excluding the last item."""
    range_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // most, prepend=-1)
    )
    return pairwise([*range_starts.tolist(), len(weights)])


def iter_text_ranges(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    return iter_weighted_ranges(pc.binary_length(texts).to_numpy(), size)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text``."""
    for batch in batches:
        for start, end in iter_text_ranges(batch["text"], size):
            yield batch[start:end]


def iter_window_slices(
    texts: list[bytes], width: int, stride: int = 1
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield ``(indices, texts)`` pairs: all short texts together, then each long text in chunks.

    Sliding windows span ``width`` words and start every ``stride`` words, until one reaches the end
    of the text. Chunks overlap so that together they produce exactly the full text's windows.
    """
    is_long = np.array([len(text) > SLICE_BYTES for text in texts], bool)
    if len(short_indices := np.flatnonzero(~is_long)):
        yield short_indices, [texts[index] for index in short_indices]
    for index in np.flatnonzero(is_long):
        text, start, words = texts[index], 0, []
        while start < len(text):
            end = _WORD_END.search(text, start + SLICE_BYTES).start()
            words = words + text[start:end].split()
            start = end
            if (num_windows := -((width - len(words)) // stride)) > 0:
                yield index[None], [
                    b" ".join(words[: (num_windows - 1) * stride + width])
                ]
                words = words[num_windows * stride :]
        yield index[None], [b" ".join(words)]


def iter_word_chunks(
    text: bytes, overlap: int, size: int
) -> Iterator[tuple[int, list[bytes], bool]]:
    """Split a text into word chunks of about ``size`` bytes that overlap by ``overlap`` words.

    Yields ``(first_word_index, words, is_last)``. The first word index is strictly increasing.
    """
    start, first_word_index, words = 0, 0, []
    while len(text) - start > size:
        end = _WORD_END.search(text, start + size).start()
        words = words + text[start:end].split()
        start = end
        if (num_consumed := len(words) - overlap) > 0:
            yield first_word_index, words, False
            words = words[num_consumed:]
            first_word_index = first_word_index + num_consumed
    yield first_word_index, words + text[start:].split(), True


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' bytes and the offsets of the values within it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_values(values: Iterable[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, values), np.uint64)


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` symbols by repeated doubling. The high bits are best mixed."""
    hashes = symbols.astype(np.uint64)
    span = 1
    multiplier = _GOLDEN_RATIO_64
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
        span = span + step
        multiplier = multiplier * multiplier % 2**64
    return hashes * np.uint64(_GOLDEN_RATIO_64)


class ByteSequence:
    """Texts concatenated into one byte sequence, with text ``i`` starting at ``offsets[i]``."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])

    def symbols(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


class WordSequence:
    """Texts concatenated into one word sequence, split on ASCII whitespace (space, bytes 9-13).

    In ``data``, each word is followed by a single space and word ``i`` begins at ``starts[i]``.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self._spaced = ByteSequence([b" ".join([*text.split(), b""]) for text in texts])
        self.data = self._spaced.data
        self.starts = np.append(
            0, np.flatnonzero(self._spaced.symbols() == ord(" ")) + 1
        )
        self.offsets = np.searchsorted(self.starts, self._spaced.offsets)

    def numbered(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words into indices and a vocabulary that keeps trailing spaces."""
        encoded = build_binary_array(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(False).tolist()

    def symbols(self) -> np.ndarray:
        return self.numbered()[0]

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        byte_starts = self.starts[starts]
        return self._spaced.runs(
            byte_starts, np.maximum(self.starts[ends] - 1, byte_starts)
        )
