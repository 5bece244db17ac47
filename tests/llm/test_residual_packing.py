"""Test that hierarchical bin packing places every token exactly once with few excess sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crossdock.errors import InvalidInputError
from crossdock.llm import queries, residual_packing
from crossdock.llm.residual_packing import best_fit, pack_pieces
from crossdock.llm.tokenizing import read_tokenizer
from tests.llm.test_tokens import BYTE_BPE, library

EOS_TOKEN_ID = 2


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + size <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += size
        else:
            bin_loads.append(size)
    return bin_loads


def reference_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*library(BYTE_BPE)(text or ""), EOS_TOKEN_ID]
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            pieces.append((doc_id, piece_index, start, end - start, token_bytes))
    return pieces


def validate_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    sequence_lengths = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total_length <= capacity
        sequence_lengths.append(total_length)
    return sequence_lengths


def collect_packed_pieces(documents, capacity: int, **options) -> list:
    tokenizer = read_tokenizer(BYTE_BPE)
    return pack_pieces(
        documents, tokenizer, capacity=capacity, end_id=EOS_TOKEN_ID, **options
    ).collect()


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_linear_scan(sizes):
    bin_ids, offsets, bin_loads = best_fit(sizes, 20)
    assert sorted(bin_loads[np.unique(bin_ids)]) == sorted(
        reference_best_fit(sizes, 20)
    )
    assert all(offsets + sizes <= bin_loads) and not offsets[bin_ids].any()


def test_preserves_all_tokens_for_edge_case_rows(documents, odd_rows):
    rows = [*odd_rows, (8, " a" * 63), (9, " a" * 64), (10, " a" * 127)]
    pieces = collect_packed_pieces(documents(rows), 64, pool_items=3)
    assert Counter(piece[:5] for piece in pieces) == Counter(reference_pieces(rows, 64))
    validate_sequence_lengths(pieces, 64)


def test_handles_empty_input_and_rejects_invalid_fan_in(documents):
    assert collect_packed_pieces(documents([]), 8) == []
    with pytest.raises(InvalidInputError):
        collect_packed_pieces(documents([]), 8, fan_in=1)


@pytest.fixture
def in_leaves(documents, monkeypatch):
    """Return a factory for documents with the given token counts and number of leaf partitions."""
    monkeypatch.setattr(residual_packing, "_as_leaves", lambda df, _: df)

    def make_documents(sizes: list[int], leaves: int):
        rows = [(doc_id, " a" * (size - 1)) for doc_id, size in enumerate(sizes)]
        return documents(rows).repartitionByRange(leaves, "doc_id")

    return make_documents


def test_underfull_bins_are_merged_on_every_level(in_leaves):
    pieces = collect_packed_pieces(in_leaves([4] * 8, leaves=8), 32, fan_in=2)
    assert validate_sequence_lengths(pieces, 32) == [32]


def test_nearly_full_bins_are_finalised_in_leaf_partition(in_leaves):
    docs_df = in_leaves([30, 2], leaves=2)
    assert sorted(
        validate_sequence_lengths(
            collect_packed_pieces(docs_df, 32, nearly_full=0.9), 32
        )
    ) == [2, 30]
    assert validate_sequence_lengths(
        collect_packed_pieces(docs_df, 32, nearly_full=1), 32
    ) == [32]


def test_oversized_nodes_are_split_without_losing_tokens(in_leaves):
    rng = random.Random(3)
    sizes = [rng.choice([40, rng.randint(1, 64)]) for _ in range(600)]
    sequence_lengths = validate_sequence_lengths(
        collect_packed_pieces(in_leaves(sizes, leaves=5), 64, pool_items=50, fan_in=3),
        64,
    )
    assert sum(sequence_lengths) == sum(sizes)
    assert len(sequence_lengths) <= 1.03 * len(reference_best_fit(sizes, 64))


def test_sample_packing_is_as_efficient_as_global_best_fit(spark, sample, sample_rows):
    pieces = queries.packed_pieces(spark, sample).collect()
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert len(validate_sequence_lengths(pieces, 1024)) <= len(
        reference_best_fit([p[3] for p in expected], 1024)
    )
