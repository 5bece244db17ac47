"""Test token counts and packed sequences against the reference tokenizer libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossdock.errors import InvalidInputError
from crossdock.llm import queries
from crossdock.llm.packing import (
    sequences_to_matrix,
    best_fit_decreasing,
    write_packed_sequences,
)
from crossdock.llm.token_counts import TokenCountCache, count_tokens
from crossdock.llm.tokenizing import read_tokenizer

BYTE_BPE = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EOS_TOKEN_ID = 50256


@cache
def library(name: str, special_as_text: bool = False):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    if name == RANKS:
        return library(BYTE_BPE, True)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str):
    return read_tokenizer(name).encoder()


def encoded(name: str, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder(name).encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


FRAGMENTS = [*"  \n\xa0 　\x1cä7.", "the", "'s", "<|endoftext|>"]


@pytest.mark.parametrize("name", [BYTE_BPE, RANKS, WORD_BPE, PIECES])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_encoders_match_reference_token_ids(name, texts):
    assert encoded(name, texts) == [library(name)(text) for text in texts]


@pytest.mark.parametrize("run", ["a", " ", "\n"])
def test_tiktoken_encoder_handles_very_long_character_runs(run):
    text = f"Before{run * 1_100_000}after"
    assert encoded(RANKS, [text]) == [library(RANKS)(text)]


@pytest.mark.parametrize("name", [BYTE_BPE, RANKS])
@pytest.mark.parametrize("run", [" ", "\n", "\n\xa0 ", "\x1c"])
def test_long_whitespace_encoding_matches_reference(name, run):
    sizes = (1023, 1024, 1025, 65_535, 65_536, 65_537, 131_072)
    texts = [
        f"a{(run * size)[:size]}{suffix}" for size in sizes for suffix in ("word", "")
    ]
    texts.append("".join(texts))
    assert encoded(name, texts) == [library(name)(text) for text in texts]


def test_unicode_tokenization_matches_reference():
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [f"a{character}'s 1{character}'t" for character in map(chr, code_points)]
    assert encoded(BYTE_BPE, texts) == [library(BYTE_BPE)(text) for text in texts]


def test_slicing_long_text_preserves_token_ids(prose):
    text = f"{prose(2000)} " * 90 + "<|endoftext|> \U00011f04" + f" {prose(2000)}" * 90
    assert encoded(BYTE_BPE, [text]) == [library(BYTE_BPE)(text)]


def test_counts_tokens_for_edge_case_rows(documents, odd_rows, out):
    result_df = count_tokens(documents(odd_rows), read_tokenizer(BYTE_BPE), str(out))
    texts = [(doc_id, text or "") for doc_id, text in odd_rows]
    expected = [
        (doc_id, len(text.encode()), len(library(BYTE_BPE)(text)), False)
        for doc_id, text in texts
    ]
    assert Counter(result_df.collect()) == Counter(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, documents, out):
    tokenizer = read_tokenizer(BYTE_BPE)

    def get_cache_hits(rows, tokenizer_file=tokenizer):
        return dict(
            count_tokens(documents(rows), tokenizer_file, str(out))[
                "doc_id", "cached"
            ].collect()
        )

    assert get_cache_hits([(1, "one"), (2, "one"), (3, None)]) == {
        1: False,
        2: False,
        3: False,
    }
    assert get_cache_hits([(4, "one"), (5, "two"), (6, "")]) == {
        4: True,
        5: False,
        6: True,
    }
    assert get_cache_hits([(7, "two")]) == {7: True}
    assert TokenCountCache(spark, str(out), tokenizer).counts().count() == 3
    assert len(list(out.glob("*/batch=*"))) == 2
    assert get_cache_hits([(1, "one")], read_tokenizer(PIECES)) == {1: False}


def test_cache_hit_returns_stored_count_despite_duplicate_entries(
    spark, documents, out
):
    tokenizer = read_tokenizer(BYTE_BPE)
    digest = F.unhex(F.sha2(F.lit("one"), 256)).alias("digest")
    entries_df = spark.range(2).select(
        digest, F.lit(99).cast("bigint").alias("n_tokens")
    )
    TokenCountCache(spark, str(out), tokenizer).append(entries_df)
    result_df = count_tokens(
        documents([(1, " one ")]), tokenizer, str(out), normalise=F.trim
    )
    assert result_df.collect() == [(1, 3, 99, True)]


def test_handles_empty_input(documents, tmp_path):
    tokenizer = read_tokenizer(RANKS)
    assert (
        count_tokens(documents([]), tokenizer, str(tmp_path / "cache")).collect() == []
    )
    assert (
        write_packed_sequences(
            documents([]), tokenizer, str(tmp_path / "packed")
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ["missing.json", "README.md"])
def test_rejects_missing_or_unsupported_tokenizer_files(name):
    with pytest.raises(InvalidInputError):
        read_tokenizer(name)


def test_count_query_matches_reference_on_sample(spark, sample, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    counts = {doc_id: len(library(BYTE_BPE)(text)) for doc_id, text in texts.items()}
    expected = {
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    }
    assert set(queries.token_counts(spark, sample).collect()) == expected


@given(st.integers(1, 33), st.lists(st.integers(0, 100), max_size=60))
def test_best_fit_decreasing_matches_linear_scan(capacity, raw_sizes):
    sizes = [raw_size % capacity + 1 for raw_size in raw_sizes]
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        free = min((free for free in free_capacities if free >= size), default=None)
        free_capacities.remove(free) if free else None
        free_capacities.append((free or capacity) - size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert sorted(
        capacity - sum(sizes[i] for i in bin_items) for bin_items in bins
    ) == sorted(free_capacities)


def validate_and_collect_segments(table: pa.Table, end_id: int) -> Counter:
    """Validate padding and position IDs, then count each ``(doc_id, chunk_no, *ids)`` segment."""
    segments = Counter()
    matrices = (
        sequences_to_matrix(table).tolist(),
        sequences_to_matrix(table, "position_ids").tolist(),
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        assert len(ids) == len(positions) == row["length"] >= row["n_tokens"]
        assert set(ids[row["n_tokens"] :]) <= {end_id} and not any(
            positions[row["n_tokens"] :]
        )
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        chunk_keys = zip(row["doc_ids"], row["chunk_nos"], strict=True)
        for chunk_key, (start, end) in zip(
            chunk_keys, pairwise(row["cu_seqlens"]), strict=True
        ):
            assert positions[start:end] == list(range(end - start))
            segments[*chunk_key, *ids[start:end]] += 1
    return segments


@pytest.mark.parametrize(("name", "end_id"), [(RANKS, EOS_TOKEN_ID), (PIECES, 70_000)])
def test_packing_preserves_all_tokens_for_edge_case_rows(
    documents, odd_rows, out, name, end_id
):
    options = {"length": 64, "end_id": end_id, "pool_tokens": 20_000}
    write_packed_sequences(
        documents(odd_rows), read_tokenizer(name), str(out), **options
    )
    expected = Counter(
        (doc_id, start // 64, *ids[start : start + 64])
        for doc_id, text in odd_rows
        for ids in [[*library(name)(text or ""), end_id]]
        for start in range(0, len(ids), 64)
    )
    assert validate_and_collect_segments(pq.read_table(out), end_id) == expected


def test_packed_sample_round_trips_with_little_padding(spark, sample, sample_rows):
    table = queries.packed_sequences(spark, sample).toArrow()
    ids_by_doc = defaultdict(list)
    for doc_id, _, *ids in sorted(validate_and_collect_segments(table, EOS_TOKEN_ID)):
        ids_by_doc[doc_id] += ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    assert np.mean(table["n_tokens"]) > 0.98 * queries.SEQUENCE_LENGTH
    assert len(set(table["sequence_id"].to_pylist())) == len(table)
