"""Test word- and byte-level substring deduplication against brute-force window counting."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossdock.errors import InvalidInputError
from crossdock.llm import frames, queries, repeats, sql, suffix_arrays
from crossdock.llm.batches import ByteSequence, WordSequence
from crossdock.llm.repeats import WindowConfig
from crossdock.llm.suffix_arrays import (
    SuffixArrayIndex,
    remove_matches,
    remove_repeated_bytes,
)
from crossdock.llm.suffix_trees import remove_repeated_words, split_by_prefix
from crossdock.sources.literals import create_local_df
from tests.llm import plain


def expected_word_repeats(rows, window):
    texts = [tuple(plain.split_words(text)) for _, text in rows]
    return Counter(
        (
            doc_id,
            len(words),
            sum(flags),
            *plain.flags_to_spans(flags),
            " ".join(remaining_words),
        )
        for (doc_id, _), words, flags in zip(
            rows, texts, plain.flag_repeated_symbols(texts, window)
        )
        for remaining_words in [plain.drop_flagged(words, flags)]
    )


def expected_byte_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    return Counter(
        (
            doc_id,
            len(text),
            sum(flags),
            *plain.flags_to_spans(flags),
            bytes(plain.drop_flagged(text, flags)),
        )
        for (doc_id, _), text, flags in zip(
            rows, texts, plain.flag_repeated_symbols(texts, window)
        )
    )


def collect_repeats(result_df):
    return Counter(
        (*row[:3], *map(tuple, row.spans), row[-1]) for row in result_df.collect()
    )


def make_overlapping_repeats(seed: int) -> list[tuple]:
    """Generate small-vocabulary texts with overlapping, nested and periodic repeats of all lengths."""
    rng = random.Random(seed)
    sizes = [rng.randrange(200) for _ in range(60)]
    texts = [
        " ".join(rng.choices(["a", "b", "é"], [6, 3, 1], k=size)) for size in sizes
    ]
    return list(
        enumerate([*texts, "a " * 300, "a b " * 90, texts[0], texts[0], texts[0]])
    )


def make_docs_with_hot_passage(prose) -> list[tuple]:
    passage = prose(45)
    return [
        (doc_id, f"{prose(doc_id % 30)} {passage} {prose(20)}") for doc_id in range(90)
    ]


@pytest.mark.parametrize(("window", "group_suffixes"), [(12, 1000), (12, 3), (1, 1000)])
def test_word_dedup_handles_overlapping_repeats(documents, window, group_suffixes):
    rows = make_overlapping_repeats(window)
    result_df = remove_repeated_words(
        documents(rows), window, group_suffixes=group_suffixes
    )
    assert collect_repeats(result_df) == expected_word_repeats(rows, window)


@pytest.mark.parametrize(("window", "slice_bytes"), [(12, 1), (12, 90), (1, 40)])
def test_word_dedup_is_independent_of_slice_size(documents, prose, window, slice_bytes):
    passage = prose(40)
    rows = [
        *make_overlapping_repeats(window)[-25:],
        (-1, " " * 500),
        (-2, None),
        (-3, prose(300)),
    ]
    rows.append((-4, f"{passage}{' ' * 300}{prose(30)} {'x' * 900}\n{passage} "))
    result_df = remove_repeated_words(documents(rows), window, slice_bytes=slice_bytes)
    assert collect_repeats(result_df) == expected_word_repeats(rows, window)


@pytest.mark.parametrize(
    ("window", "batches", "group"), [(25, 3, 1000), (25, 1, 3), (1, 2, 1000)]
)
def test_byte_dedup_handles_overlapping_repeats(documents, window, batches, group):
    rows = make_overlapping_repeats(window)
    result_df = remove_repeated_bytes(
        documents(rows), window, batches=batches, group_suffixes=group
    )
    assert collect_repeats(result_df) == expected_byte_repeats(rows, window)


def test_word_dedup_handles_edge_case_rows_and_skew(documents, odd_rows, prose):
    rows = odd_rows + make_docs_with_hot_passage(prose)
    result_df = remove_repeated_words(documents(rows), group_suffixes=20)
    assert collect_repeats(result_df) == expected_word_repeats(rows, 35)


def test_byte_dedup_handles_edge_case_rows_and_skew(documents, odd_rows, prose):
    rows = odd_rows + make_docs_with_hot_passage(prose)
    result_df = remove_repeated_bytes(documents(rows), batches=2, group_suffixes=20)
    assert collect_repeats(result_df) == expected_byte_repeats(rows, 200)


def test_repeat_must_span_full_window_within_one_document(documents, prose):
    full_window, partial_window = prose(35), prose(34)
    halves = full_window.split()[:20], full_window.split()[20:]
    rows = [
        (1, full_window),
        (2, f"x\n{full_window}\ty"),
        (3, f"{partial_window} a"),
        (4, f"{partial_window} b"),
    ]
    rows += [(5, " ".join(halves[0])), (6, " ".join(halves[1]))]
    result_df = remove_repeated_words(documents(rows)).select("doc_id", "n_removed")
    assert dict(result_df.collect()) == {1: 35, 2: 35, 3: 0, 4: 0, 5: 0, 6: 0}


def test_long_words_are_compared_without_truncation(documents):
    long_prefix = "x" * 100_000
    rows = [
        (1, f"a {long_prefix}1 b c"),
        (2, f"a {long_prefix}1 b d"),
        (3, f"a {long_prefix}2 b e"),
    ]
    assert collect_repeats(
        remove_repeated_words(documents(rows), 3)
    ) == expected_word_repeats(rows, 3)


def test_handles_empty_input(documents):
    assert remove_repeated_words(documents([])).collect() == []
    assert remove_repeated_bytes(documents([]), batches=2).collect() == []


def test_word_query_matches_duckdb_on_sample(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.execute(sql.REPEATED_WORD_REMOVAL_SQL).fetchall()
    assert sorted(queries.repeated_word_removal(spark, sample).collect()) == sorted(
        expected
    )


def test_byte_query_matches_reference_on_sample(spark, sample, sample_rows):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    deduped_rows = expected_byte_repeats(rows, 200)
    expected = {
        (*row[:3], len(row) - 4, sha256(row[-1]).hexdigest()) for row in deduped_rows
    }
    assert set(queries.repeated_byte_removal(spark, sample).collect()) == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=60), max_size=4),
    st.integers(1, 9),
    st.integers(0, 9),
)
def test_text_anchors_equal_union_of_window_anchors(texts, prefix_length, extra_length):
    config = WindowConfig(ByteSequence, prefix_length + extra_length, prefix_length)

    def find_anchors(batch):
        sequence = ByteSequence([text.encode() for text in batch])
        return [
            pos
            for chunk in repeats.iter_anchors(
                sequence.symbols(), sequence.offsets, config
            )
            for pos in chunk
        ]

    expected = {
        text_offset + start + find_anchors([text[start : start + config.window]])[0]
        for text, text_offset in zip(texts, np.cumsum([0, *map(len, texts)]))
        for start in range(len(text) - config.window + 1)
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(repeats, "_WINDOWS_AT_ONCE", 7)
        assert find_anchors(texts) == sorted(expected)


def test_extends_prefixes_only_for_oversized_groups(spark):
    suffixes = [f"of the {n} end" for n in range(9)] + [
        "of a b c",
        "of a d e",
        "to b",
        "to c",
    ]
    suffixes_df = create_local_df(
        spark, [(text.encode(),) for text in suffixes], "suffix binary"
    )
    groups_df, counted_groups = split_by_prefix(
        suffixes_df, WindowConfig(WordSequence, 10, 4), limit=3
    )
    assert counted_groups == []
    assert sorted(Counter(row.group for row in groups_df.collect()).values()) == [
        1
    ] * 9 + [2, 2]


def test_index_merges_equal_size_levels_and_resumes_when_reopened(
    spark, documents, prose, out
):
    texts = [prose(30) for _ in range(5)]
    rows = list(enumerate([*texts[:4], f"{texts[4]} {texts[1]}"]))
    index = SuffixArrayIndex(spark, str(out), 100, buckets=2)
    level_sizes = []
    for row in rows[:4]:
        index.add(documents([row]))
        level_sizes.append(sorted(index.levels()))
    assert level_sizes == [[1], [2], [1, 2], [4]]
    assert index.matches().isEmpty()
    assert len(list(out.glob("*/levels/*"))) == 1

    reopened = SuffixArrayIndex(spark, str(out), 100, buckets=2)
    matches_df = reopened.add(documents(rows[4:]))
    assert sorted(reopened.levels()) == [1, 4]
    assert collect_repeats(
        remove_matches(documents(rows), matches_df, 100)
    ) == expected_byte_repeats(rows, 100)
    assert spark.catalog.listTables() == []

    with frames.settings(spark, suffix_arrays._ORDERED_SCAN_CONF):
        merged_df = suffix_arrays._merge_suffix_arrays(
            *map(reopened._open, reopened.levels().values())
        )
        plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    with pytest.raises(InvalidInputError, match="something else"):
        SuffixArrayIndex(spark, str(out), 200, buckets=2)


def test_last_batch_is_matched_without_merging_levels(spark, documents, prose, out):
    index = SuffixArrayIndex(spark, str(out), 100, buckets=2)
    batch_df = documents([(1, prose(60))])
    index.add(batch_df)
    assert not index.add(batch_df, is_last=True).isEmpty()
    assert not list(out.glob("*/levels/*"))
    with pytest.raises(InvalidInputError, match="last batch"):
        index.add(batch_df)
