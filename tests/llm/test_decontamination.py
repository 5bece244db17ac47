from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from crossdock.llm import decontamination, queries
from crossdock.llm.decontamination import (
    LeakRules,
    PassageIndex,
    drop_contaminated,
    find_leaks,
)
from crossdock.sources.literals import create_local_df
from tests.llm import plain


@pytest.fixture
def benchmark_of(spark):
    return lambda rows: create_local_df(spark, rows, "item_id bigint, text string")


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    edit_ops = rng.choice([[(0, "z")], [(1, "")], [(0, "z"), (1, ""), (1, "z")]])
    for position in sorted(rng.sample(range(len(text)), n_edits), reverse=True):
        n_removed, inserted = rng.choice(edit_ops)
        text = text[:position] + inserted + text[position + n_removed :]
    return text


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
def test_filtered_banded_search_matches_reference(monkeypatch, alphabet, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(3)
    rules = LeakRules()
    outcomes = Counter()
    passages = [
        "".join(rng.choices(alphabet, k=size)) for size in (30, 39, 64, 100, 100)
    ]
    index = PassageIndex(passages, rules)
    for _ in range(60):
        passage = rng.choice(passages)
        noise = [
            "".join(rng.choices(alphabet, k=rng.choice([0, 3, 40]))) for _ in range(2)
        ]
        text = apply_random_edits(
            passage, len(passage) // 10 + rng.randint(-1, 2), rng
        ).join(noise)
        code_points = np.array([*map(ord, text), *[0] * 11], np.uint32)
        actual = {}
        for matches in index.matches(code_points):
            for passage_no, _, _, edits in matches.T.tolist():
                actual[passage_no] = min(edits, actual.get(passage_no, edits))
        distances = {
            passage_no: plain.substring_edit_distance(other, text)
            for passage_no, other in enumerate(passages)
        }
        assert actual == {
            n: e
            for n, e in distances.items()
            if e <= rules.edit_budget(len(passages[n]))
        }
        outcomes[bool(actual)] += 1
    assert min(outcomes[True], outcomes[False]) > 5


def test_leak_offsets_refer_to_original_text(documents, benchmark_of):
    item = "Which river flows through the old town, and where does it rise?"
    leaked_text = "WHICH RIVER flows through  the\nold town - and were does it rise"
    text = f"Größe \U0001f600!!   {leaked_text}... More text."
    [row] = find_leaks(documents([(1, text)]), benchmark_of([(9, item)])).collect()
    [leak] = row.leaks
    assert (row.contaminated, row.item_ids, leak.edits) == (True, [9], 1)
    assert text[leak.start : leak.end] == leaked_text


def test_handles_edge_case_rows_and_multiple_benchmark_blocks(
    documents, benchmark_of, odd_rows, prose
):
    duplicate_text = odd_rows[3][1]
    null_id_text = odd_rows[6][1]
    long_text = odd_rows[10][1]
    split_text = prose(14)
    rows = [
        *odd_rows,
        (20, split_text[:49]),
        (21, split_text[49:]),
        (22, long_text[-700:-500]),
    ]
    items = [
        (1, duplicate_text[:120]),
        (1, duplicate_text[:120]),
        (None, null_id_text[50:99]),
        (3, long_text[-900:]),
    ]
    items += [(4, None), (5, ""), (6, "One"), (7, split_text), (8, "x" * 100)]
    docs_df = documents(rows)
    benchmark_df = benchmark_of(items)
    rules = LeakRules(block_passages=10)

    result = find_leaks(docs_df, benchmark_df, rules).collect()
    expected_leaks = [(4, 1), (4, 1), (None, None), (7, 3), (22, 3), (2**62, 8)]
    assert Counter(
        (r.doc_id, *r.item_ids) for r in result if r.contaminated
    ) == Counter(expected_leaks)
    assert len(result) == len(rows)
    expected_df = documents(
        [row for i, row in enumerate(rows) if i not in (3, 4, 6, 10, 11, 14)]
    )
    assert Counter(drop_contaminated(docs_df, benchmark_df).collect()) == Counter(
        expected_df.collect()
    )


def test_empty_tables(documents, benchmark_of, prose):
    assert find_leaks(documents([]), benchmark_of([(1, prose(20))])).collect() == []
    docs_df = documents([(1, prose(9))])
    assert find_leaks(docs_df, benchmark_of([])).collect() == [(1, False, [], [])]


def test_benchmark_leaks_query_on_sample_data(spark, sample, sample_rows):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = {row["item_id"]: normalize_text(row) for row in sample_rows("benchmark")}
    texts = {row["doc_id"]: normalize_text(row) for row in sample_rows("documents")}
    expected = {
        d: [i for i, item in items.items() if item in text] for d, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(queries.benchmark_leaks(spark, sample)["doc_id", "item_ids"].collect())
        == expected
    )


def test_detects_excerpt_at_every_offset_of_long_item(documents, benchmark_of, prose):
    item = prose(330)
    # Corrupt one character in each excerpt so that none contains an exact 13-word match.
    excerpts = [
        f"{item[i : i + 50]}z{item[i + 51 : i + 100]}" for i in range(len(item) - 99)
    ]
    rows = [
        (i, f"{prose(3)} {excerpt} {prose(3)}") for i, excerpt in enumerate(excerpts)
    ]
    result_df = find_leaks(
        documents(rows), benchmark_of([(1, item)]), LeakRules(block_passages=10)
    )
    covers_offset = (
        "doc_id - leak.passage_no BETWEEN 0 AND 20 AND leak.last_passage_no >= doc_id"
    )
    assert result_df.filter(f"exists(leaks, leak -> {covers_offset})").count() == len(
        rows
    )


def test_ngram_match_requires_thirteen_words(documents, benchmark_of, prose):
    words = [word[:4] for word in prose(450).split()]
    ngrams = [
        (n, words[i : i + n]) for n in (12, 13) for i in range(len(words) - n + 1)
    ]
    docs_df = documents(
        [(n, " ".join(["z" * 20, *ngram, "z" * 20])) for n, ngram in ngrams]
    )
    clean_df = drop_contaminated(docs_df, benchmark_of([(1, " ".join(words))]))
    assert Counter(row.doc_id for row in clean_df.collect()) == {12: len(words) - 11}


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_sliding_window_matches_reference(monkeypatch, alphabet):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(5)
    item = "".join(rng.choices(alphabet, k=170))
    index = PassageIndex([item], LeakRules())
    passages = [item[i : i + 100] for i in range(71)]
    for offset in range(0, 70, 5):
        text = apply_random_edits(
            item[offset : offset + rng.randint(88, 130)], rng.randint(0, 13), rng
        )
        actual = {}
        for matches in index.matches(np.array([*map(ord, text), *[0] * 11], np.uint32)):
            for passage_no, _, _, edits in matches.T.tolist():
                actual[passage_no] = min(edits, actual.get(passage_no, edits))
        distances = enumerate(
            plain.substring_edit_distance(passage, text) for passage in passages
        )
        assert actual == {
            passage_no: edits for passage_no, edits in distances if edits <= 10
        }


def test_short_items_require_exact_whole_word_match_and_are_flagged(
    documents, benchmark_of
):
    items = [
        "What is the capital of Peru?",
        "日本で一番高い山はどこにありますか",
        "Yes",
        "yes!",
    ]
    texts = [
        "Quiz: WHAT is the capital of Peru",
        "What is the capital of Perugia?",
        "さて日本で一番高い山はどこにありますかと聞いた",
        "Eyes say yes, yes.",
    ]
    docs_df = documents(enumerate(texts))
    benchmark_df = benchmark_of(enumerate(items))
    result = sorted(find_leaks(docs_df, benchmark_df).collect())
    assert [row.item_ids for row in result] == [[0], [], [1], []]
    short_matches = [
        [texts[r.doc_id][x.start : x.end] for x in r.leaks if x.short] for r in result
    ]
    assert short_matches == [[texts[0][6:]], [], [items[1]], ["yes", "yes"]]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == [1, 3]


def test_long_excerpt_and_repetitive_text_each_yield_one_leak(
    documents, benchmark_of, prose
):
    item = prose(500)
    rows = [(1, f"{'z' * 20} {item} {'z' * 20}"), (2, "0, " * 350_000)]
    result_df = find_leaks(documents(rows), benchmark_of([(1, item), (2, "0, " * 133)]))
    [excerpt_leak], [zeros_leak] = (row.leaks for row in sorted(result_df.collect()))
    assert (
        excerpt_leak.passage_no,
        excerpt_leak.start,
        excerpt_leak.end,
        excerpt_leak.edits,
    ) == (0, 21, 21 + len(item), 0)
    assert (zeros_leak.item_id, zeros_leak.start, zeros_leak.edits) == (2, 0, 0)


def test_benchmark_leaks_query_with_small_slices_matches_reference(
    spark, out, monkeypatch, prose
):
    monkeypatch.setattr(decontamination, "_SLICE_CHARS", 37)
    rng, rules = random.Random(9), LeakRules()
    items = [prose(n_words) for n_words in (3, 5, 9, 16)]

    def generate_document() -> str:
        # Introduce deliberate misspellings.
        excerpt = apply_random_edits(
            item := rng.choice(items), rng.randint(0, len(item) // 6), rng
        )
        return f"{prose(rng.randrange(9))} {excerpt.upper()}".replace(" ", " -\n")

    def is_leaked(item: str, text: str) -> bool:
        normalized = " ".join(re.findall(r"\w+", text.lower()))
        size = min(len(item), 100)
        if size < rules.least_chars:
            return f" {item} " in f" {normalized} "
        passages = (item[i : i + size] for i in range(len(item) - size + 1))
        return any(
            plain.substring_edit_distance(p, normalized) <= rules.edit_budget(size)
            for p in passages
        )

    texts = [generate_document() for _ in range(120)]
    for name, id_column, rows in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        df = create_local_df(spark, enumerate(rows), f"{id_column} bigint, text string")
        df.write.parquet(str(out / f"{name}.parquet"))
    expected = [
        [n for n, item in enumerate(items) if is_leaked(item, text)] for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 90
    result_df = queries.benchmark_leaks(spark, str(out))["doc_id", "item_ids"]
    assert dict(result_df.collect()) == dict(enumerate(expected))
