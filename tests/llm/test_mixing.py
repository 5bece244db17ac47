from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from crossdock.errors import InvalidInputError
from crossdock.llm import queries
from crossdock.llm.mixing import mix_documents, plan_mix
from tests.llm import plain


def assert_valid_mix_plan(plan, rows):
    """Validate a plan built from ``(doc_id, text, source)`` rows with the production mix options."""
    doc_sizes = [
        (doc_id, len(plain.split_words(text)), source) for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.compute_mix_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5, 2
    )
    for source, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows), rel=1e-12
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_query_returns_valid_plan_on_sample(spark, sample, sample_rows):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample_rows("documents")
    ]
    assert_valid_mix_plan(queries.source_mix(spark, sample).collect(), rows)


def test_handles_edge_case_rows_and_sources(documents, odd_rows):
    sources = cycle(["empty", "", "\U0001f600", None, "～", "B", "a"])
    rows = [(*row, source) for row, source in zip(odd_rows, sources)] + [
        (9, None, "only nulls")
    ]
    assert_valid_mix_plan(
        plan_mix(documents(rows * 2), **queries.MIX_OPTIONS).collect(), rows * 2
    )


def test_prefix_sums_are_global_and_independent_of_partitioning(
    documents, prose, configure
):
    rows = [
        (doc_id, prose(doc_id % 9 + 1), "hot" if doc_id % 9 else "x")
        for doc_id in range(300)
    ]
    plan = plan_mix(documents(rows), **queries.MIX_OPTIONS).collect()
    hot_rows = sorted(
        (row for row in plan if row.source == "hot"), key=lambda row: row.words_before
    )
    assert [row.words_before for row in hot_rows] == [
        0,
        *accumulate(row.size for row in hot_rows),
    ][:-1]
    assert [row.doc_id for row in hot_rows] != sorted(row.doc_id for row in hot_rows)
    epochs = [row.taken / row.size for row in hot_rows]
    assert epochs == sorted(epochs, reverse=True)

    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert sorted(
        plan_mix(documents(rows[::-1]), **queries.MIX_OPTIONS).collect()
    ) == sorted(plan)


def test_mixed_documents_meet_word_budgets_exactly(documents, prose):
    rows = [
        (doc_id, f"\n{prose(7)}\t{prose(3)} ", "abc"[doc_id % 3])
        for doc_id in range(30)
    ]
    input_df = documents(rows)
    mixed_df = mix_documents(input_df, {"a": 7, "b": 1}, total_share=0.88, max_epochs=3)
    assert mixed_df.columns == input_df.columns
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    word_counts = Counter()
    for row in mixed_df.collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.size == "size"
        word_counts[row.source] += len(row.text.split())
    assert word_counts == {"a": 231, "b": 33}


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_mixed_documents_match_plan(
    documents, odd_rows, prose, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rows = [(*row, None) for row in odd_rows] + [(1, " ", "blank")]
    rows += [(doc_id, prose(doc_id % 7), f"s{doc_id % 5}") for doc_id in range(100)]
    # These sources' budgets end within a run of duplicate rows: one mid-document, one at a boundary.
    rows += [(8, prose(7), "within")] * 9 + [(9, prose(4), "between")] * 10
    rows += [(doc_id, prose(5), "runs") for doc_id in range(4)] * 6
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.split_words(text))
    options = {"weights": dict(sizes), "total_share": 1.4, "max_epochs": 2}

    expected = Counter(
        (row.doc_id, row.source, min(remaining, row.size))
        for row in plan_mix(documents(rows), **options).collect()
        for remaining in range(row.taken, 0, -max(row.size, 1))
    )
    mixed_rows = mix_documents(documents(rows), **options).collect()
    assert (
        Counter(
            (r.doc_id, r.source, len(plain.split_words(r.text))) for r in mixed_rows
        )
        == expected
    )
    assert expected[8, "within", 4] == 1 and expected[9, "between", 4] == 14


def test_handles_empty_input(documents):
    assert plan_mix(documents([]), **queries.MIX_OPTIONS).collect() == []
    assert mix_documents(documents([]), **queries.MIX_OPTIONS).collect() == []


@pytest.mark.parametrize("weights", [[], {"a": -1}])
def test_rejects_invalid_weights(documents, weights):
    with pytest.raises(InvalidInputError):
        plan_mix(documents([]), weights)
