from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from crossdock.cli import main
from crossdock.llm import queries
from crossdock.llm.__main__ import JOBS
from crossdock.llm.decontamination import find_leaks
from crossdock.llm.mixing import plan_mix
from crossdock.storage import materialize
from tests.llm import plain


@pytest.fixture(scope="module")
def source(data_root) -> str:
    return str(data_root / "sf0.001")


def collect_stage_results(spark, docs_df, source) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, source), name)
        )
    assert [df.dtypes for df in results[:-1]] == [docs_df.dtypes] * 4
    return results


def ids(df) -> set:
    return {row.doc_id for row in df.collect()}


def count_packed_documents(sequences_df) -> Counter:
    chunk_keys = (zip(row.doc_ids, row.chunk_nos) for row in sequences_df.collect())
    return Counter(
        doc_id for pairs in chunk_keys for doc_id, chunk_no in pairs if chunk_no == 0
    )


def test_each_stage_consumes_previous_stage_output(spark, source):
    docs_df, benchmark_df = (
        queries.table(spark, source, name) for name in ("documents", "benchmark")
    )
    non_toxic_df, deduped_df, decontaminated_df, mixed_df, packed_df = (
        collect_stage_results(spark, docs_df, source)
    )
    assert (
        ids(docs_df)
        > ids(non_toxic_df)
        > ids(deduped_df)
        > ids(decontaminated_df)
        >= ids(mixed_df)
    )

    assert ids(non_toxic_df) == ids(
        queries.toxicity_scores(spark, source).filter("predicted = 0")
    )
    fingerprints = {
        row.doc_id: plain.compute_simhash(row.text) for row in non_toxic_df.collect()
    }
    assert ids(deduped_df) == set(
        plain.find_connected_components(fingerprints, 4).values()
    )
    assert ids(decontaminated_df) == ids(
        find_leaks(deduped_df, benchmark_df).filter("NOT contaminated")
    )

    word_counts = Counter()
    for row in mixed_df.collect():
        assert row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(plain.split_words(row.text))
    assert word_counts == Counter(
        dict(
            plan_mix(decontaminated_df, **queries.MIX_OPTIONS)[
                "doc_id", "taken"
            ].collect()
        )
    )
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert count_packed_documents(packed_df) == doc_counts
    assert count_packed_documents(corpus_pipeline.run(spark, source)) == doc_counts


def test_all_stages_handle_edge_case_rows(spark, documents, odd_rows, source):
    _, _, decontaminated_df, mixed_df, packed_df = collect_stage_results(
        spark, documents(odd_rows), source
    )
    assert {None, 1, -5} <= ids(decontaminated_df) and not {2, 3} & ids(
        decontaminated_df
    )
    assert count_packed_documents(packed_df) == Counter(
        row.doc_id for row in mixed_df.collect()
    )


def test_handles_empty_input(spark, documents, source):
    assert all(
        df.isEmpty() for df in collect_stage_results(spark, documents([]), source)
    )


def test_query_runs_from_cli(spark, source, out):
    assert main(["page_texts", "--source", source, "--save", str(out)], JOBS) == 0
    assert (
        spark.read.parquet(str(out)).count()
        == queries.table(spark, source, "pages").count()
    )
