from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossdock.llm import batches, queries, simhash
from crossdock.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    compute_fingerprints,
    simhash_components,
)
from crossdock.sources.literals import create_local_df
from tests.llm import plain


@settings(deadline=None)
@given(st.lists(st.text("aAÄä \n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=5))
@pytest.mark.parametrize("slice_bytes", [3, batches.SLICE_BYTES])
def test_fingerprints_match_reference_simhash(slice_bytes, texts):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
        actual = compute_fingerprints([text.encode() for text in texts], 4).view(
            np.uint64
        )
    assert actual.tolist() == [plain.compute_simhash(text) for text in texts]


def components_from_edges(fingerprints, edges) -> dict[int, int]:
    components = {value: {value} for value in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {value: min(component) for value, component in components.items()}


@pytest.mark.parametrize(("radius", "tile_rows"), [(4, 1000), (4, 3), (7, 5), (0, 5)])
def test_tiling_preserves_connected_components(spark, radius, tile_rows):
    rng = random.Random(radius)
    fingerprints = {0, -1, 15, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            for bit in rng.sample(range(64), rng.choice([1, radius, radius + 1])):
                value ^= 1 << bit
            fingerprints.add(value - 2**63)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_fingerprint_edges(fingerprints_df, radius, tile_rows).collect()
    assert components_from_edges(
        fingerprints, edges
    ) == plain.find_connected_components({v: v for v in fingerprints}, radius)


@pytest.mark.parametrize("radius", [0, 1, 4, 9, 64])
@pytest.mark.parametrize("parts", [(), (np.uint16,), (np.uint16, np.uint8)])
def test_subdividing_tiles_finds_each_near_pair_once(radius, parts):
    rng, fingerprints = random.Random(radius), set()
    for value in (0, 2**64 - 1, 0xFFFF << 48, *(rng.getrandbits(64) for _ in range(8))):
        for _ in range(20):
            fingerprints.add(value)
            value ^= 1 << rng.randrange(64)
    signed = np.array([*fingerprints], np.uint64).view(np.int64)
    pairs = simhash._iter_near_pairs(
        signed, signed, radius, [(dtype, 1) for dtype in parts]
    )
    actual = np.hstack([*pairs]).view(np.uint64).T.tolist()
    expected = [
        [a, b]
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)


def test_full_tile_prunes_most_pairwise_comparisons(monkeypatch):
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 3_000_000, np.uint64)
    half_popcounts = np.bitwise_count(fingerprints.view(np.uint32)).reshape(-1, 2)
    tile = fingerprints[(half_popcounts == 16).all(axis=1)].view(np.int64)
    comparison_counts = []

    def count_pairs(left, right, radius):
        comparison_counts.append(len(left) * len(right))
        return ()

    monkeypatch.setattr(simhash, "_compared", count_pairs)
    assert [*simhash._iter_near_pairs(tile, tile, 4)] == []
    assert sum(comparison_counts) < len(tile) ** 2 / 5


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = {1 << a | 1 << b for a in range(60) for b in range(60)}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_fingerprint_edges(fingerprints_df, 4).collect()
    assert set(components_from_edges(fingerprints, edges).values()) == {1}
    assert len(edges) < 5 * len(fingerprints)


def test_handles_edge_case_rows(documents, odd_rows):
    rows = [*odd_rows, (8, odd_rows[-2][1].upper().replace("Ä", "ä") + " and more")]
    result = simhash_components(documents(rows)).collect()
    component_ids = [1, 1, 1, 4, 4, 4, None, 1, -5, 6, 7, 2**62, 7]
    expected = [
        (doc_id, plain.compute_simhash(text), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in result
    ) == Counter(expected)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(documents, odd_rows):
    deduped_df = drop_near_duplicates(documents(odd_rows))
    expected_df = documents([odd_rows[i] for i in (0, 3, 5, 6, 8, 9, 10, 11)])
    assert deduped_df.columns == expected_df.columns
    assert Counter(deduped_df.collect()) == Counter(expected_df.collect())


def test_handles_empty_input(documents):
    assert simhash_components(documents([])).collect() == []


def test_query_matches_reference_on_sample(spark, sample, sample_rows):
    fingerprints = {
        row["doc_id"]: plain.compute_simhash(row["text"])
        for row in sample_rows("documents")
    }
    component_ids = plain.find_connected_components(fingerprints, 4)
    expected = {
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert set(queries.near_duplicate_groups(spark, sample).collect()) == expected
