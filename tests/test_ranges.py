"""Tests for range partition planning for parallel database reads, using in-memory lists."""

from __future__ import annotations

import random
from bisect import bisect_right
from decimal import Decimal
from itertools import groupby

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossdock.sources.ranges import (
    ValueRange,
    compute_balanced_ranges,
    build_range_predicates,
    bucket_index_sql,
)


def plan_ranges_with_pass_count(
    values: list, num_partitions: int
) -> tuple[list[ValueRange], int]:
    """Return the balanced ranges and the number of counting passes needed to compute them."""
    values, passes = sorted(values), []

    def count_buckets(boundaries):
        passes.append(boundaries)
        buckets = (
            list(group)
            for _, group in groupby(values, lambda v: bisect_right(boundaries, v))
        )
        return [ValueRange(bucket[0], bucket[-1], len(bucket)) for bucket in buckets]

    full_range = ValueRange(values[0], values[-1], len(values))
    return compute_balanced_ranges(full_range, num_partitions, count_buckets), len(
        passes
    )


@pytest.mark.parametrize(
    ("values", "most_passes"),
    [
        (range(10_000), 1),
        ([*range(10_000), 10**30], 2),
        ([-(10**18), *range(5000), *range(10**9, 10**9 + 5000), 10**18], 3),
        ([int(1.004**n) + n for n in range(10_000)], 8),
    ],
)
def test_ranges_stay_balanced_with_outliers_and_clusters(values, most_passes):
    ranges, num_passes = plan_ranges_with_pass_count(values, 8)
    assert len(ranges) == 8 and num_passes <= most_passes
    assert max(value_range.rows for value_range in ranges) <= 1.25 * len(values) / 8


def test_hot_key_is_isolated_in_its_own_range():
    rng = random.Random(1)
    ranges, _ = plan_ranges_with_pass_count(
        [500] * 3000 + [rng.randrange(10**6) for _ in range(6000)], 8
    )
    assert max(value_range.rows for value_range in ranges) == 3000


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(-400, 400), min_size=1, max_size=60), st.integers(1, 6))
def test_predicates_assign_each_row_to_exactly_one_range(numerators, num_partitions):
    values = [Decimal(numerator) / 4 for numerator in numerators]
    ranges, _ = plan_ranges_with_pass_count(values, num_partitions)
    count_exprs = ", ".join(
        f"count_if({predicate})" for predicate in build_range_predicates("v", ranges)
    )
    from_clause = f"FROM unnest([{', '.join(map(str, values))}]) AS t(v)"
    assert duckdb.sql(f"SELECT {count_exprs} {from_clause}").fetchall() == [
        tuple(r.rows for r in ranges)
    ]
    bucket_indices = duckdb.sql(
        f"SELECT {bucket_index_sql('v', [-7, 0, 3, 50])} {from_clause}"
    ).fetchall()
    assert bucket_indices == [
        (bisect_right([-7, 0, 3, 50], value),) for value in values
    ]
