"""Partition a database table into ranges of roughly equal row count for parallel reads.

Equal-width ranges are skewed by outliers and clusters. Instead, the database builds a histogram
with the row count, min and max of each bucket between candidate split points. Oversized buckets are
split again within their min and max, so a gap of any size is eliminated in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from math import ceil, floor
from typing import NamedTuple

# Maximum histogram bucket size, as a fraction of the target row count per range.
_BUCKET_SIZE_FRACTION = 1 / 4

# Each pass is one table scan. Stopping early can leave ranges unbalanced but never drops rows.
MAX_PASSES = 8


class ValueRange(NamedTuple):
    """A range's observed minimum (``low``), observed maximum (``high``) and row count."""

    low: Decimal | int
    high: Decimal | int
    rows: int


# Takes ascending split points and returns the buckets they define. Each point starts a new bucket.
RangeCounter = Callable[[Sequence[int]], list[ValueRange]]


def compute_balanced_ranges(
    full_range: ValueRange, max_ranges: int, count_between: RangeCounter
) -> list[ValueRange]:
    """Return at most ``max_ranges`` sorted ranges that divide all rows roughly evenly.

    Split points are integers, and rows with the same value always fall in the same range.
    """
    if max_ranges < 2:
        return [full_range]
    max_bucket_rows, buckets = max(
        full_range.rows / max_ranges * _BUCKET_SIZE_FRACTION, 1
    ), [full_range]
    for _ in range(MAX_PASSES):
        oversized = [
            b
            for b in buckets
            if b.rows > max_bucket_rows and floor(b.low) < floor(b.high)
        ]
        if not oversized:
            break
        split_points = {
            point
            for b in oversized
            for point in _candidate_split_points(b, 2 * ceil(b.rows / max_bucket_rows))
        }
        histogram = count_between(
            sorted(split_points | {floor(b.low) for b in buckets[1:]})
        )
        buckets = _joined(sorted(histogram), max_bucket_rows)

    # Binary search for the smallest range size that yields at most max_ranges ranges.
    low, high = 0, full_range.rows
    while low + 1 < high:
        size = (low + high) // 2
        fits = len(_joined(buckets, size)) <= max_ranges
        low, high = (low, size) if fits else (size, high)
    return _joined(buckets, high)


def _candidate_split_points(bucket: ValueRange, n_buckets: int) -> set[int]:
    """Return equal-width split points, plus geometric ones near both ends where skewed data clusters."""
    low = floor(bucket.low)
    width = floor(bucket.high) - floor(bucket.low)
    uniform_offsets = (
        ceil(Fraction(width * i, n_buckets)) for i in range(1, n_buckets)
    )
    edge_offsets = [
        width >> shift
        for shift in range(n_buckets.bit_length() + 2, width.bit_length(), 3)
    ]
    return {
        low + offset
        for offset in (
            *uniform_offsets,
            *edge_offsets,
            *(width - offset for offset in edge_offsets),
        )
    }


def _joined(buckets: Sequence[ValueRange], max_rows: float) -> list[ValueRange]:
    """Greedily merge adjacent buckets while their combined row count is at most ``max_rows``."""
    merged = list(buckets[:1])
    for bucket in buckets[1:]:
        if (row_count := merged[-1].rows + bucket.rows) <= max_rows:
            merged[-1] = ValueRange(merged[-1].low, bucket.high, row_count)
        else:
            merged.append(bucket)
    return merged


def bucket_index_sql(
    expr: str, split_points: Sequence[int], start_index: int = 0
) -> str:
    """Build a binary-search CASE expression for the number of split points at or below ``expr``."""
    if not split_points:
        return str(start_index)
    middle = len(split_points) // 2
    lower_sql = bucket_index_sql(expr, split_points[:middle], start_index)
    upper_sql = bucket_index_sql(
        expr, split_points[middle + 1 :], start_index + middle + 1
    )
    return f"CASE WHEN {expr} < {split_points[middle]} THEN {lower_sql} ELSE {upper_sql} END"


def build_range_predicates(expr: str, ranges: Sequence[ValueRange]) -> list[str]:
    """Build disjoint SQL predicates that cover all non-null values, including any inserted later."""
    split_points = [floor(r.low) for r in ranges[1:]]
    if not split_points:
        return [f"{expr} IS NOT NULL"]
    inner_predicates = (
        f"{expr} >= {start} AND {expr} < {end}" for start, end in pairwise(split_points)
    )
    return [
        f"{expr} < {split_points[0]}",
        *inner_predicates,
        f"{expr} >= {split_points[-1]}",
    ]
