"""Equi-joins that stay balanced when the join key is skewed on either side.

Adaptive query execution splits skewed partitions only in some plans: never in a full outer join,
never on the right of a left join, and not when a side was just aggregated by the join key, as
code mapping tables usually are. :func:`skew_join` handles all of these cases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.render import named
from crossdock.operators.partitions import (
    UNITS_PER_TASK,
    fits_broadcast,
    materialize_unless_small,
    get_shuffle_partitions,
    get_target_partitions,
)
from crossdock.storage import materialize_with_count

# A key is hot if it produces more joined rows than this.
HOT_KEY_ROWS = 20_000

# Fraction of rows sampled to estimate key frequencies. Affects partitioning, never the result.
SKEW_SAMPLE_FRACTION = 0.01

# Maximum number of keys to salt, which bounds the broadcast size. Any other key then accounts for
# less than a thousandth of the work and is joined without salting.
MAX_HOT_KEYS = 1000

# Repartition before a broadcast join if a row may have more matches than this.
HIGH_FANOUT_ROWS = 1000

# Columns that distinguish otherwise identical rows of a lookup table.
_POSITION_COLUMNS = ("entry_no", "row_no", "seq_no", "line_no")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, salting hot keys across tasks.

    ``how`` is 'inner', 'left', 'full', 'left_semi' or 'left_anti'. A right side that is small
    enough is broadcast. Otherwise each hot key is salted on a grid, with left rows bucketed along
    one axis and right rows along the other, so that every pair is joined in exactly one cell.

    A row's salt is a hash of all its columns, so it is stable across task retries. Pass only the
    columns you need, and include one that distinguishes duplicates, such as a line number.
    """
    on = list(on)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        right = right.select(*on).distinct()
    if how != "full":
        right = _prefilter_right_side(left, right, on)
    if fits_broadcast(right) and (how != "full" or fits_broadcast(left)):
        return left.join(right, on, how)
    grids_df = _compute_salt_grids(left, None if is_semi_or_anti else right, on)
    if grids_df is None:
        return left.join(right, on, how)

    salted_left_df = _add_salt(left, grids_df, on, own="_left", other="_right")
    salted_right_df = _add_salt(right, grids_df, on, own="_right", other="_left")
    joined_df = salted_left_df.join(
        salted_right_df, [*on, "_left_slice", "_right_slice"], how
    )
    if not is_semi_or_anti:
        # A row is replicated only if its key has matches, so unmatched replicas can be dropped.
        is_matched = F.col("_left_copy").isNotNull() & F.col("_right_copy").isNotNull()
        joined_df = joined_df.filter(
            is_matched | ~F.coalesce("_left_copy", "_right_copy")
        )
    return joined_df.drop("_left_slice", "_right_slice", "_left_copy", "_right_copy")


def _prefilter_right_side(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Semi-join a large right side to a small left side, filtering it without a shuffle."""
    if fits_broadcast(right) or not fits_broadcast(left):
        return right
    return materialize_unless_small(right.join(left.select(*on), on, "left_semi"))


def _compute_salt_grids(
    left: DataFrame, right: DataFrame | None, on: list[str]
) -> DataFrame | None:
    """Return the hot keys with their left and right salt bucket counts, or None if none exist."""
    weight = 1 / SKEW_SAMPLE_FRACTION

    def sample_keys(
        rows: DataFrame, left_weight: float, right_weight: float
    ) -> DataFrame:
        return rows.sample(SKEW_SAMPLE_FRACTION, seed=0).select(
            F.struct(*on).alias("_hot_key"),
            F.lit(left_weight).alias("left_rows"),
            F.lit(right_weight).alias("right_rows"),
        )

    keys_df = sample_keys(left, weight, 0.0)
    if right is not None:
        keys_df = keys_df.union(sample_keys(right, 0.0, weight))
    key_counts_df = keys_df.groupBy("_hot_key").agg(
        *(
            F.greatest(F.sum(side), F.lit(1.0)).alias(side)
            for side in ("left_rows", "right_rows")
        )
    )
    output_rows = F.col("left_rows") * F.col("right_rows")
    hot_keys_df = (
        key_counts_df.filter(output_rows > HOT_KEY_ROWS)
        .orderBy(output_rows.desc())
        .limit(MAX_HOT_KEYS)
    )

    # Match the grid's aspect ratio to the row counts of the two sides to minimize replication.
    target_cells = UNITS_PER_TASK * output_rows / HOT_KEY_ROWS
    num_cells = F.ceil(
        F.least(
            target_cells, output_rows, F.lit(get_target_partitions(left.sparkSession))
        )
    )
    left_buckets = F.least(
        num_cells, F.ceil(F.sqrt(num_cells * F.col("left_rows") / F.col("right_rows")))
    )
    bucket_cols = {
        "_left_slices": left_buckets,
        "_right_slices": F.ceil(num_cells / left_buckets),
    }
    grids_df = hot_keys_df.withColumns(bucket_cols).select("_hot_key", *bucket_cols)
    grids_df, hot_key_count = materialize_with_count(grids_df, "hot-keys", F.lit(True))
    return grids_df if hot_key_count else None


def _add_salt(
    rows: DataFrame, grids_df: DataFrame, on: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it to all of the other side's.

    A row with a null in its join key can't match, so it is salted but never replicated.
    """
    can_match = reduce(and_, map(F.isnotnull, on))
    num_replicas = F.coalesce(F.when(can_match, F.col(f"{other}_slices")), F.lit(1))
    columns = [named(name) for name in rows.columns]
    num_buckets = F.col(f"{own}_slices")
    salt = F.when(num_buckets > 1, F.pmod(F.xxhash64(*columns), num_buckets)).otherwise(
        0
    )
    return rows.join(
        F.broadcast(grids_df), F.struct(*on) == F.col("_hot_key"), "left"
    ).select(
        *columns,
        salt.alias(f"{own}_slice"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(f"{other}_slice"),
        (num_replicas > 1).alias(f"{own}_copy"),
    )


def look_up(
    rows: DataFrame,
    key: Sequence[Column | str],
    lookup_df: DataFrame,
    lookup_key: Sequence[Column | str],
    how: str = "left",
    /,
    **found: Column | str,
) -> DataFrame:
    """Run a :func:`skew_join` on key expressions, adding only the ``found`` lookup columns.

    A row is repeated once per match. A key that contains a null never matches.
    """

    def to_columns(values: Mapping[str, Column | str]) -> dict[str, Column]:
        return {
            name: F.col(v) if isinstance(v, str) else v for name, v in values.items()
        }

    on = [f"_key_{i}" for i in range(len(key))]
    position_cols = {
        "_place": name for name in _POSITION_COLUMNS if name in lookup_df.columns
    }
    lookup_cols = to_columns(
        {**dict(zip(on, lookup_key, strict=True)), **found, **position_cols}
    )
    left = rows.withColumns(to_columns(dict(zip(on, key))))
    right = lookup_df.select(
        *(value.alias(name) for name, value in lookup_cols.items())
    )
    right = materialize_unless_small(_prefilter_right_side(left, right, on))
    if how in ("inner", "left") and _is_high_fanout_broadcast(right, on):
        # A broadcast join keeps the input partitioning, so one file's rows would share a task.
        left = left.repartition(get_shuffle_partitions(rows.sparkSession))
    # Keys are given coarse to fine, but sorting is fastest with the most selective column first.
    return skew_join(left, right, on[::-1], how).drop(*on, *position_cols)


def _is_high_fanout_broadcast(lookup_df: DataFrame, on: list[str]) -> bool:
    """Return whether the table will be broadcast and has a key exceeding ``HIGH_FANOUT_ROWS``."""
    if not fits_broadcast(lookup_df):
        return False
    key_counts_df = lookup_df.dropna(subset=on).groupBy(*on).count()
    return not key_counts_df.filter(F.col("count") > HIGH_FANOUT_ROWS).isEmpty()


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation limits hot-key shuffles."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, "_latest.*")
