"""Gapless row numbering and lag, without shuffling a whole group to a single task.

A window partitioned by file would sort all of that file's lines in one task. Instead, rows are
split into blocks of bounded size. A small index stores each block's row offset, so a window
partition never spans more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import fits_broadcast, get_target_partitions
from crossdock.sources.literals import create_local_df
from crossdock.storage import materialize, materialize_with_metrics

# A block spans 2**BLOCK_BITS values of a unique order column, so it has at most that many rows.
BLOCK_BITS = 14

# A bundle has at most 2**BUNDLE_BITS rows. Readers hold thousands of bundles in memory at once.
BUNDLE_BITS = 5

# Maximum rows per key in a single task. An index that exceeds this is itself indexed recursively.
MAX_ROWS_PER_TASK = 1 << 18


def block_id(order_col: Column | str) -> Column:
    return F.shiftright(order_col, BLOCK_BITS)


def _preceding_blocks_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_row_count(group_cols: Sequence[str]) -> Column:
    return F.coalesce(
        F.sum("block_rows").over(_preceding_blocks_window(group_cols)), F.lit(0)
    )


def build_block_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight: Column | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and ``block``, with ``block_rows``, ``rows_before`` and ``last_before``.

    ``order_col`` is an integer column, unique within a group; ``last_before`` is its maximum over
    preceding blocks. If ``weight`` is given, it is summed instead of counting rows; blocks with a
    total weight of zero are still included. ``extra_aggs`` are computed per block.
    """
    block_size = F.count("*") if weight is None else F.sum(weight)
    blocks_df = df.groupBy(*group_cols, block_id(order_col).alias("block")).agg(
        block_size.alias("block_rows"),
        F.max(order_col).alias("last"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return _add_block_offsets(blocks_df, group_cols).drop("last")


def _add_block_offsets(blocks_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``rows_before`` and ``last_before``. Sparse input can have nearly as many blocks as rows."""
    blocks_df, metrics = materialize_with_metrics(
        blocks_df,
        "blocks",
        most=F.least(F.count("*"), F.max("block") - F.min("block") + 1),
    )
    if metrics.get("most", 0) <= MAX_ROWS_PER_TASK:
        last_before = F.max("last").over(_preceding_blocks_window(group_cols))
        return blocks_df.withColumns(
            {
                "rows_before": _preceding_row_count(group_cols),
                "last_before": last_before,
            }
        )

    parent_blocks_df = blocks_df.groupBy(
        *group_cols, block_id("block").alias("block")
    ).agg(F.sum("block_rows").alias("block_rows"), F.max("last").alias("last"))
    parent_offsets_df = _add_block_offsets(parent_blocks_df, group_cols).select(
        *group_cols, F.col("block").alias("wider"), "rows_before", "last_before"
    )
    parent_keys = [*group_cols, "wider"]
    offset_cols = {
        "rows_before": F.col("rows_before") + _preceding_row_count(parent_keys),
        "last_before": F.coalesce(
            F.max("last").over(_preceding_blocks_window(parent_keys)), "last_before"
        ),
    }
    joined_df = blocks_df.withColumn("wider", block_id("block")).join(
        parent_offsets_df, parent_keys
    )
    return joined_df.withColumns(offset_cols).drop("wider")


def number_by_index(
    df: DataFrame,
    index_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str = "seq_no",
    *,
    per: Sequence[str] = (),
    previous: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by ``order_col``, using an index from :func:`build_block_index`.

    The index may have been joined to other data: rows whose block is missing from it are dropped,
    its extra columns are passed through, and a block listed once for each ``per`` key is numbered
    separately for each. ``previous`` names an output column for the prior row's ``order_col`` value.
    """
    window = Window.partitionBy(*group_cols, "block", *per).orderBy(order_col)
    new_cols = {output_col: F.col("rows_before") + F.row_number().over(window)}
    if previous:
        new_cols[previous] = F.coalesce(F.lag(order_col).over(window), "last_before")
    indexed_df = _join_block_index(
        df.withColumn("block", block_id(order_col)),
        index_df,
        [*group_cols, "block"],
        per,
    )
    return indexed_df.withColumns(new_cols).drop(
        "block", "block_rows", "rows_before", "last_before"
    )


def bundle_by_index(
    df: DataFrame,
    index_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    *,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of :func:`number_by_index` in compact form; see :func:`explode_bundles`.

    Adjacent rows are collected into a ``bundle`` array, so the index columns are joined, sorted
    and stored once per bundle instead of once per row.
    """
    join_keys = [*group_cols, "block"]
    blocked_df = df.withColumn("block", block_id(order_col))
    if fits_broadcast(index_keys_df := index_df.select(*join_keys)):
        blocked_df = blocked_df.join(index_keys_df, join_keys, "left_semi")
    row_struct = F.struct(
        order_col,
        *(name for name in df.columns if name not in (*group_cols, order_col)),
    )
    bundle_no = F.shiftright(order_col, BUNDLE_BITS).alias("bundle_no")
    # The aggregation, the join and the window all reuse this shuffle.
    grouped = blocked_df.repartition(*join_keys).groupBy(*join_keys, bundle_no)
    bundles_df = grouped.agg(F.sort_array(F.collect_list(row_struct)).alias("bundle"))
    bundle_size = F.size("bundle")
    window = Window.partitionBy(*join_keys, *per).orderBy("bundle_no")
    row_offset = F.col("rows_before") + F.sum(bundle_size).over(window) - bundle_size
    numbered_df = _join_block_index(bundles_df, index_df, join_keys, per).withColumn(
        "rows_before", row_offset
    )
    return numbered_df.drop("block", "block_rows", "last_before", "bundle_no")


def explode_bundles(bundles_df: DataFrame, output_col: str = "seq_no") -> DataFrame:
    """Explode the bundles from :func:`bundle_by_index` into individual numbered rows."""
    shared_cols = bundles_df.drop("bundle", "rows_before").columns
    exploded_df = bundles_df.select(
        *shared_cols, "rows_before", F.posexplode("bundle").alias("_place", "_row")
    )
    return exploded_df.select(
        *shared_cols,
        "_row.*",
        (F.col("rows_before") + F.col("_place") + 1).alias(output_col),
    )


def _join_block_index(
    df: DataFrame, index_df: DataFrame, join_keys: list[str], per: Sequence[str]
) -> DataFrame:
    """Join rows to the block index, using a skew join only if ``per`` fan-out creates a hot block.

    Block size is bounded, so a regular join is otherwise balanced and a window can reuse its shuffle.
    """
    join_fn = (
        skew_join if per and _has_hot_block(index_df, join_keys) else DataFrame.join
    )
    return join_fn(df, index_df, join_keys)


def _has_hot_block(index_df: DataFrame, join_keys: Sequence[str]) -> bool:
    if fits_broadcast(index_df):
        return False
    row_counts_df = index_df.groupBy(*join_keys).agg(F.sum("block_rows").alias("rows"))
    return not row_counts_df.filter(F.col("rows") > MAX_ROWS_PER_TASK).isEmpty()


def number_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str = "seq_no",
    *,
    previous: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by the integer column ``order_col``, which may have gaps."""
    index_df = build_block_index(df, group_cols, order_col)
    return number_by_index(
        df, index_df, group_cols, order_col, output_col, previous=previous
    )


def number_sorted(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 by arbitrary sort keys, using a distributed range-partitioned sort."""
    sorted_df = df.orderBy(*order_cols).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    return number_in_order(
        materialize(sorted_df, "sorted"), [], "_place", output_col
    ).drop("_place")


def assign_sequence_numbers(
    df: DataFrame, key_cols: Sequence[str], *, after: int = 0
) -> DataFrame:
    """Add a gapless ``seq_no`` starting at ``after + 1``.

    Rows are hashed into a fixed number of blocks by ``key_cols`` and sorted by those columns
    within each block, so the numbering is deterministic across task retries.
    """
    spark = df.sparkSession
    blocked_df = df.withColumn(
        "block", F.pmod(F.xxhash64(*key_cols), F.lit(get_target_partitions(spark)))
    )
    block_sizes = dict(sorted(blocked_df.groupBy("block").count().collect()))
    block_offsets = list(
        zip(block_sizes, accumulate(block_sizes.values(), initial=after))
    )
    index_df = F.broadcast(
        create_local_df(spark, block_offsets, "block bigint, rows_before bigint")
    )
    row_number = F.row_number().over(Window.partitionBy("block").orderBy(*key_cols))
    seq_no = (F.col("rows_before") + row_number).alias("seq_no")
    return blocked_df.join(index_df, "block").select(*df.columns, seq_no)


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value`` as ``output_col``. ``seq_col`` must be gapless.

    Each block's last row is copied into the next block to supply the lag, and then dropped.
    """
    current_block = block_id(seq_col)
    next_row_block = block_id(F.col(seq_col) + 1)
    overlapped_df = df.withColumn(
        "block", F.explode(F.sequence(current_block, next_row_block))
    )
    window = Window.partitionBy(*group_cols, "block").orderBy(seq_col)
    lagged_df = overlapped_df.withColumn(output_col, F.lag(value).over(window))
    return lagged_df.filter(F.col("block") == current_block).drop("block")


def get_max_sequence_number(df: DataFrame, seq_col: str = "seq_no") -> int:
    """Return the table's highest sequence number, or 0 if it is empty."""
    return int(df.agg(F.max(seq_col)).first()[0] or 0)
