"""Approximate reconciliation checks that scan each table once and shuffle only sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.operators import compare
from crossdock.operators.compare import NEW, OLD
from crossdock.plans.context import Source, open_inputs
from crossdock.plans.reconcile.sides import TablePair

# Sketches have 2**SKETCH_BITS entries, for a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DISTINCT_COUNT_COLUMNS = {
    "slips": "slip_no",
    "shippers": "shipper_code",
    "buyers": "buyer_code",
    "item_codes": "item_code",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _approx_distinct_count(column_name: str) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = F.when(F.isnotnull(column_name), F.xxhash64(column_name))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))


def approx_code_cardinality(
    spark: SparkSession, source: Source, *, sides: TablePair = TablePair()
) -> DataFrame:
    """Estimate distinct counts of slips, shippers, buyers and items per side, branch and year."""
    group_cols = ["branch_code", "pay_year"]
    old_df, new_df = sides.read(open_inputs(spark, source))
    combined_df = compare.both_sides(
        old_df, new_df, [*group_cols, *DISTINCT_COUNT_COLUMNS.values()]
    )
    return combined_df.groupBy("side", *group_cols).agg(
        F.count("*").alias("row_count"),
        *(
            _approx_distinct_count(column).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, *, sides: TablePair = TablePair()
) -> DataFrame:
    """Estimate amount quantiles per side and branch to detect decimal shifts or zeroed values."""
    combined_df = compare.both_sides(
        *sides.read(open_inputs(spark, source)), ["branch_code", "amount"]
    )
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        combined_df.dropna(subset="amount")
        .groupBy("side", "branch_code")
        .agg(
            F.count("*").alias("value_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_table_overlap(
    spark: SparkSession, source: Source, *, sides: TablePair = TablePair()
) -> DataFrame:
    """Estimate the Jaccard similarity of the two tables' distinct rows, per branch.

    The intersection and both differences are estimated from the same sample of hashes, so the
    result is exactly 1 for identical row sets and exactly 0 for disjoint ones.
    """
    old_df, new_df = sides.read(open_inputs(spark, source))
    columns = compare.compared_columns(old_df, new_df)
    hashed_df = compare.both_sides(old_df, new_df, columns).withColumn(
        "hash", compare.content_hash(columns)
    )
    sketches_df = hashed_df.groupBy("branch_code").agg(
        *(compare.count_side(side).alias(f"{side}_rows") for side in (OLD, NEW)),
        *(
            F.theta_sketch_agg(compare.on_side(side, F.col("hash")), SKETCH_BITS).alias(
                side
            )
            for side in (OLD, NEW)
        ),
    )
    common_count = F.theta_sketch_estimate(F.theta_intersection(OLD, NEW))
    old_only_count = F.theta_sketch_estimate(F.theta_difference(OLD, NEW))
    new_only_count = F.theta_sketch_estimate(F.theta_difference(NEW, OLD))
    return sketches_df.withColumn(
        "overlap", common_count / (common_count + old_only_count + new_only_count)
    ).drop(OLD, NEW)
