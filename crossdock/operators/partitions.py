"""Helpers for estimating DataFrame sizes and choosing partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossdock.storage import materialize

# Work units are hash-partitioned, so each task needs several to balance the load.
UNITS_PER_TASK = 4

# Spark's approximate minimum input split size, regardless of the processing cost per byte.
_MIN_SPLIT_BYTES = 4 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_partitions(spark: SparkSession) -> int:
    """Return the number of work units needed to keep all shuffle tasks busy."""
    return UNITS_PER_TASK * get_shuffle_partitions(spark)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and ignores filters."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is already known to be small enough to broadcast.

    A small subset of a large table inherits that table's size estimate. Materializing it exposes
    its actual size, so Spark can broadcast it and avoid shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df, "measured")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive per-row work.

    Larger inputs already have enough splits and aren't shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= num_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_cores)
