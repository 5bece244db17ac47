"""Run streaming queries in micro-batches with exactly-once semantics.

On restart, Spark replays the unfinished batch with the same rows and batch ID. Every job here
keys its writes by that ID, so a replay idempotently replaces the output of the first attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.sinks.outputs import Outputs
from crossdock.sinks.partitioned import overwrite_partitions
from crossdock.sources.literals import create_local_df
from crossdock.storage import require_safe_overwrite, scratch_scope

BATCH_COLUMN = "batch_no"

# RocksDB keeps state that grows with the input on executor disks instead of the heap. Changelog
# checkpointing uploads only each batch's changes to shared storage.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
LARGE_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Options shared by all streaming jobs.

    Each micro-batch reads at most ``files_per_batch`` files. By default a job ends once it has
    processed all available data; with ``poll_seconds`` it polls for new files until stopped.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


def run_batches(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``name``.

    ``defaults`` are Spark settings for this query only. Values set on the session take precedence.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stream may run for months, so clean up intermediate tables after each batch.
        with scratch_scope(outputs.spark):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if options.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.poll_seconds} seconds")
    with _with_default_conf(outputs.spark, defaults or {}):
        query = writer.start(checkpointLocation=outputs.path(f"progress/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_stream_id(spark: SparkSession) -> str:
    """Return the streaming query ID, which is stable across restarts. Call within a micro-batch."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def store_batch(
    outputs: Outputs, name: str, batch_df: DataFrame, batch_id: int, *partition_by: str
) -> DataFrame:
    """Write a micro-batch under ``name/partition_by=VALUE`` and read back only its partitions."""
    spark, path = outputs.spark, outputs.path(name)
    if batch_id == 0:
        require_safe_overwrite(spark, path, (*partition_by, BATCH_COLUMN)[0])
    partitions = overwrite_partitions(
        batch_df.withColumn(BATCH_COLUMN, F.lit(str(batch_id))),
        path,
        [*partition_by, BATCH_COLUMN],
    )
    if not partitions:
        return create_local_df(spark, [], batch_df.schema)
    reader = spark.read.schema(batch_df.schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{partition}" for partition in partitions)).select(
        *batch_df.columns
    )
