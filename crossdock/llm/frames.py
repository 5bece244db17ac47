"""Shared Spark helpers for the operators: input columns, document join keys and scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crossdock.errors import InvalidInputError
from crossdock.storage import new_scratch_path, scratch_scope

Value = TypeVar("Value")
Batches = Iterator[pa.RecordBatch]

DOCUMENT_IDENTITY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})

# A step's shuffle files are never read again once its output is written, so they can be deleted.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# With Spark's default limit, a batch of texts can use tens of megabytes in Python and off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidInputError(message)


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


def document_identity() -> Column:
    """Return a null-safe document join key that distinguishes different texts with the same id."""
    # Cast to the type it has when read back, so downstream steps can reuse a join's shuffle.
    join_key = F.struct("doc_id", F.xxhash64("text"))
    return join_key.cast("struct<doc_id: bigint, text_hash: bigint>").alias("identity")


def wrap_with_identity(documents: DataFrame) -> DataFrame:
    """Add the ``identity`` key and nest all columns in a ``row`` struct to avoid name conflicts."""
    return documents.select(document_identity(), F.struct("*").alias("row"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[list]],
    schema: Mapping[str, pa.DataType],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as a list of columns."""
    arrow_schema = pa.schema(schema)
    limit_arrow_batch_size(df.sparkSession)

    def to_record_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )

    return df.mapInArrow(to_record_batches, from_arrow_schema(arrow_schema))


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter that builds a value once per Python worker and caches it across tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> Value:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def compute_and_checkpoint(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build`` to shared storage and clean up its intermediate data."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
