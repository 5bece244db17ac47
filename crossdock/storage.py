"""Hadoop file system helpers, and intermediate tables that survive executor loss."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crossdock.errors import ConcurrentModificationError, InvalidInputError

# Writer artifacts next to a table's partitions: markers, checksums and incomplete writes.
_WRITER_ARTIFACT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|(_writing|\.spark-staging)-.*|\..*\.crc"
)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_filesystem_and_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    return fs.isDirectory(hadoop_path)


def require_folder(spark: SparkSession, path: str, what: str) -> None:
    if not path or not is_folder(spark, path):
        raise InvalidInputError(f"{what} is not a folder: {path!r}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local file system path, or None if it is only accessible through Hadoop."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return Path(local_path) if scheme == "file" else None


def statuses(spark: SparkSession, path: str) -> Iterator[tuple[str, JavaObject]]:
    """Yield the name and Hadoop ``FileStatus`` of each entry in a folder, or of a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    if fs.exists(hadoop_path):
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().getName(), status


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return (
        name[:1] == "."
        or name[:1] == "_"
        and "=" not in name
        or name.endswith("._COPYING_")
    )


def list_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    """List a folder's entry names, or a single file's name, excluding hidden names."""
    return (name for name, _ in statuses(spark, path) if not is_hidden(name))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    context = spark.sparkContext
    copy_args = *_get_filesystem_and_path(context, source), *_get_filesystem_and_path(
        context, target
    )
    hadoop_conf = context._jsc.hadoopConfiguration()
    context._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, hadoop_conf)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str, most: int) -> bytes:
    """Read up to ``most`` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readNBytes(most))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    return read_bytes(spark, path, 2**24).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, replacing any existing file."""
    with hidden_folder(spark, path.rpartition("/")[0]) as staging_path:
        fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, staging_path)
        with closing(fs.create(hadoop_path)) as file:
            file.write(bytearray(text.encode()))
        replace_file(spark, staging_path, path)


def replace_file(spark: SparkSession, written: str, path: str) -> None:
    """Rename the completed file ``written`` to ``path``, overwriting any existing file."""
    context = spark.sparkContext
    (fs, source), (_, target) = _get_filesystem_and_path(
        context, written
    ), _get_filesystem_and_path(context, path)
    if fs.isDirectory(target):
        raise InvalidInputError(f"{path} is a folder")
    # Depending on the file system, a plain rename either overwrites atomically or fails.
    if get_mounted_path(spark, path) and fs.rename(source, target):
        return
    hadoop = context._jvm.org.apache.hadoop.fs
    options = _to_java_array(
        context, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
    )
    hadoop.FileUtil.rename(fs, source, target, options)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files by linking blocks, without copying."""
    return qualify_path(spark, path).startswith("hdfs:")


def concatenate(spark: SparkSession, first: str, others: Sequence[str]) -> None:
    """Move the blocks of ``others``, which the caller created, to the end of ``first``."""
    context = spark.sparkContext
    fs, target = _get_filesystem_and_path(context, first)
    sources = [_get_filesystem_and_path(context, source)[1] for source in others]
    path_class = context._jvm.org.apache.hadoop.fs.Path
    fs.concat(target, _to_java_array(context, path_class, sources))


def _to_java_array(
    context: SparkContext, kind: JavaClass, values: Sequence[JavaObject]
) -> JavaObject:
    array = context._gateway.new_array(kind, len(values))
    for index, value in enumerate(values):
        array[index] = value
    return array


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    fs.createNewFile(hadoop_path)


def require_safe_overwrite(
    spark: SparkSession, path: str, partition_column: str, *own_names: str
) -> None:
    """Raise if ``path`` contains anything other than output from a previous run.

    Partitions of ``partition_column``, entries in ``own_names`` and writer artifacts are allowed.
    """
    for name, _ in statuses(spark, path):
        is_expected = name.startswith(f"{partition_column}=") or name in own_names
        if not is_expected and not _WRITER_ARTIFACT_PATTERN.fullmatch(name):
            raise InvalidInputError(
                f"{path} was not written by this library: it holds {name}"
            )


def is_single_process(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster see, as named by ``spark.checkpoint.dir``.

    Only a session in a single process may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise InvalidInputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="crossdock-"))
    return context.getCheckpointDir()


@cache
def _create_application_folder(context: SparkContext, shared: str) -> str:
    """Create a per-application folder that is deleted when the application exits."""
    path = f"{shared.rstrip('/')}/crossdock-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(context, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder.

    It is cleaned up when the Spark application or the enclosing :func:`scratch_scope` exits.
    """
    root = _scope_folder.get() or _create_application_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Group a step's scratch paths under a new folder, and delete it when the step ends."""
    folder = new_scratch_path(spark, "step")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        remove_made(spark, folder)


def remove_made(spark: SparkSession, path: str) -> None:
    """Recursively delete a randomly named folder that the caller created during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read the result back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute ``aggregates`` as observed metrics in the same pass.

    Spark may report no metrics for an empty DataFrame.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, label, partition_by), observation.get


def materialize_with_count(
    rows: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the number of rows matching ``condition``."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, count=F.count_if(condition)
    )
    return materialized_df, metrics.get("count", 0)


@contextmanager
def hidden_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path in ``parent`` that readers skip, and clean it up on exit."""
    staging_path = f"{parent}/_writing-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        remove_made(spark, staging_path)


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Rename the caller's staged folder to the new ``path``. Only one concurrent job succeeds."""
    fs, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    if not fs.exists(hadoop_path):
        if not fs.rename(
            _get_filesystem_and_path(spark.sparkContext, written)[1], hadoop_path
        ):
            raise OSError(f"could not publish {path}")
        # If the target was created concurrently, Hadoop nests the source in it instead of failing.
        nested_path = f"{path}/{written.rpartition('/')[2]}"
        if not exists(spark, nested_path):
            return
        remove_made(spark, nested_path)
    raise ConcurrentModificationError(f"another job has written {path}")


@contextmanager
def staged_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder, then atomically publish it as the new folder ``path``."""
    path = qualify_path(spark, path)
    with hidden_folder(spark, path.rpartition("/")[0]) as staging_path:
        yield staging_path
        publish(spark, staging_path, path)


def write_if_absent(rows: DataFrame, path: str) -> None:
    """Atomically write ``rows`` as Parquet to ``path``, unless it already exists.

    This ensures a stream reading the parent folder never sees duplicate files from a retry.
    """
    if not exists(rows.sparkSession, path):
        with staged_folder(rows.sparkSession, path) as staging_path:
            rows.write.parquet(staging_path)
