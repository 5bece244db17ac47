"""Access directory trees from Spark tasks, for file operations that Spark's readers don't support.

Python accesses mounted directories directly, and HDFS and object stores through Arrow. Any other
file system is only reachable through the driver's Hadoop client, so its trees are processed on the
driver.
"""

from __future__ import annotations

import os
import shutil
import stat
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crossdock import storage
from crossdock.sources.literals import create_local_df
from crossdock.sources.schemas import as_struct

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions that opening a file or directory can raise.
ACCESS_ERRORS = (OSError, Py4JJavaError)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "s3a": "s3",
    **{name: name for name in ("s3", "hdfs", "gs", "abfs", "abfss")},
}

_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 2**20

# Opening a file costs far more than its row size suggests, so limit the files per task.
_FILES_PER_TASK = 2_000

# Approximate cost of copying one task-written part, measured in file opens.
FILES_PER_PART = 8

# A part holds consecutive lines of one file: ``size`` bytes at offset ``start`` in file ``pack``.
PARTS_SCHEMA = "first_line bigint, pack string, start bigint, size bigint"


@dataclass(frozen=True)
class MountedFileTree:
    root: Path

    def _path(self, relative_path: str) -> Path:
        if not self.root.is_dir():
            raise RuntimeError(f"{self.root} is not shared by all machines")
        return self.root / relative_path

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_dir)`` for each directory entry, following symlinks."""
        path = self._path(folder)
        if path.is_symlink() and any(map(path.samefile, path.parents)):
            raise OSError("a link to a folder above it")
        with os.scandir(path) as dir_entries:
            for entry in dir_entries:
                yield entry.name, (
                    os.path.isdir(entry) if entry.is_symlink() else entry.is_dir()
                )

    def peek(self, file: str, most: int) -> tuple[int, bytes]:
        """Return the file's size and up to ``most`` leading bytes."""
        if not stat.S_ISREG((status := self._path(file).stat()).st_mode):
            raise OSError("not a regular file")
        with self.open(file) as handle:
            return status.st_size, handle.read(most)

    def open(self, file: str) -> BinaryIO:
        return self._path(file).open("rb")

    def create(self, file: str) -> BinaryIO:
        """Open a file for writing without truncating, so task retries just rewrite the same bytes."""
        (path := self._path(file)).parent.mkdir(parents=True, exist_ok=True)
        return open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")

    def pack(
        self, folder: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Concatenate a task's lines into a new pack file in ``folder`` and yield its parts.

        The batches hold each line's ``line_id`` and ``bytes``. The remaining columns form the key,
        and a part ends where the key changes. Output rows have the key and ``PARTS_SCHEMA`` columns.
        """
        pack = f"{folder}/{uuid.uuid4().hex}"
        with self.create(pack) as pack_file:
            for batch in filter(len, batches):
                keys = batch.drop_columns(["line_id", "bytes"])
                run_ends = [
                    pc.run_end_encode(key).run_ends.to_numpy() for key in keys.columns
                ]
                run_starts = np.append(0, np.unique(np.concatenate(run_ends))[:-1])
                line_lengths = pc.binary_length(batch["bytes"]).to_numpy()
                part_sizes = np.add.reduceat(line_lengths, run_starts, dtype=np.int64)
                parts = {
                    **{name: keys[name].take(run_starts) for name in keys.column_names},
                    "first_line": batch["line_id"].take(run_starts),
                    "pack": pa.repeat(pack, len(run_starts)),
                    "start": pack_file.tell() + part_sizes.cumsum() - part_sizes,
                    "size": part_sizes,
                }
                pack_file.writelines(batch["bytes"].to_numpy(zero_copy_only=False))
                yield pa.record_batch(parts)

    def place(
        self, pack: str | None, file: str, offset: int, size: int, start: int = 0
    ) -> tuple:
        """Copy a part to its offset in a file that other tasks may be writing concurrently."""
        with self.create(file) as target_file:
            if pack:
                target_file.seek(offset)
                # On a network mount, writes from multiple hosts are only safe under a lock.
                os.lockf(target_file.fileno(), os.F_LOCK, size)
                with self.open(pack) as pack_file:
                    pack_file.seek(start)
                    for bytes_copied in range(0, size, _BUFFER_BYTES):
                        target_file.write(
                            pack_file.read(min(size - bytes_copied, _BUFFER_BYTES))
                        )
                if target_file.tell() != offset + size:
                    raise OSError(f"{pack} lacks some bytes of {file}")
        return ()


@dataclass(frozen=True)
class ArrowFileTree:
    files: fs.SubTreeFileSystem

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        file_infos = self.files.get_file_info(fs.FileSelector(folder))
        return (
            (entry.base_name, entry.type == fs.FileType.Directory)
            for entry in file_infos
        )

    def peek(self, file: str, most: int) -> tuple[int, bytes]:
        with self.open(file) as handle:
            return handle.size(), handle.read(most)

    def open(self, file: str) -> BinaryIO:
        return self.files.open_input_file(file)

    def create(self, file: str) -> BinaryIO:
        if folder := os.path.dirname(file):
            self.files.create_dir(folder)
        return self.files.open_output_stream(file, compression=None)


@dataclass(frozen=True)
class HadoopFileTree:
    spark: SparkSession
    root: str

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        statuses = storage.statuses(self.spark, f"{self.root}/{folder}")
        return ((name, status.isDirectory()) for name, status in statuses)

    def peek(self, file: str, most: int) -> tuple[int, bytes]:
        [(_, status)] = storage.statuses(self.spark, path := f"{self.root}/{file}")
        return status.getLen(), storage.read_bytes(self.spark, path, most)


FileTree = MountedFileTree | ArrowFileTree | HadoopFileTree


def open_tree(spark: SparkSession, root: str) -> FileTree:
    """Open the existing directory ``root``, preferring a backend that works on executors."""
    if mounted_path := storage.get_mounted_path(spark, root):
        return MountedFileTree(mounted_path)
    root = storage.qualify_path(spark, root)
    scheme, _, rest = root.partition(":")
    if scheme in _ARROW_SCHEMES:
        uri = f"{_ARROW_SCHEMES[scheme]}:{quote(rest, '/:@')}"
        try:
            filesystem, path = fs.FileSystem.from_uri(uri)
            if filesystem.get_file_info(path).type == fs.FileType.Directory:
                return ArrowFileTree(fs.SubTreeFileSystem(path, filesystem))
        except (OSError, pa.ArrowException):
            # Fall back when Arrow lacks a native library or the credentials that Hadoop has.
            return HadoopFileTree(spark, root)
    return HadoopFileTree(spark, root)


def flat_map_with_trees(
    rows: DataFrame,
    count: int,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *trees: FileTree,
) -> DataFrame:
    """Flat-map ``func``, which accesses ``trees``, over approximately ``count`` input rows."""
    spark = rows.sparkSession
    spark_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_result_chunks(input_rows: Iterable[tuple]) -> Iterator[list[tuple]]:
        results = (result for row in input_rows for result in func(*row))
        return iter(lambda: list(islice(results, _ROWS_PER_BATCH)), [])

    if any(isinstance(tree, HadoopFileTree) for tree in trees):
        path = storage.new_scratch_path(spark, "visited")
        storage.make_folder(spark, path)
        for chunk in iter_result_chunks(rows.toLocalIterator()):
            create_local_df(spark, chunk, spark_schema).write.mode("append").parquet(
                path
            )
        return spark.read.schema(spark_schema).parquet(path)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        return (
            pa.record_batch([*map(list, zip(*chunk))], schema=arrow_schema)
            for chunk in iter_result_chunks(input_rows)
        )

    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(min(count // 16, parallelism), count // _FILES_PER_TASK, 1)
    return rows.repartition(num_partitions).mapInArrow(map_partition, spark_schema)


def foreach_with_trees(
    rows: DataFrame, count: int, action: Callable[..., tuple], *trees: FileTree
) -> None:
    """Like :func:`flat_map_with_trees`, but run ``action`` only for its side effects."""
    flat_map_with_trees(rows, count, action, "nothing int", *trees).write.format(
        "noop"
    ).mode("overwrite").save()


def listing(tree: FileTree, folder: str) -> Iterator[tuple[str, bool, str | None]]:
    """Yield each directory entry's path, whether it is a directory, and any error message."""
    try:
        for name, is_dir in tree.entries(folder):
            escaped_name = os.fsencode(name).decode(errors="backslashreplace")
            error_message = None if escaped_name == name else "the name is not UTF-8"
            yield (
                f"{folder}/{escaped_name}" if folder else escaped_name
            ), is_dir, error_message
    except ACCESS_ERRORS as error:
        if not folder:
            raise
        yield folder, True, _get_error_message(error)


def inspection(tree: FileTree, head_bytes: int, file: str) -> Iterator[tuple]:
    """Yield a file's path with its size and leading bytes, or an error message if unreadable."""
    try:
        yield file, *tree.peek(file, head_bytes), None
    except ACCESS_ERRORS as error:
        yield file, None, None, _get_error_message(error)


def _get_error_message(error: OSError | Py4JJavaError) -> str:
    if isinstance(error, OSError):
        return error.strerror or str(error)
    return error.java_exception.toString()


def create_empty_files(paths: DataFrame, root: str) -> None:
    """Create an empty file at each of the ``paths`` under the existing directory ``root``."""
    spark = paths.sparkSession
    paths, count = storage.materialize_with_count(paths, "empty-files", F.lit(True))
    if not count:
        return
    if isinstance(tree := open_tree(spark, root), HadoopFileTree):
        for (path,) in paths.toLocalIterator():
            storage.create_empty_file(spark, f"{root}/{path}")
        return

    def create_file(path: str) -> tuple:
        tree.create(path).close()
        return ()

    foreach_with_trees(paths, count, create_file, tree)


def copy_files(paths: DataFrame, count: int, source: str, target: str) -> None:
    """Copy files to the new directory ``target``. ``paths`` has relative source and target paths."""
    spark = paths.sparkSession
    storage.make_folder(spark, target)
    source_tree, target_tree = trees = open_tree(spark, source), open_tree(
        spark, target
    )
    if any(isinstance(tree, HadoopFileTree) for tree in trees):
        for source_path, target_path in paths.toLocalIterator():
            storage.copy_file(
                spark, f"{source}/{source_path}", f"{target}/{target_path}"
            )
        return

    def copy_file(source_path: str, target_path: str) -> tuple:
        with source_tree.open(source_path) as src, target_tree.create(
            target_path
        ) as dst:
            shutil.copyfileobj(src, dst)
        return ()

    foreach_with_trees(paths, count, copy_file, *trees)
