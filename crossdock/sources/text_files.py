"""Read a folder tree of text files into one row per line, with source file and line number."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossdock import storage, trees
from crossdock.operators.partitions import (
    UNITS_PER_TASK,
    fits_broadcast,
    materialize_unless_small,
)
from crossdock.session import clone_session
from crossdock.sources.inventory import dirname, basename, build_inventory

_BYTES_PER_TASK = 16 * 2**20

# Estimated cost of opening a file. With Spark's 4 MB default, a task gets only a few small files.
_FILE_OPEN_COST_BYTES = 32 * 2**10

# Spark writes a logical file as a folder of part files: [folder=F/]file_name=N/part-00001...
_PARTS_PATH = (
    r"(?s)\A(?:(.*?)/)??(?:folder=([^/]*)/)?file_name=([^/]*)/part-(\d+)[^/]*\z"
)
_EMPTY_NAME = "__HIVE_DEFAULT_PARTITION__"

# Names that Spark's readers skip, and the path prefix ending at the last such name.
_HIDDEN = r"(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)"
_HIDDEN_PATH = rf"(?s)\A((?:.*/)?{_HIDDEN})(?:/|\z)"

# Spark never reads files under a folder with this name, even if it is passed explicitly.
_STREAM_LOG = "_spark_metadata"

# Checksum files that Hadoop writes next to local files and omits from its own listings.
_CHECKSUM_FILE = r"(?s)(?:\A|/)\.[^/]*\.crc\z"

# Hidden folders are passed to Spark explicitly. Above this limit, their files are copied instead.
MAX_HIDDEN_FOLDERS = 10_000

# In escaped names, this marker and an optional preceding dot decode to the empty string.
EMPTY_ESCAPE = "%-"


def read_lines(
    spark: SparkSession,
    root: str,
    *,
    line_end: str | None = None,
    escaped: bool = False,
    hidden_folders: Iterable[str] = (),
) -> DataFrame:
    """Read files under ``root`` as ``folder``, ``file_name``, ``line_no`` and ``line_bytes``.

    The line separator is ``line_end``, or CR, LF or CRLF by default. These bytes never occur inside
    a Windows-31J or UTF-8 character, so large files are split across tasks before decoding. Set
    ``escaped`` for trees written by ``write_file_tree``. Spark scans a hidden folder only if its
    relative path is listed in ``hidden_folders``.
    """
    storage.require_folder(spark, root, "the input")
    scan_paths = _get_scan_paths(root, hidden_folders)
    text_df = _create_scan_session(spark).read.text(
        scan_paths, lineSep=line_end, recursiveFileLookup=True
    )
    return _add_line_numbers(
        _materialize_lines(spark, with_file_split(text_df)),
        storage.qualify_path(spark, root),
        escaped,
    )


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Clone the session, tuned to balance a few large files and many small ones across tasks.

    Coalescing would cause skew: splits are sorted by size, so one task gets all the large ones.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    listing_parallelism = UNITS_PER_TASK * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.maxPartitionBytes": min(max_partition_bytes, _BYTES_PER_TASK),
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    return clone_session(spark, settings)


def _get_scan_paths(root: str, hidden_folders: Iterable[str]) -> list[str]:
    glob_escaped_paths = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{root}/{path}") for path in hidden_folders
    )
    return [os.fspath(root), *glob_escaped_paths]


class DeliveryTree:
    """A tree of delivered files, including those that Spark's readers would silently skip.

    ``files`` is the file inventory. ``is_hidden`` marks files whose name, or any parent folder's
    name, starts with '_' or '.'. Hidden folders are read in place; ``is_unreachable`` marks files
    that Spark can only read under another name. ``flaw`` is 'unreadable', 'empty' or null.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, os.fspath(root)
        path = F.col("path")
        hidden_prefix = F.regexp_extract("path", _HIDDEN_PATH, 1)
        flaw = F.when(F.isnotnull("problem"), "unreadable").when(
            F.col("byte_count") == 0, "empty"
        )
        inventory_df = build_inventory(spark, self.root).filter(
            ~path.rlike(_CHECKSUM_FILE)
        )
        inventory_df = inventory_df.withColumns(
            {"flaw": flaw, "is_hidden": hidden_prefix != ""}
        )
        is_unreachable = (hidden_prefix == path) | F.array_contains(
            F.split(path, "/"), _STREAM_LOG
        )
        reachable_hidden_df = inventory_df.filter(
            F.col("is_hidden") & F.isnull("flaw") & ~is_unreachable
        )
        folders = (
            reachable_hidden_df.select(hidden_prefix)
            .distinct()
            .limit(MAX_HIDDEN_FOLDERS + 1)
            .collect()
        )
        if len(folders) > MAX_HIDDEN_FOLDERS:
            folders, is_unreachable = [], F.col("is_hidden")
        self._hidden_folders = sorted(folder for (folder,) in folders)
        self.files = inventory_df.withColumn(
            "is_unreachable", is_unreachable & F.isnull("flaw")
        )

    def mark(self, flaw: Column) -> None:
        """Fill nulls in the ``flaw`` column from the given expression."""
        self.files = self.files.withColumn("flaw", F.coalesce("flaw", flaw))

    def _revealed(self, condition: Column) -> str | None:
        """Copy matching unreachable files to a scratch folder under URL-encoded names.

        Return the folder, or None if no files match.
        """
        encoded_path = F.url_encode("path")
        for search, replacement in (
            ("+", "%20"),
            ("_", "%5F"),
            ("*", "%2A"),
            ("%2F", "/"),
        ):
            encoded_path = F.replace(encoded_path, F.lit(search), F.lit(replacement))
        visible_path = F.regexp_replace(encoded_path, r"(?<![^/])\.", "%2E").alias(
            "visible"
        )
        paths_df = self.files.filter(F.col("is_unreachable") & condition).select(
            "path", visible_path
        )
        if not (file_count := paths_df.count()):
            return None
        scratch_path = storage.new_scratch_path(self.spark, "revealed")
        trees.copy_files(paths_df, file_count, self.root, scratch_path)
        return scratch_path

    def lines(self) -> DataFrame:
        """Read lines like :func:`read_lines`, including those of hidden files."""
        lines_df = read_lines(
            self.spark, self.root, hidden_folders=self._hidden_folders
        )
        scratch_path = self._revealed(F.lit(True))
        return (
            lines_df.union(read_lines(self.spark, scratch_path, escaped=True))
            if scratch_path
            else lines_df
        )

    def contents(self, substring: str) -> DataFrame:
        """Return ``path`` and ``content`` of files whose lowercased name contains ``substring``."""
        name_matches = F.lower(basename("path")).contains(substring)
        glob_pattern = "".join(
            f"[{c}{c.upper()}]" if c.isalpha() else "*" for c in f"*{substring}*"
        )

        def read_binary_files(
            root: str, hidden_folders: Iterable[str] = ()
        ) -> DataFrame:
            reader = self.spark.read.format("binaryFile")
            reader = reader.options(
                recursiveFileLookup=True, pathGlobFilter=glob_pattern
            )
            start = len(storage.qualify_path(self.spark, root).rstrip("/")) + 2
            relative_path = F.substr("path", F.lit(start)).alias("path")
            return reader.load(_get_scan_paths(root, hidden_folders)).select(
                relative_path, "content"
            )

        contents_df = read_binary_files(self.root, self._hidden_folders)
        if scratch_path := self._revealed(name_matches):
            contents_df = contents_df.union(
                read_binary_files(scratch_path).withColumn(
                    "path", decode_percent_escapes("path")
                )
            )
        return contents_df.filter(name_matches)


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Select the raw lines of a batch or streaming text scan, each with its source file split."""
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary").alias("line_bytes"),
    )


def number_lines(scan_df: DataFrame, root: str, *, escaped: bool = False) -> DataFrame:
    """Add consecutive, 1-based line numbers per file to the output of :func:`with_file_split`.

    Lines get consecutive IDs within each split as they are read, and are then materialized. Line
    numbers are computed from each split's first ID and row count, which avoids sorting the lines.
    """
    return _add_line_numbers(
        _materialize_lines(scan_df.sparkSession, scan_df), root, escaped
    )


def _materialize_lines(spark: SparkSession, scan_df: DataFrame) -> DataFrame:
    """Write the lines with IDs and read them back in ``spark``, whichever session ran the scan."""
    path = storage.new_scratch_path(spark, "lines")
    lines_df = scan_df.withColumn("id", F.monotonically_increasing_id())
    lines_df.write.parquet(path)
    return spark.read.schema(lines_df.schema).parquet(path)


def _add_line_numbers(lines_df: DataFrame, root: str, escaped: bool) -> DataFrame:
    split_keys = ["file_path", "file_block_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("id").alias("first_id"), F.count("*").alias("size")
    )
    file_window = Window.partitionBy("folder", "file_name").orderBy("part", *split_keys)
    line_offset = (
        F.sum("size").over(file_window) - F.col("size") - F.col("first_id") + 1
    )
    offsets_df = materialize_unless_small(
        splits_df.withColumns(_parse_file_path_columns(root, escaped)).withColumn(
            "shift", line_offset
        )
    )
    if not fits_broadcast(offsets_df):
        # Avoid a sort-merge join, which would sort all lines by paths with long common prefixes.
        offsets_df = offsets_df.hint("shuffle_hash")
    return lines_df.join(offsets_df, split_keys).select(
        "folder",
        "file_name",
        (F.col("id") + F.col("shift")).alias("line_no"),
        "line_bytes",
    )


def decode_percent_escapes(text: Column | str) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _parse_file_path_columns(root: str, escaped: bool) -> dict[str, Column]:
    """Parse ``file_path`` into the folder relative to ``root``, file name and part number."""
    relative_path = F.substr(
        decode_percent_escapes("file_path"), F.lit(len(root.rstrip("/")) + 2)
    )
    is_part_file = relative_path.rlike(_PARTS_PATH)
    parent, folder, name, part = (
        F.regexp_extract(relative_path, _PARTS_PATH, i) for i in range(1, 5)
    )
    folder, name = (
        decode_percent_escapes(F.replace(text, F.lit(_EMPTY_NAME)))
        for text in (folder, name)
    )
    part_file_cols = (
        F.array_join(F.array_remove(F.array(parent, folder), ""), "/"),
        name,
    )
    plain_file_cols = dirname(relative_path), basename(relative_path)
    if escaped:
        empty_escape_pattern = rf"\.?{EMPTY_ESCAPE}"
        plain_file_cols = [
            decode_percent_escapes(F.regexp_replace(text, empty_escape_pattern, ""))
            for text in plain_file_cols
        ]
    return {
        "folder": F.when(is_part_file, part_file_cols[0]).otherwise(plain_file_cols[0]),
        "file_name": F.when(is_part_file, part_file_cols[1]).otherwise(
            plain_file_cols[1]
        ),
        "part": F.when(is_part_file, part.try_cast("bigint")),
    }
