"""Write lines to plain files on any file system, without routing data through the Spark driver.

Executors first write each file as parts. How the parts are stored and merged into a single file
depends on the file system's capabilities:

- On a mounted file system, each task writes all of its parts to one temporary pack file, regardless
  of which output files they belong to. Tasks then copy the parts to their offsets in parallel.
- On HDFS, the parts are concatenated by linking their blocks.
- Other file systems only support sequential writes, so one task streams each file as a single
  part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock import storage, trees
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import materialize_unless_small
from crossdock.sinks.text import write_lines

# Partition parts by a hash of the file path, so long paths can't exceed file name length limits.
_FILE_ID = "file_id"

# Lines are distributed in blocks of 2**BLOCK_BITS: large enough to amortize the cost of a copy, and
# small enough relative to a task's input that hash partitioning balances the load.
BLOCK_BITS = 10


def write_plain_files(
    lines: DataFrame,
    paths: DataFrame | Column,
    folder: str,
    line_ending: str,
    order: Sequence[str] = (),
    file_key_columns: Sequence[str] = ("path",),
) -> None:
    """Write each row's ``line_bytes`` to the file at its ``path`` under the new ``folder``.

    ``paths`` has one row per file; files with no lines are created empty. If ``file_key_columns``
    identifies files by other columns, ``paths`` is instead an expression that derives the path from
    them. Lines are sorted by ``order`` if given; its first column must be an integer, such as a
    line number. Files are incomplete until this returns, so the folder should be hidden.
    """
    spark = lines.sparkSession
    storage.make_folder(spark, folder)
    with storage.hidden_folder(spark, folder) as staging_folder:
        if mounted_path := storage.get_mounted_path(spark, folder):
            tree = trees.MountedFileTree(mounted_path)
            pack_folder = staging_folder.rpartition("/")[2]
            parts_df = _pack_parts(
                lines, tree, pack_folder, line_ending, order, file_key_columns
            )
            parts_df, paths = _with_paths(parts_df, paths, file_key_columns)
            _copy_parts(paths, parts_df, tree)
        else:
            lines, paths = _with_paths(lines, paths, file_key_columns)
            lines, paths = (
                df.withColumn(_FILE_ID, F.sha2("path", 256)) for df in (lines, paths)
            )
            in_one_part = not storage.can_concatenate(spark, folder)
            write_lines(
                lines,
                staging_folder,
                line_ending,
                [_FILE_ID],
                order,
                in_one_part=in_one_part,
            )
            _link_parts(paths, staging_folder, folder)


def _with_paths(
    df: DataFrame, paths: DataFrame | Column, file_key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``path`` column, computed once per file, and a DataFrame of all paths."""
    if isinstance(paths, Column):
        paths = materialize_unless_small(
            df.select(*file_key_columns).distinct().withColumn("path", paths)
        )
        df = skew_join(df, paths, file_key_columns)
    return df, paths.select("path")


def _pack_parts(
    lines: DataFrame,
    tree: trees.MountedFileTree,
    pack_folder: str,
    line_ending: str,
    order: Sequence[str],
    file_key_columns: Sequence[str],
) -> DataFrame:
    """Write the lines to one pack file per task, and return the location of each part.

    Each task attempt writes its own pack file. Packs from failed attempts are not in the result.
    """
    block_key = [*file_key_columns, "block"]
    lines = lines.withColumn(
        "block", F.shiftright(order[0], BLOCK_BITS) if order else F.lit(0)
    )
    if order:
        # Spread large files across tasks by block. Range partitioning would need an extra scan.
        lines = lines.repartition(*block_key)
    line_bytes = F.coalesce(F.col("line_bytes").cast("binary"), F.lit(b""))
    # Sort by hash first to avoid most comparisons of file names, which often share a prefix.
    terminated_lines = lines.sortWithinPartitions(
        F.xxhash64(*block_key), *block_key, *order
    ).select(
        *block_key,
        F.monotonically_increasing_id().alias("line_id"),
        F.concat(line_bytes, F.lit(line_ending.encode())).alias("bytes"),
    )
    schema = f"{terminated_lines.select(*block_key).schema.toNullable().toDDL()}, {trees.PARTS_SCHEMA}"
    return storage.materialize(
        terminated_lines.mapInArrow(partial(tree.pack, pack_folder), schema), "packed"
    )


def _copy_parts(
    paths: DataFrame, parts_df: DataFrame, tree: trees.MountedFileTree
) -> None:
    file_window = Window.partitionBy("path").orderBy("block", "first_line")
    offset = F.sum("size").over(file_window) - F.col("size")
    joined_df = paths.join(parts_df, "path", "left")
    offsets_df = joined_df.select(
        "pack", "path", offset.alias("offset"), "size", "start"
    )
    offsets_df, part_count = storage.materialize_with_count(
        offsets_df, "parts", F.lit(True)
    )
    trees.foreach_with_trees(
        offsets_df, part_count * trees.FILES_PER_PART, tree.place, tree
    )


def _link_parts(paths: DataFrame, staging_folder: str, folder: str) -> None:
    spark = paths.sparkSession
    for path, file_id in paths.toLocalIterator():
        partition_path, target_path = (
            f"{staging_folder}/{_FILE_ID}={file_id}",
            f"{folder}/{path}",
        )
        if not (
            part_names := sorted(storage.list_visible_names(spark, partition_path))
        ):
            storage.create_empty_file(spark, target_path)
            continue
        first_part, *remaining_parts = (
            f"{partition_path}/{name}" for name in part_names
        )
        if remaining_parts:
            storage.concatenate(spark, first_part, remaining_parts)
        storage.make_folder(spark, target_path.rpartition("/")[0])
        storage.replace_file(spark, first_part, target_path)
