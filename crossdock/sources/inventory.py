"""Build an inventory of a directory tree, including files that Spark's own listing skips.

The traversal is breadth-first: each pass lists the folders at one depth in Spark tasks and
materializes the result. Listing returns names only. The files are then repartitioned before being
opened, so one huge folder doesn't cause a straggler task.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage, trees
from crossdock.sources.literals import create_local_df

HEAD_BYTES = 8

_LISTING_SCHEMA = "path string, is_folder boolean, problem string"
_INSPECTION_SCHEMA = "path string, byte_count bigint, head binary, problem string"


def build_inventory(
    spark: SparkSession, root: str, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return one row per file under ``root`` with its relative ``path``, ``byte_count`` and ``head``.

    Unreadable entries have a ``problem`` instead of ``byte_count`` and ``head``. These can include
    folders, whose paths end in '/'.
    """
    storage.require_folder(spark, root, "the input")
    tree, level_dfs = trees.open_tree(spark, root), []
    is_readable = F.isnull("problem")
    is_folder = is_readable & F.col("is_folder")
    is_file = is_readable & ~F.col("is_folder")
    metric_exprs = {"folders": F.count_if(is_folder), "files": F.count_if(is_file)}
    folders_df = create_local_df(spark, [("",)], "path string")
    n_folders = 1
    n_files = 0
    while n_folders:
        listing_df = trees.flat_map_with_trees(
            folders_df, n_folders, partial(trees.listing, tree), _LISTING_SCHEMA, tree
        )
        level_df, metrics = storage.materialize_with_metrics(
            listing_df, "listing", **metric_exprs
        )
        level_dfs.append(level_df)
        folders_df = level_df.filter(is_folder).select("path")
        n_folders = metrics.get("folders", 0)
        n_files += metrics.get("files", 0)

    entries_df = reduce(DataFrame.union, level_dfs)
    inspect = partial(trees.inspection, tree, head_bytes)
    files_df = trees.flat_map_with_trees(
        entries_df.filter(is_file).select("path"),
        n_files,
        inspect,
        _INSPECTION_SCHEMA,
        tree,
    )
    path = F.concat("path", F.when(F.col("is_folder"), "/").otherwise("")).alias("path")
    unreadable_df = entries_df.filter(~is_readable).select(path, "problem")
    return storage.materialize(
        files_df.unionByName(unreadable_df, allowMissingColumns=True), "stock"
    )


def dirname(path: Column | str) -> Column:
    return F.regexp_extract(path, "(?s)(.*)/", 1)


def basename(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)
