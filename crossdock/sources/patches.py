"""Merge-on-read, row-level changes to a stored table.

Each row of a patch has an ``action``. A deletion has a ``key``, a struct of some of the table's
columns, and removes the matching rows that existed before the patch. An insertion also has the full
new ``row``. Base files are never rewritten, so a patch's cost scales with the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.commits import VERSION_COLUMN
from crossdock.functions.render import named
from crossdock.operators.joins import look_up, skew_join
from crossdock.storage import materialize

DELETED, INSERTED = "deleted", "inserted"


def apply_patches(base_df: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply all versions in ``changes`` to ``base_df``, or to an empty table if it is None."""
    # Avoid 'row.*', which aliases every field. The optimizer would expand a filter on the whole
    # row, such as one on its hash, for every combination of aliases: 2 ** columns variants.
    inserted_df = _surviving_insertions(changes).select(F.inline(F.array("row")))
    if base_df is None:
        return inserted_df
    deleted_keys = changes.filter(F.col("action") == DELETED).select("key")
    return look_up(
        base_df, [_key_struct(changes)], deleted_keys, ["key"], "left_anti"
    ).unionByName(inserted_df)


def build_inverse_patch(base_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one patch that reverts all ``changes``, given the table's prior state ``base_df``.

    The patch contains the full rows of every key with a net change. The table is scanned once, and
    only the rows of changed keys are compared.
    """
    key = _key_struct(changes)
    original_df = materialize(
        look_up(base_df, [key], changes.select("key"), ["key"], "left_semi"), "old"
    )
    insertions, deletions = (
        df.select(
            F.lit(action).alias("action"), key.alias("key"), F.struct("*").alias("row")
        )
        for action, df in (
            (INSERTED, original_df),
            (DELETED, apply_patches(original_df, changes)),
        )
    )
    inverse_df = materialize(insertions.union(deletions), "touched")
    count_delta = F.sum(F.when(F.col("action") == DELETED, 1).otherwise(-1)).alias(
        "surplus"
    )
    diff_df = inverse_df.groupBy("key", "row").agg(count_delta).filter("surplus != 0")
    return skew_join(inverse_df, diff_df, ["key"], "left_semi").select(
        *inverse_df.columns
    )


def net_changes(changes: DataFrame, from_empty: bool) -> DataFrame:
    """Compact ``changes`` by dropping insertions that are later deleted.

    With ``from_empty``, they are the full history of an initially empty table, so deletions are
    dropped too.
    """
    insertions = _surviving_insertions(changes)
    return (
        insertions
        if from_empty
        else insertions.union(changes.filter(F.col("action") == DELETED))
    )


def _key_struct(changes: DataFrame) -> Column:
    key_type = changes.schema["key"].dataType
    return F.struct(*map(named, key_type.names)).cast(key_type.toNullable())


def _surviving_insertions(changes: DataFrame) -> DataFrame:
    action = F.col("action")
    latest_deletions = (
        changes.filter(action == DELETED)
        .groupBy("key")
        .agg(F.max(VERSION_COLUMN).alias("deleted_at"))
    )
    joined_df = skew_join(
        changes.filter(action == INSERTED), latest_deletions, ["key"], "left"
    )
    return joined_df.filter(
        f"deleted_at IS NULL OR deleted_at <= {VERSION_COLUMN}"
    ).select(*changes.columns)
