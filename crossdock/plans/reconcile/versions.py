"""Maintenance jobs for repaired tables: patch history, rollback and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.commits import VERSION_COLUMN
from crossdock.errors import ReconciliationError, InvalidInputError
from crossdock.functions.render import format_pipe_line
from crossdock.operators.checksums import checksum_tree, compare_trees
from crossdock.sources.literals import create_local_df
from crossdock.sources.parquet import ParquetFolder
from crossdock.sources.patches import (
    DELETED,
    INSERTED,
    build_inverse_patch,
    apply_patches,
)
from crossdock.sources.schemas import NEW_LEDGER
from crossdock.storage import materialize_with_count, require_folder


def _open_patched(spark: SparkSession, folder: str, table: str) -> ParquetFolder:
    require_folder(spark, folder, "the source")
    tables = ParquetFolder(spark, folder)
    if not tables.version(table):
        raise InvalidInputError(f"{tables.path(table)} has no patches")
    return tables


def table_patch_history(
    spark: SparkSession, source: str, *, table: str = NEW_LEDGER
) -> DataFrame:
    """Count the deletes and inserts per version of a patched table, using only its change log."""
    changes_df = _open_patched(spark, source, table).changes(table).read()
    action_counts = (
        F.count_if(F.col("action") == action).alias(action)
        for action in (DELETED, INSERTED)
    )
    return (
        changes_df.groupBy(VERSION_COLUMN).agg(*action_counts).orderBy(VERSION_COLUMN)
    )


def table_repair_undo(
    spark: SparkSession, source: str, *, table: str = NEW_LEDGER, version: int
) -> DataFrame:
    """Restore a repaired copy to ``version``, where 0 is the state before its first repair.

    Use this when the old table turns out to have been the incorrect one. The job appends one patch
    containing the differing rows, so it is reversible and idempotent. The patch is committed only
    after verifying that the checksums of all columns match the target version. Returns the patch
    rows: ``new_seq_no``, ``action`` and ``row_text``.
    """
    tables = _open_patched(spark, source, table)
    change_log = tables.changes(table)
    latest_version = change_log.version()
    changes_df = change_log.between(version, latest_version)
    if "new_seq_no" not in changes_df.columns:
        raise InvalidInputError(f"the patches of {tables.path(table)} are no repairs")
    target_df = tables.read_version(table, version)
    [sequence_col] = changes_df.schema["key"].dataType.names
    seq_no_exprs = {"new_seq_no": F.col("key")[sequence_col], "old_seq_no": F.lit(None)}
    inverse_df = build_inverse_patch(target_df, changes_df).withColumns(
        {name: seq_no.cast("bigint") for name, seq_no in seq_no_exprs.items()}
    )
    inverse_df = inverse_df.withColumn(
        VERSION_COLUMN, F.lit(latest_version + 1)
    ).select(*changes_df.columns)
    patch_df, change_count = materialize_with_count(inverse_df, "patch", F.lit(True))
    restored_df = apply_patches(tables.read_version(table, latest_version), patch_df)
    root_checksums = (
        checksum_tree(df, target_df.schema, deepest=0)
        for df in (target_df, restored_df)
    )
    if not compare_trees(*root_checksums).filter("differs").isEmpty():
        raise ReconciliationError(
            f"{table} would not equal its version {version}, and is left as it was"
        )
    if change_count:
        change_log.commit(patch_df, latest_version + 1)
    outcome = F.struct("new_seq_no", "action").alias("_outcome")
    row_text = format_pipe_line(target_df.schema[1:]).alias("row_text")
    return patch_df.select(outcome, "row.*").select("_outcome.*", row_text)


def table_patch_fold(
    spark: SparkSession, source: str, *, table: str = NEW_LEDGER
) -> DataFrame:
    """Compact a patched table into a snapshot, so readers can skip all existing patches.

    Earlier versions remain readable. Returns the snapshot's ``folder`` and ``row_count``. The
    snapshot is plain Parquet that any tool can read.
    """
    snapshot_folder = _open_patched(spark, source, table).fold(table)
    row = snapshot_folder, spark.read.parquet(snapshot_folder).count()
    return create_local_df(spark, [row], "folder string, row_count bigint")
