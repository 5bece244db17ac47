"""Repair an inconsistent table copy by applying a delta instead of doing a full reload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.commits import VERSION_COLUMN
from crossdock.errors import ReconciliationError, InvalidInputError
from crossdock.functions.render import format_pipe_line, named
from crossdock.layouts import find_sequence_column
from crossdock.operators.checksums import (
    common_fields,
    differences,
    differing_parts,
    row_digest,
)
from crossdock.operators.compare import NEW, OLD, both_sides, count_side, on_side
from crossdock.operators.joins import skew_join
from crossdock.operators.sequence import get_max_sequence_number, number_in_order
from crossdock.plans.context import Source, open_job
from crossdock.plans.reconcile.sides import TablePair
from crossdock.sources.patches import DELETED, INSERTED, apply_patches
from crossdock.storage import materialize, materialize_with_count

KEPT = "kept"


def _digest(old_df: DataFrame, new_df: DataFrame) -> Column:
    return F.unhex(row_digest(common_fields(old_df, new_df))).alias("digest")


def materialize_digests(old_df: DataFrame, new_df: DataFrame) -> list[DataFrame]:
    """Materialize each table's row ``digest`` and sequence ``number`` to avoid rehashing."""
    digest = _digest(old_df, new_df)
    digest_dfs = [
        df.select(digest, _sequence_number(df).alias("number"))
        for df in (old_df, new_df)
    ]
    return [materialize(df, "digests") for df in digest_dfs]


def pair_rows_by_digest(
    old_digests_df: DataFrame, new_digests_df: DataFrame
) -> DataFrame:
    """Pair rows with the same ``digest`` in sequence order, as ``old_seq_no`` and ``new_seq_no``.

    An unmatched row has null for the other side. Only digests and sequence numbers are shuffled.
    Digests that occur at most once per side, as nearly all do, are paired in a single aggregation.
    Duplicates are ranked in blocks, which scales to any number of copies.
    """
    combined_df = both_sides(old_digests_df, new_digests_df, ["digest", "number"])
    seq_no_aggs = [
        F.min(on_side(side, F.col("number"))).alias(f"{side}_seq_no")
        for side in (OLD, NEW)
    ]

    has_duplicates = (F.greatest(count_side(OLD), count_side(NEW)) > 1).alias("repeats")
    summary_df = materialize(
        combined_df.groupBy("digest").agg(has_duplicates, *seq_no_aggs), "contents"
    )
    duplicate_digests_df = materialize(
        summary_df.filter("repeats").select("digest"), "repeated"
    )
    # Ranking reads its input twice, so materialize it to avoid a second scan of all digests.
    duplicates_df = materialize(
        skew_join(combined_df, duplicate_digests_df, ["digest"], "left_semi"), "copies"
    )
    ranked_df = number_in_order(duplicates_df, ["digest", "side"], "number", "rank")
    paired_df = ranked_df.groupBy("digest", "rank").agg(*seq_no_aggs).drop("rank")
    return summary_df.filter("NOT repeats").select(*paired_df.columns).union(paired_df)


def _sequence_number(df: DataFrame) -> Column:
    if (sequence_col := find_sequence_column(df.columns)) is None:
        raise InvalidInputError(
            "both tables need a sequence column that tells their rows apart"
        )
    return named(sequence_col).cast("bigint")


def _select_by_sequence_numbers(df: DataFrame, seq_nos_df: DataFrame) -> DataFrame:
    """Select and materialize the rows with the given sequence numbers."""
    keys_df = seq_nos_df.toDF("_wanted")
    join_condition = _sequence_number(df) == F.col("_wanted")
    return materialize(df.join(keys_df, join_condition, "left_semi"), "changed")


def plan_repair(
    old_df: DataFrame,
    new_df: DataFrame,
    old_digests_df: DataFrame,
    new_digests_df: DataFrame,
) -> DataFrame:
    """Build the patch that syncs ``new_df`` to ``old_df``, with ``new_seq_no`` and ``old_seq_no``.

    Digests come from :func:`materialize_digests`, and are paired only in ranges whose checksums
    differ. Inserted rows keep their original order and are numbered after the new table's maximum
    sequence number.
    """
    max_seq_no = get_max_sequence_number(new_digests_df, "number")
    range_dfs = differing_parts(old_digests_df, new_digests_df, F.hex("digest"))
    mismatched_dfs = [materialize(df, "differing") for df in range_dfs]
    unmatched_df = pair_rows_by_digest(*mismatched_dfs).filter(
        "old_seq_no IS NULL OR new_seq_no IS NULL"
    )
    diff_df = materialize(unmatched_df, "unpaired")
    old_df = _select_by_sequence_numbers(old_df, diff_df.select("old_seq_no"))
    new_df = _select_by_sequence_numbers(new_df, diff_df.select("new_seq_no"))
    # Rehash these few rows, since only the digest distinguishes rows that share a sequence number.
    digest = _digest(old_df, new_df)
    sequence_field, *data_fields = new_df.schema

    def build_row_struct(seq_no: Column, source_cols: list[str]) -> Column:
        available_cols = {name.lower() for name in source_cols}
        values = (
            named(f.name) if f.name.lower() in available_cols else F.lit(None)
            for f in data_fields
        )
        typed_values = (
            v.cast(f.dataType).alias(f.name)
            for v, f in zip([seq_no, *values], new_df.schema)
        )
        return F.struct(*typed_values).alias("row")

    existing_df = new_df.select(
        _sequence_number(new_df).alias("new_seq_no"),
        digest,
        build_row_struct(_sequence_number(new_df), new_df.columns),
    )
    deletes_df = existing_df.join(diff_df, ["new_seq_no", "digest"]).withColumn(
        "action", F.lit(DELETED)
    )

    missing_df = number_in_order(
        diff_df.filter(F.isnull("new_seq_no")), [], "old_seq_no", "place"
    )
    numbered_df = missing_df.withColumn("new_seq_no", F.col("place") + max_seq_no)
    candidates_df = old_df.select(
        _sequence_number(old_df).alias("old_seq_no"),
        digest,
        build_row_struct(F.lit(None), old_df.columns),
    )
    assigned_seq_no = F.col("new_seq_no").cast(sequence_field.dataType)
    inserts_df = candidates_df.join(numbered_df, ["old_seq_no", "digest"]).withColumns(
        {
            "action": F.lit(INSERTED),
            "row": F.col("row").withField(f"`{sequence_field.name}`", assigned_seq_no),
        }
    )
    key = F.struct(F.col("row")[sequence_field.name].alias(sequence_field.name)).alias(
        "key"
    )
    columns = ["new_seq_no", "action", "old_seq_no", key, "row"]
    return deletes_df.select(*columns).union(inserts_df.select(*columns))


def table_delta_repair(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sides: TablePair = TablePair(),
    list_kept: bool = True,
) -> DataFrame:
    """Sync a table copy with the old table by deleting extra rows and inserting missing ones.

    The job operates on the output's copy of the new table, which is created on first use. It writes
    only the deleted and inserted rows, as a single patch that both applies the change and serves as
    the table's change log. The patch is committed only after verifying that the patched table
    matches the old one. Sequence and audit columns are excluded from the comparison and preserved
    on unchanged rows.

    Returns the changed rows with their ``action``. With ``list_kept``, also returns the unchanged
    rows, which requires pairing both tables in full.
    """
    inputs, outputs = open_job(spark, source, output)
    (old_df, new_df), name, tables = sides.read(inputs), sides.new_name, outputs.tables
    if not tables.has(name):
        tables.replace(name, new_df)
    change_log = tables.changes(name)
    version = change_log.version() + 1
    new_df = tables.read(name)
    digest_dfs = materialize_digests(old_df, new_df)
    patch_df, change_count = materialize_with_count(
        plan_repair(old_df, new_df, *digest_dfs), "patch", F.lit(True)
    )
    if not differences(
        old_df,
        apply_patches(new_df, patch_df.withColumn(VERSION_COLUMN, F.lit(version))),
    ).isEmpty():
        raise ReconciliationError(
            f"{name} would still differ after its repair, and is left as it was"
        )
    if change_count:
        change_log.commit(patch_df, version)

    report_df = patch_df.drop("key")
    if list_kept:
        existing_df = new_df.select(
            _sequence_number(new_df).alias("new_seq_no"), F.struct("*").alias("row")
        )
        unchanged_df = existing_df.join(
            pair_rows_by_digest(*digest_dfs).drop("digest").dropna(), "new_seq_no"
        )
        report_df = report_df.unionByName(
            unchanged_df.withColumn("action", F.lit(KEPT))
        )
    outcome = F.struct("new_seq_no", "action", "old_seq_no").alias("_outcome")
    row_text = format_pipe_line(new_df.schema[1:]).alias("row_text")
    return report_df.select(outcome, "row.*").select("_outcome.*", row_text)
