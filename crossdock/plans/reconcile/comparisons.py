"""Exact comparisons of an old and a new table. Sequence and audit columns are always ignored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.numbers import exact_sum
from crossdock.functions.render import format_quoted_csv_line
from crossdock.operators import checksums, compare
from crossdock.operators.compare import NEW, OLD
from crossdock.plans.context import Source, open_inputs, open_job
from crossdock.plans.reconcile.sides import TablePair
from crossdock.session import run_concurrently
from crossdock.sinks.text import HOST_TEXT
from crossdock.storage import materialize

# Columns summed in control totals, mapped to their decimal scales.
SUM_COLUMN_SCALES = {"quantity": 2, "amount": 0}

_TYPE_COLUMNS = (
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
)


def schema_compare(
    spark: SparkSession,
    source: Source,
    *,
    old_schema: str = "stage",
    new_schema: str = "trial",
) -> DataFrame:
    """Compare the table definitions of two schemas by column name, before comparing any data.

    ``status`` is 'old_only', 'new_only', 'type_changed', 'moved' or 'same'.
    """
    schema = F.col("table_schema")
    schemas = {OLD: old_schema.lower(), NEW: new_schema.lower()}
    definition = F.struct("ordinal_position", F.struct(*_TYPE_COLUMNS).alias("type"))
    columns = (
        open_inputs(spark, source)
        .table("catalog_columns")
        .filter(schema.isin(*schemas.values()))
        .groupBy("table_name", F.lower("column_name").alias("column_name"))
        .agg(
            *(
                F.min(F.when(schema == schemas[side], definition)).alias(side)
                for side in schemas
            )
        )
    )
    status = (
        F.when(F.isnull(NEW), "old_only")
        .when(F.isnull(OLD), "new_only")
        .when(F.expr("old.type != new.type"), "type_changed")
        .when(F.expr("old.ordinal_position != new.ordinal_position"), "moved")
        .otherwise("same")
    )
    return columns.select(
        "table_name",
        "column_name",
        status.alias("status"),
        *(
            F.col(f"{side}.ordinal_position").alias(f"{side}_position")
            for side in schemas
        ),
        *(F.col(f"{side}.type.data_type").alias(f"{side}_type") for side in schemas),
    )


def table_compare(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sides: TablePair = TablePair(),
) -> DataFrame:
    """Diff two tables, labelling each row 'same' if it is in both, or 'old' or 'new' if in only one.

    Rows and their status are also written as CSV in the host encoding, for use in spreadsheets.
    """
    inputs, outputs = open_job(spark, source, output)
    diff_df = compare.compare_rows(*sides.read(inputs))
    # Use positional column names, because a compared table may have its own status column.
    positional_df = materialize(
        diff_df.toDF(*(f"c{i}" for i in range(len(diff_df.columns)))), "compared"
    )
    line = F.concat_ws(",", "c0", format_quoted_csv_line(positional_df.schema[3:]))
    outputs.write_text("table_compare", positional_df, HOST_TEXT, rows=line)
    return positional_df.toDF(*diff_df.columns)


def table_compare_multiset(
    spark: SparkSession, source: Source, *, sides: TablePair = TablePair()
) -> DataFrame:
    """Compare two tables as multisets, which also detects differences in duplicate counts.

    Only rows in ranges with mismatched checksums are shuffled.
    """
    return checksums.differences(*sides.read(open_inputs(spark, source)))


def table_checksum_tree(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    deepest: int = checksums.DEFAULT_LEVEL,
    sides: TablePair = TablePair(),
) -> DataFrame:
    """Build a checksum tree for each table and find the ranges in which they differ.

    The trees are written to ``old_checksums`` and ``new_checksums`` so that
    ``checksum_tree_compare`` can compare them without reading the source rows. Row differences
    within mismatched ranges are written to ``checksum_differences``. Returns both trees side by
    side, from level 0 (the whole table) to ``deepest``.
    """
    inputs, outputs = open_job(spark, source, output)
    tables = sides.read(inputs)
    fields = checksums.common_fields(*tables)
    trees = (checksums.checksum_tree(df, fields, deepest) for df in tables)
    output_names = f"{OLD}_checksums", f"{NEW}_checksums"
    write_tasks = (
        partial(outputs.write_table, *named_tree)
        for named_tree in zip(output_names, trees)
    )
    ranges = checksums.compare_trees(*run_concurrently(spark, *write_tasks))
    mismatched_leaves = ranges.filter(f"differs AND level = {deepest}")
    digest = checksums.row_digest(fields)
    candidate_dfs = (
        checksums.rows_within(df, digest, mismatched_leaves, deepest) for df in tables
    )
    outputs.tables.replace("checksum_differences", compare.compare_bags(*candidate_dfs))
    return ranges


def checksum_tree_compare(
    spark: SparkSession, source: Source, *, new_source: str | None = None
) -> DataFrame:
    """Compare ``old_checksums`` with ``new_checksums``, reading the latter from ``new_source`` if set.

    Only levels present in both trees are compared.
    """
    sides = TablePair(f"{OLD}_checksums", f"{NEW}_checksums", new_source)
    trees = sides.read(open_inputs(spark, source))
    depths = [
        level
        for tree in trees
        if (level := tree.agg(F.max("level")).first()[0]) is not None
    ]
    return checksums.compare_trees(*trees).filter(
        F.col("level") <= min(depths, default=0)
    )


def column_drift_report(
    spark: SparkSession,
    source: Source,
    *,
    key: Sequence[str] = ("slip_no", "slip_line"),
    sides: TablePair = TablePair(),
) -> DataFrame:
    """List the changed column values for each key present in both tables."""
    return compare.changed_values(*sides.read(open_inputs(spark, source)), key)


def control_total_reconcile(
    spark: SparkSession,
    source: Source,
    *,
    group_by: Sequence[str] = ("branch_code", "pay_year", "pay_month"),
    sides: TablePair = TablePair(),
) -> DataFrame:
    """Reconcile both tables' row counts, quantities and amounts, per branch and month by default."""
    combined_df = compare.both_sides(
        *sides.read(open_inputs(spark, source)), [*group_by, *SUM_COLUMN_SCALES]
    )

    def sum_side(side: str, name: str) -> Column:
        return exact_sum(
            compare.on_side(side, F.col(name)), SUM_COLUMN_SCALES[name]
        ).alias(f"{side}_{name}")

    totals = combined_df.groupBy(*group_by).agg(
        *(compare.count_side(side).alias(f"{side}_rows") for side in (OLD, NEW)),
        *(sum_side(side, name) for name in SUM_COLUMN_SCALES for side in (OLD, NEW)),
    )
    equality_checks = (
        f"{OLD}_{name} = {NEW}_{name}" for name in ("rows", *SUM_COLUMN_SCALES)
    )
    return totals.withColumn("balanced", F.expr(" AND ".join(equality_checks)))
