"""Export tables as pipe-delimited text, partitioned by branch and year without a shuffle.

Each job overwrites its previous export and returns the exported lines. ``schema`` is the database
schema that contains the tables, if the source requires one.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions.render import format_pipe_line
from crossdock.layouts import exclude_seq_no
from crossdock.operators.checksums import differences
from crossdock.operators.compare import NEW, OLD, both_sides, count_side
from crossdock.operators.sequence import number_in_order
from crossdock.plans.context import Source, open_job
from crossdock.plans.exports.rules import BACKUP, YEARLY, ExportRule
from crossdock.sources.inputs import Inputs
from crossdock.sources.schemas import NEW_LEDGER, OLD_LEDGER
from crossdock.storage import materialize

# Monthly partition flag prefixes for history by trade date and by payment month.
TRADE_FLAG, PAYMENT_FLAG = "TKU0", "SMUR"

COMPANY_TABLES = ("item_master", "item_xref")

_BY_TRADE_DATE = {
    "period": "date",
    "period_columns": ("trade_date",),
    "flag_prefix": TRADE_FLAG,
}
_BY_PAYMENT = {"period_columns": ("pay_year", "pay_month")}

_YEARLY_HISTORY = "yearly_history"
_LEDGER_BY_YEAR = ExportRule(OLD_LEDGER, **_BY_TRADE_DATE)

YEARLY_RULES = (
    _LEDGER_BY_YEAR,
    ExportRule(NEW_LEDGER, period="calendar", flag_prefix=PAYMENT_FLAG, **_BY_PAYMENT),
)
BRANCH_RULES = (ExportRule(OLD_LEDGER), ExportRule(NEW_LEDGER, YEARLY))
BACKUP_RULES = (
    ExportRule(OLD_LEDGER, BACKUP),
    *(ExportRule(table, branch_column=None) for table in COMPANY_TABLES),
)


def _read_tables(
    inputs: Inputs, schema: str | None, names: Sequence[str]
) -> list[DataFrame]:
    return inputs.tables(
        *(f"{schema}.{name}" if schema is not None else name for name in names)
    )


def export_lines(
    inputs: Inputs, rules: Sequence[ExportRule], schema: str | None
) -> DataFrame:
    tables = _read_tables(inputs, schema, [rule.table for rule in rules])
    return reduce(DataFrame.union, map(ExportRule.lines, rules, tables))


def export_by_rules(
    spark: SparkSession,
    source: Source,
    output: str | None,
    export_name: str,
    rules: Sequence[ExportRule],
    schema: str | None = None,
) -> DataFrame:
    """Write every rule's partitions to the output folder ``export_name`` in a single Spark job."""
    inputs, outputs = open_job(spark, source, output)
    lines = export_lines(inputs, rules, schema)
    outputs.write_files(export_name, lines)
    return lines


def rule_file_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rule_file: str,
    schema: str | None = None,
) -> DataFrame:
    """Export the tables configured in a JSON file: a list of objects with ``ExportRule`` fields."""
    try:
        rules = [
            ExportRule(**fields)
            for fields in json.loads(Path(rule_file).read_text("utf-8"))
        ]
    except (OSError, TypeError, json.JSONDecodeError) as error:
        raise InvalidInputError(
            f"can't use the rules in {rule_file}: {error}"
        ) from error
    if not rules:
        raise InvalidInputError(f"{rule_file} has no rules")
    return export_by_rules(spark, source, output, "rule_export", rules, schema)


def history_export_by_year(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Export the history per branch and calendar year, with a monthly partition flag.

    The old ledger is partitioned by trade date and the new one by payment month.
    """
    return export_by_rules(spark, source, output, _YEARLY_HISTORY, YEARLY_RULES, schema)


def history_export_business_year(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Export the history per branch and business year, which runs from December to November."""
    rules = [ExportRule(OLD_LEDGER, period="business", **_BY_PAYMENT)]
    return export_by_rules(
        spark, source, output, "business_year_history", rules, schema
    )


def branch_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Export the old ledger as a daily table and the new one as a yearly table, per branch."""
    return export_by_rules(spark, source, output, "branch_tables", BRANCH_RULES, schema)


def backup_and_whole_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Export the ledger as a backup table per branch, and the company-wide tables unpartitioned."""
    lines = export_by_rules(
        spark, source, output, "backup_tables", BACKUP_RULES, schema
    )
    return lines.drop("seq_no")


def full_table_dump(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tables: Sequence[str] = (OLD_LEDGER, *COMPANY_TABLES),
    schema: str | None = None,
) -> DataFrame:
    """Dump each table in full to its own file, preserving values as stored."""
    inputs, outputs = open_job(spark, source, output)
    dumps = (
        df.select(
            ExportRule(name, branch_column=None).file_name().alias("file_name"),
            format_pipe_line(exclude_seq_no(df.schema), zero_fraction=False).alias(
                "line_text"
            ),
        )
        for name, df in zip(tables, _read_tables(inputs, schema, tables))
    )
    lines = reduce(DataFrame.union, dumps)
    outputs.write_files("table_dumps", lines)
    return lines


def ordered_table_readback(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = NEW_LEDGER,
    columns: Sequence[str] = ("slip_no", "slip_line"),
) -> DataFrame:
    """Export a table ordered by ``seq_no`` and detect gaps in the sequence.

    Returns each row's position, the size of the gap before it, and the selected ``columns``.
    """
    inputs, outputs = open_job(spark, source, output)
    df = inputs.table(table)
    output_cols = {
        "file_name": F.lit(f"{table}.txt"),
        "line_text": format_pipe_line(df.schema),
    }
    outputs.write_files("table_listing", df.withColumns(output_cols), order=["seq_no"])

    numbered = number_in_order(df, [], "seq_no", "row_pos", previous="previous_no")
    gap = F.coalesce(F.col("seq_no") - 1 - F.col("previous_no"), F.lit(0))
    return numbered.select("seq_no", "row_pos", gap.alias("gap_before"), *columns)


def changed_slice_reexport(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Re-export only the (branch, year) partitions that differ between the old and new history.

    This incrementally updates the ledger files written by ``history_export_by_year``: given the
    same output, the result matches a full export of the new rows. Files of unchanged partitions
    are left untouched. Returns the row counts per partition.
    """
    inputs, outputs = open_job(spark, source, output)
    rule = _LEDGER_BY_YEAR
    old, new = (
        df.filter(rule.covers()) for df in inputs.tables(OLD_LEDGER, NEW_LEDGER)
    )
    partition_cols = "branch_code", rule.year().cast("int").alias("trade_year")
    grouped = both_sides(old, new, ["branch_code", *rule.period_columns]).groupBy(
        *partition_cols
    )
    counts = grouped.agg(
        count_side(OLD).alias("old_rows"), count_side(NEW).alias("new_rows")
    )
    matched_count = F.least("old_count", "new_count")
    diff_counts = (
        differences(old, new)
        .groupBy(*partition_cols)
        .agg(
            F.sum(F.col("old_count") - matched_count).alias("lost_rows"),
            F.sum(F.col("new_count") - matched_count).alias("added_rows"),
        )
    )
    partitions = counts.join(diff_counts, ["branch_code", "trade_year"], "left").fillna(
        0
    )
    has_changes = F.expr("lost_rows > 0 OR added_rows > 0")
    partitions = materialize(partitions.withColumn("exported", has_changes), "slices")

    # Safe to collect: at most one row per branch and exported year.
    changed = partitions.filter("exported").select(
        rule.file_name(F.col("trade_year")), "new_rows"
    )
    counts_by_file = dict(changed.collect())
    lines = rule.lines(new).filter(F.col("file_name").isin(list(counts_by_file)))
    outputs.write_files(_YEARLY_HISTORY, lines, keep_others=True)
    for file_name in (
        name for name, row_count in counts_by_file.items() if not row_count
    ):
        outputs.write_empty_file(_YEARLY_HISTORY, file_name)
    return partitions
