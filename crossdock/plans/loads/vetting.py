"""Pre-load data quality reports that profile delivered files and preview how they would be parsed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossdock.functions import numbers, times
from crossdock.functions.cells import (
    COMMA,
    get_cell,
    count_cells,
    split_cells,
    strip_trailing_separators,
)
from crossdock.functions.text import decoded, trimmed
from crossdock.layouts import FILE_NAME_COLUMN, ColumnSpec, TableSpec
from crossdock.operators.joins import look_up
from crossdock.plans.context import Source, open_inputs, open_job
from crossdock.plans.loads.catalog_loads import is_plain_entry
from crossdock.plans.loads.declared_loads import ARRIVALS_TYPE
from crossdock.plans.loads.loader import read_schema_layouts
from crossdock.sources.catalog import describe_columns
from crossdock.sources.inputs import Inputs
from crossdock.sources.literals import create_local_df
from crossdock.sources.manifest import (
    HOST_FILE_KEY,
    JOB_TYPES,
    PLAIN_JOB,
    is_data_line,
    is_job,
    join_host_files,
    read_entries,
    filter_to_entry_range,
)
from crossdock.storage import materialize


def catalog_table_specs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loader metadata for each catalog column: kind, role, width and fixed-width start."""
    return describe_columns(open_inputs(spark, source).table("catalog_columns"))


def host_file_intake_report(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each host file for EOF markers and empty, corrupt, duplicate and ragged lines.

    All metrics except ``line_count`` and ``end_mark_lines`` exclude lines with an EOF marker.
    """
    lines = open_inputs(spark, source).table("host_lines")
    # Group by content first to distribute large files across tasks and decode each distinct line once.
    distinct_lines = lines.groupBy(*HOST_FILE_KEY, "line_bytes").agg(
        F.count("*").alias("copies")
    )
    text = F.col("text")
    stripped_text = F.col("filled")
    occurrences = F.col("copies")
    line_stats = (
        distinct_lines.withColumn("text", F.when(is_data_line(), decoded("line_bytes")))
        .withColumns(
            {
                "cells": count_cells(text, COMMA),
                "filled": strip_trailing_separators(text, COMMA),
            }
        )
        .withColumn("trailing", F.octet_length(text) - F.octet_length(stripped_text))
    )

    def count_lines_where(condition: Column, weight: Column = occurrences) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    stripped_cell_count = F.when(stripped_text == "", 0).otherwise(
        F.col("cells") - F.col("trailing")
    )
    return line_stats.groupBy(*HOST_FILE_KEY).agg(
        F.sum(occurrences).alias("line_count"),
        count_lines_where(text.isNull()).alias("end_mark_lines"),
        count_lines_where(text == "").alias("empty_lines"),
        count_lines_where(text.contains("\ufffd")).alias("damaged_lines"),
        count_lines_where(text.isNotNull(), occurrences - 1).alias("repeated_lines"),
        F.min("cells").alias("min_cells"),
        F.max("cells").alias("max_cells"),
        F.max(stripped_cell_count).alias("max_filled_cells"),
        F.max(F.length(text)).alias("max_chars"),
    )


def unlisted_file_report(spark: SparkSession, source: Source) -> DataFrame:
    """List delivered host files that have no load entry in the manifest, with their data line counts.

    Loads report files that are listed but missing. This finds the reverse: files they would skip.
    """
    inputs = open_inputs(spark, source)
    line_count = F.count_if(is_data_line()).alias("line_count")
    files = materialize(
        inputs.table("host_lines").groupBy(*HOST_FILE_KEY).agg(line_count), "files"
    )
    load_entries = read_entries(inputs.table("job_manifest")).filter(
        F.col("job_type").isin(*JOB_TYPES)
    )
    return files.join(join_host_files(load_entries, files), HOST_FILE_KEY, "left_anti")


def _cell_violation(text: Column, columns: Sequence[ColumnSpec]) -> Column:
    """Return the reason a cell violates its column's ``kind`` or limits, or null if it is valid."""
    kind = F.col("kind")
    is_nonblank = trimmed(text) != ""

    def fails_decimal_parse(precision: int, scale: int) -> Column:
        matches_type = F.expr(f"precision = {precision} AND scale = {scale}")
        return matches_type & numbers.parse_number(text, precision, scale).isNull()

    # A cast needs a literal type, so build one check for each decimal type in use.
    decimal_types = sorted(
        {(c.precision, c.scale) for c in columns if c.kind == "numeric"}
    )
    parse_failed = reduce(
        or_, starmap(fails_decimal_parse, decimal_types), F.lit(False)
    )
    # A value with an extreme exponent can also evaluate to zero, which never overflows.
    overflows = parse_failed & (text.try_cast("double") != 0)
    numeric_violation = F.when(numbers.is_number(text), F.when(overflows, "too_large"))
    return (
        F.when(kind == "text", F.when(F.length(text) > F.col("max_length"), "too_long"))
        .when(kind == "numeric", numeric_violation.when(is_nonblank, "bad_number"))
        .when(
            kind == "integer",
            F.when(numbers.parse_integer(text).isNull(), "bad_integer"),
        )
        .when(times.strict_time(text).isNull() & is_nonblank, "bad_time")
    )


def _build_column_rules(spark: SparkSession, specs: Sequence[TableSpec]) -> DataFrame:
    """Build the column validation rules, keyed by layout ID and ``cell`` index."""
    rules = [
        (
            layout_id,
            index,
            c.position,
            c.name,
            c.kind,
            c.precision,
            c.scale,
            c.max_length,
        )
        for layout_id, spec in enumerate(specs)
        for index, c in enumerate(spec.cell_columns)
        if c.key != FILE_NAME_COLUMN
    ]
    return create_local_df(
        spark,
        rules,
        "layout int, cell int, ordinal_position int, column_name string, kind string, "
        "precision int, scale int, max_length int",
    )


def load_reject_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    schema: str = "stage",
) -> DataFrame:
    """List every cell that the plain loader would coerce to zero or null, reject or let overflow.

    ``reason`` is 'bad_integer', 'bad_number', 'too_large', 'bad_time' or 'too_long'. The
    violations are also written to the ``load_rejects`` table.
    """
    inputs, outputs = open_job(spark, source, output)
    layouts = read_schema_layouts(inputs, schema)
    specs = list(dict.fromkeys(layouts.values()))
    layout_ids = [(table, specs.index(spec)) for table, spec in layouts.items()]
    # Safe to broadcast: both tables are bounded by the catalog, whose size is validated.
    table_layouts = F.broadcast(
        create_local_df(spark, layout_ids, "target_table string, layout int")
    )
    rules = F.broadcast(_build_column_rules(spark, specs))

    entries = read_entries(inputs.table("job_manifest")).filter(is_plain_entry())
    lines = filter_to_entry_range(inputs.table("host_lines"), entries).filter(
        is_data_line()
    )
    load_entries = entries.join(table_layouts, "target_table")
    cells = F.posexplode_outer(split_cells(decoded("line_bytes"), COMMA))
    reason = _cell_violation(
        F.col("cell_text"), [column for spec in specs for column in spec.columns]
    )
    checked_cells = (
        look_up(
            lines,
            HOST_FILE_KEY,
            load_entries,
            HOST_FILE_KEY,
            "inner",
            entry_no="entry_no",
            layout="layout",
        )
        .select("entry_no", "line_no", "layout", cells.alias("cell", "cell_text"))
        .join(rules, ["layout", "cell"])
        .withColumn("reason", reason)
        .select(
            "entry_no",
            "line_no",
            "ordinal_position",
            "column_name",
            "reason",
            "cell_text",
        )
    )
    return outputs.write_table(
        "load_rejects", checked_cells.filter(F.col("reason").isNotNull())
    )


def _count_cell_values(
    inputs: Inputs, prefix: str, indexes: Sequence[int]
) -> DataFrame:
    """Count occurrences of each value at the given cell indexes in files matching ``prefix``."""
    lines = inputs.table("host_lines").filter(
        F.col("file_name").startswith(prefix) & is_data_line()
    )
    return (
        lines.select(split_cells(decoded("line_bytes"), COMMA).alias("cells"))
        .select(
            F.explode(F.array(*(get_cell("cells", index) for index in indexes))).alias(
                "cell_text"
            )
        )
        .groupBy("cell_text")
        .agg(F.count("*").alias("cell_count"))
    )


def number_policy_compare(
    spark: SparkSession,
    source: Source,
    *,
    file_prefix: str = ARRIVALS_TYPE,
    cells: Sequence[int] = (4, 5),
    precision: int = 18,
    scale: int = 2,
) -> DataFrame:
    """Parse each raw numeric string under every parsing policy, to help choose between them."""
    text = F.col("cell_text")

    def parse_implied_or_zero(exact: bool) -> Column:
        value = numbers.parse_implied(text, precision, scale, exact=exact)
        return numbers.coalesce_zero(value, precision, scale)

    return _count_cell_values(
        open_inputs(spark, source), file_prefix, cells
    ).withColumns(
        {
            "strict_value": numbers.number_or_zero(text, precision, scale),
            "lenient_value": numbers.number_or_zero(text, precision, scale, trim=False),
            "integer_value": numbers.parse_integer(text),
            "implied_cut": parse_implied_or_zero(exact=False),
            "implied_exact": parse_implied_or_zero(exact=True),
        }
    )


def timestamp_policy_compare(
    spark: SparkSession,
    source: Source,
    *,
    file_prefix: str = ARRIVALS_TYPE,
    cells: Sequence[int] = (6,),
) -> DataFrame:
    """Return each raw timestamp's detected format and its strict and lenient parse results."""
    text = F.col("cell_text")
    strict_value = F.col("strict_value")
    return (
        _count_cell_values(open_inputs(spark, source), file_prefix, cells)
        .withColumns(
            {
                "time_form": times.detect_timestamp_format(text),
                "strict_value": times.strict_time(text),
            }
        )
        .withColumn("strict_rejected", strict_value.isNull() & text.contains("-"))
        .withColumn("lenient_value", times.lenient_time(text))
    )


def _find_redeliveries(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each redelivered entry with the latest one for its table and file name from an earlier run."""
    delivered = entries.join(
        lines.select(*HOST_FILE_KEY).distinct(), HOST_FILE_KEY, "left_semi"
    )
    delivery_key = ["target_table", "file_name"]
    latest_per_run = delivered.groupBy(*delivery_key, "run_no").agg(
        F.max(F.struct("entry_no", "folder")).alias("last")
    )
    # With one row per run, window partitions stay small no matter how often a file is listed.
    previous = F.lag("last").over(Window.partitionBy(*delivery_key).orderBy("run_no"))
    previous_entries = latest_per_run.select(
        *delivery_key, "run_no", previous.alias("previous")
    ).dropna()
    return delivered.join(previous_entries, [*delivery_key, "run_no"]).select(
        "entry_no", *HOST_FILE_KEY, "previous"
    )


def redelivered_file_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Count unchanged, removed and added lines in each redelivered file before it overwrites rows.

    The two deliveries are compared as multisets of byte strings, so line order doesn't matter.
    """
    inputs = open_inputs(spark, source)
    lines = inputs.table("host_lines")
    entries = read_entries(inputs.table("job_manifest")).filter(is_job(PLAIN_JOB))
    redeliveries = materialize(_find_redeliveries(entries, lines), "redeliveries")

    is_new = F.col("later")
    deliveries = redeliveries.withColumn("later", F.explode(F.lit([False, True])))
    folder = F.when(is_new, F.col("folder")).otherwise(F.col("previous.folder"))
    lookup_columns = {
        "entry_no": "entry_no",
        "previous_entry_no": "previous.entry_no",
        "later": is_new,
    }
    group_key = ["entry_no", "previous_entry_no", "file_name"]
    is_data = is_data_line()
    line_counts = (
        look_up(
            lines,
            HOST_FILE_KEY,
            deliveries,
            [folder, "file_name"],
            "inner",
            **lookup_columns,
        )
        .groupBy(*group_key, "line_bytes")
        .agg(
            F.count_if(is_data & ~is_new).alias("old"),
            F.count_if(is_data & is_new).alias("new"),
        )
    )
    unchanged_count = F.least("old", "new")
    return line_counts.groupBy(*group_key).agg(
        F.sum(unchanged_count).alias("kept_lines"),
        F.sum(F.col("old") - unchanged_count).alias("removed_lines"),
        F.sum(F.col("new") - unchanged_count).alias("added_lines"),
    )
