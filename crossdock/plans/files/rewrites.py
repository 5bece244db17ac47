"""Rewrite host files line by line, preserving the host format and line order."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.cells import (
    COMMA,
    get_cell,
    column_letters_to_index,
    splice_cells,
    split_cells,
)
from crossdock.functions.render import format_line_with_location
from crossdock.functions.text import insert_after_first_kana
from crossdock.plans.context import Source, open_inputs, open_job
from crossdock.session import run_concurrently
from crossdock.sinks.text import HOST_TEXT

TERMS_FILE = "M28"

# Address and bank files: file prefix -> (index of the cell to split, length of its first part).
SPLITS = {"M29": (6, 14), "M31": (3, 4)}

_FILE_ORDER = ("file_name", "line_no")


def comma_to_space_rewrite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folder: str = "notice",
) -> DataFrame:
    """Convert a folder of CSV files to space-delimited, replacing 'csv' with 'txt' in the names."""
    inputs, outputs = open_job(spark, source, output)
    rows = inputs.host_folder(folder, keep_end_marks=True).select(
        *_FILE_ORDER,
        F.replace("file_name", F.lit("csv"), F.lit("txt")).alias("out_file"),
        F.replace("line_text", F.lit(COMMA), F.lit(" ")).alias("line_text"),
    )
    outputs.write_files(
        "spaced_files", rows, HOST_TEXT, file_name="out_file", order=_FILE_ORDER
    )
    return rows


def blank_column_rewrite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folder: str = "master",
    file_prefix: str = TERMS_FILE,
    column: str = "AG",
) -> DataFrame:
    """Rewrite files with one column cleared. ``column`` is given as spreadsheet letters."""
    inputs, outputs = open_job(spark, source, output)
    index = column_letters_to_index(column)
    file_filter = F.col("file_name").startswith(file_prefix)
    lines = inputs.host_folder(folder, file_filter, keep_end_marks=True)
    has_value = get_cell("cells", index) != ""
    blanked_line = F.array_join(splice_cells("cells", index, F.lit("")), COMMA)
    rows = lines.withColumn("cells", split_cells("line_text", COMMA)).select(
        *_FILE_ORDER,
        has_value.alias("changed"),
        F.when(has_value, blanked_line)
        .otherwise(F.col("line_text"))
        .alias("line_text"),
    )
    outputs.write_files("blanked_files", rows, HOST_TEXT, order=["line_no"])
    return rows


def split_column_rewrite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folder: str = "master",
) -> DataFrame:
    """Rewrite the address and bank files with one cell split in two at a fixed character offset.

    ``status`` is 'split', 'short_cell' if the cell is shorter than the offset (these lines are
    reported), or 'no_cell' if the line has too few cells and is left unchanged.
    """
    inputs, outputs = open_job(spark, source, output)
    file_filters = {prefix: F.col("file_name").startswith(prefix) for prefix in SPLITS}
    lines = inputs.host_folder(
        folder, reduce(or_, file_filters.values()), keep_end_marks=True
    )

    status_exprs, line_exprs = [], []
    for prefix, (index, length) in SPLITS.items():
        cell = F.get("cells", index)
        parts = cell.substr(1, length), F.substr(cell, F.lit(length + 1))
        applies = file_filters[prefix] & cell.isNotNull()
        status = F.when(F.length(cell) < length, "short_cell").otherwise("split")
        status_exprs.append(F.when(applies, status))
        line_exprs.append(
            F.when(applies, F.array_join(splice_cells("cells", index, *parts), COMMA))
        )
    rows = lines.withColumn("cells", split_cells("line_text", COMMA)).select(
        *_FILE_ORDER,
        F.coalesce(*status_exprs, F.lit("no_cell")).alias("status"),
        F.coalesce(*line_exprs, "line_text").alias("line_text"),
    )

    report_line = F.when(
        F.col("status") == "short_cell", format_line_with_location("line_text")
    )
    run_concurrently(
        spark,
        lambda: outputs.write_files("split_files", rows, HOST_TEXT, order=["line_no"]),
        lambda: outputs.write_text("split_report", rows, short_cells=report_line),
    )
    return rows


def kana_text_insert(
    spark: SparkSession, source: Source, *, marker: str = "*"
) -> DataFrame:
    """Insert ``marker`` in terms-file shipper names after the first kana, Latin letter or bracket."""
    shipper_name = get_cell(split_cells("line_text", COMMA), 1)
    return (
        open_inputs(spark, source)
        .host_folder("master", F.col("file_name").startswith(TERMS_FILE))
        .select(*_FILE_ORDER, shipper_name.alias("shipper_name"))
        .withColumn("marked_name", insert_after_first_kana("shipper_name", marker))
    )
