"""Search the host master files for old shipper codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.branches import letter_branch
from crossdock.functions.cells import (
    COMMA,
    TAB,
    get_cell,
    get_first_cell,
    split_cells,
    strip_trailing_separators,
)
from crossdock.functions.render import format_tab_line
from crossdock.functions.text import non_empty, or_empty, zeros_left
from crossdock.operators.joins import look_up
from crossdock.operators.sheets import sheet_body, sheet_rows
from crossdock.plans.context import Source, open_job
from crossdock.sinks.text import HOST_TEXT

# Master files store the code in the first cell, except for this file type.
LATE_CODE_FILE, LATE_CODE_CELL = "M11", 3

SHIPPER_CODE_WIDTH = 8


def with_master_key(lines: DataFrame) -> DataFrame:
    """Add ``branch_code``, derived from the master file name, and each line's ``old_code``."""
    name = F.col("file_name")
    alt_code = get_cell(split_cells("line_text", COMMA), LATE_CODE_CELL)
    code = F.when(name.contains(LATE_CODE_FILE), alt_code).otherwise(
        get_first_cell("line_text", COMMA)
    )
    return lines.withColumns({"branch_code": letter_branch(name), "old_code": code})


def master_key_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folder: str = "master",
) -> DataFrame:
    """Extract the old code from every master file line, along with the file's branch code."""
    inputs, outputs = open_job(spark, source, output)
    master_keys = with_master_key(inputs.host_folder(folder)).drop("line_text")
    report_line = F.concat_ws(TAB, "branch_code", "old_code", "file_name")
    outputs.write_text("master_keys", master_keys, keys=report_line)
    return master_keys


def _join_requested_keys(
    lines: DataFrame,
    join_key: Sequence[str],
    lookup: DataFrame,
    lookup_key: Sequence[Column],
) -> DataFrame:
    """Inner-join ``lines`` to ``lookup``, returning one row per match. Empty codes never match."""
    # With a nullable join key, Spark would decode every line again just for the null check.
    return look_up(
        lines,
        [*map(or_empty, join_key)],
        lookup,
        [*map(non_empty, lookup_key)],
        "inner",
    )


def master_code_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folder: str = "master",
    code_list: str = "search_codes",
) -> DataFrame:
    """Find every master line whose first cell exactly matches one of the listed codes."""
    inputs, outputs = open_job(spark, source, output)
    lines = inputs.host_folder(folder).select(
        get_first_cell("line_text", COMMA).alias("code"),
        "file_name",
        "line_no",
        strip_trailing_separators("line_text", COMMA).alias("line_text"),
    )
    matches = _join_requested_keys(
        lines, ["code"], inputs.work_folder(code_list), [F.col("line_text")]
    )
    report_line = F.concat_ws(COMMA, "file_name", "line_text")
    outputs.write_text("master_code_search", matches, HOST_TEXT, found=report_line)
    return matches


def _padded_code(code_col: str) -> Column:
    return zeros_left(non_empty(F.col(code_col)), SHIPPER_CODE_WIDTH)


def branch_code_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folder: str = "master",
) -> DataFrame:
    """Find the master lines for the shippers listed by branch and code in a workbook.

    Codes are zero-padded on both sides of the join. Head office files are searched only if they
    have no branch letter.
    """
    inputs, outputs = open_job(spark, source, output)
    shipper_cells = sheet_body(inputs.table("sheet_cells"), ["shippers"], first_row=2)
    shippers = sheet_rows(shipper_cells, {"branch": "A", "code": "B"})
    lines = with_master_key(
        inputs.host_folder(folder, ~F.col("file_name").contains("H.csv"))
    )
    lines = lines.select(
        "file_name",
        "line_no",
        "branch_code",
        _padded_code("old_code").alias("shipper_code"),
        "line_text",
    )
    join_key = ["branch_code", "shipper_code"]
    matches = _join_requested_keys(
        lines, join_key, shippers, [F.col("branch"), _padded_code("code")]
    )
    outputs.write_text(
        "branch_code_search",
        matches,
        found=format_tab_line("file_name", *join_key, "line_text"),
    )
    return matches
