"""Correct buyer codes in the files that reference them, and pair each buyer's agent codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.branches import BRANCH_CODES, tag_branch
from crossdock.functions.cells import (
    TAB,
    get_cell,
    filled_cells,
    splice_cells,
    split_cells,
)
from crossdock.functions.render import format_line_with_location, format_tab_line
from crossdock.functions.text import non_empty
from crossdock.operators.joins import look_up
from crossdock.plans.codes.recoding import BUYER
from crossdock.plans.context import Source, open_job
from crossdock.sources.inputs import Inputs

# A row was written by the migration if its user ID contains one of these table prefixes.
MIGRATION_USERS = "m04|m27"

# Cell indexes in a staff master line and in an agent line.
STAFF_CELLS = {
    "record_no": 0,
    "data_no": 2,
    "branch_code": 3,
    "staff_code": 4,
    "buyer_code": 24,
}
AGENT_CELLS = {"agent_code": 5, "buyer_code": 9}


def _extract_named_cells(lines: DataFrame, indexes: dict[str, int]) -> DataFrame:
    return lines.withColumn("cells", split_cells("line_text", TAB)).select(
        "file_name",
        "line_no",
        *(get_cell("cells", i).alias(name) for name, i in indexes.items()),
    )


def build_buyer_corrections(inputs: Inputs) -> DataFrame:
    """Join the faulty and corrected mappings into a ``wrong`` to ``right`` lookup per ``branch_code``."""
    join_key = ["branch_code", "old_code"]
    faulty_map = inputs.code_map(BUYER).select(
        *join_key, "line_no", F.col("new_code").alias("wrong")
    )
    return look_up(
        faulty_map,
        join_key,
        inputs.code_map("buyer_fix"),
        join_key,
        "inner",
        right="new_code",
    )


def correct_buyer_codes(
    lines: DataFrame, corrections: DataFrame, code_index: int, is_eligible: Column
) -> DataFrame:
    """Correct the buyer code at ``code_index`` on lines whose ``cells`` satisfy ``is_eligible``.

    The next cell holds the user ID. Rows edited manually since the migration keep their code.
    """
    user_id = F.get("cells", code_index + 1)
    should_correct = (
        F.isnotnull("right")
        & is_eligible
        & (user_id.isNull() | user_id.rlike(MIGRATION_USERS))
    )
    cells = F.when(
        should_correct, splice_cells("cells", code_index, F.col("right"))
    ).otherwise(F.col("cells"))
    return look_up(
        lines.select(
            "file_name", "line_no", filled_cells("line_text", TAB).alias("cells")
        ),
        [tag_branch("file_name"), F.get("cells", code_index)],
        corrections,
        ["branch_code", "wrong"],
        right="right",
    ).select(
        "file_name",
        "line_no",
        should_correct.alias("corrected"),
        F.array_join(cells, TAB).alias("line_text"),
    )


def buyer_code_correction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Correct misassigned buyer codes on rows written by the migration."""
    inputs, outputs = open_job(spark, source, output)
    lines = inputs.work_folder("buyer_ref")
    result_df = correct_buyer_codes(
        lines, build_buyer_corrections(inputs), 1, F.lit(True)
    )
    outputs.write_files("corrected_buyer_refs", result_df)
    return result_df


def buyer_diff_correction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Correct misassigned buyer codes in a diff file, on its NEW lines only."""
    inputs, outputs = open_job(spark, source, output)
    lines = inputs.work_folder("buyer_diff")
    result_df = correct_buyer_codes(
        lines, build_buyer_corrections(inputs), 2, get_cell("cells", 0) == "NEW"
    )
    outputs.write_files("corrected_buyer_diffs", result_df)
    return result_df


def staff_buyer_code_update(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update the staff master's buyer codes from a corrected file, for the five known branches.

    Lines are joined on data number, branch and staff code. ``status`` is 'updated', 'other_branch'
    or 'unmatched'. Lines that are not updated keep their code and are reported.
    """
    inputs, outputs = open_job(spark, source, output)
    staff = _extract_named_cells(inputs.work_folder("staff"), STAFF_CELLS)
    corrections = _extract_named_cells(inputs.work_folder("staff_fix"), STAFF_CELLS)
    join_key = [
        non_empty(F.col(name)) for name in ("data_no", "branch_code", "staff_code")
    ]
    status = (
        F.when(F.isnull("fixed"), "unmatched")
        .when(F.col("branch_code").isin(BRANCH_CODES), "updated")
        .otherwise("other_branch")
    )
    is_updated = F.col("status") == "updated"
    result_df = (
        look_up(staff, join_key, corrections, join_key, fixed="buyer_code")
        .withColumn("status", status)
        .withColumn(
            "buyer_code",
            F.when(is_updated, F.col("fixed")).otherwise(F.col("buyer_code")),
        )
        .drop("fixed")
    )
    skipped_line = F.when(
        ~is_updated, format_line_with_location("status", *STAFF_CELLS)
    )
    outputs.write_text(
        "staff_buyers",
        result_df,
        staff=format_tab_line(*STAFF_CELLS),
        not_updated=skipped_line,
    )
    return result_df


def agent_code_pairing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Pair each buyer's two-digit agent codes with its two-letter ones, within each file."""
    inputs, outputs = open_job(spark, source, output)
    agents = _extract_named_cells(inputs.work_folder("agent"), AGENT_CELLS)
    code = F.col("agent_code")
    numeric_df = agents.filter(code.rlike(r"\A[0-9]{2}\z")).select(
        "file_name", "line_no", "buyer_code", code.alias("digit_code")
    )
    alphabetic_df = agents.filter(code.rlike(r"\A[A-Za-z]{2}\z"))
    join_key = ["file_name", non_empty(F.col("buyer_code"))]
    result_df = look_up(
        numeric_df, join_key, alphabetic_df, join_key, letter_code=code
    ).fillna("", "letter_code")
    line = format_tab_line("buyer_code", "digit_code", "letter_code")
    outputs.write_files("agent_pairs", result_df.withColumn("line_text", line))
    return result_df
