"""Merge the branches' individual carrier and haulier files into the carrier master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.branches import letter_branch
from crossdock.functions.cells import COMMA, TAB, Layout, remap_cells, split_cells
from crossdock.plans.context import Source, open_job
from crossdock.sources.inputs import Inputs

INDIVIDUALS_FILE, HAULIERS_FILE = "M09", "M25"

# Output layouts after the branch code, for individuals and hauliers. Integers are host cell indexes
# and strings are literals. カナ is a placeholder for a phonetic reading to be entered later.
FIRST_LAYOUTS = (
    (0, 1, "カナ", "", "", "", "1", 2, "", "", ""),
    (0, 1, 2, "カナ", 3, 4, "2", 5, "", "", ""),
)

# Output layouts for the master's second format, in which haulier records have one fewer field.
SECOND_LAYOUTS = (
    (0, 1, "", "", "", "", "1", 2, "", "", ""),
    (0, 1, "", 2, 3, 4, "2", 5, "", ""),
)
SECOND_FIELDS = (
    "carrier_code",
    "carrier_name",
    "kana",
    "short_name",
    "postcode",
    "address",
    "carrier_kind",
    "area_code",
    "spare1",
    "spare2",
    "spare3",
)


def _read_carrier_records(inputs: Inputs, layouts: tuple[Layout, Layout]) -> DataFrame:
    """Read both file types in one scan, returning each line's branch code and ``record`` array."""
    file_name = F.col("file_name")
    is_individual = file_name.startswith(INDIVIDUALS_FILE)
    individual_record, haulier_record = (
        F.array(*remap_cells("cells", layout)) for layout in layouts
    )
    record = F.when(is_individual, individual_record).otherwise(haulier_record)
    return (
        inputs.host_folder(
            "master", is_individual | file_name.startswith(HAULIERS_FILE)
        )
        .withColumns(
            {
                "branch_code": letter_branch(file_name),
                "cells": split_cells("line_text", COMMA),
            }
        )
        .dropna(subset="branch_code")
        .select("file_name", "line_no", "branch_code", record.alias("record"))
    )


def _record_line() -> Column:
    return F.concat_ws(TAB, "branch_code", "record")


def carrier_master_build(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one 12-column carrier master from the carrier files of all branches."""
    inputs, outputs = open_job(spark, source, output)
    records = _read_carrier_records(inputs, FIRST_LAYOUTS)
    result_df = records.withColumn("line_text", _record_line()).drop("record")
    outputs.write_text("carrier_master", result_df, carriers="line_text")
    return result_df


def carrier_master_uneven_union(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build each branch's carrier master in the format whose field count varies by record type.

    Haulier lines have 11 cells, and their missing field is null in the result.
    """
    inputs, outputs = open_job(spark, source, output)
    records = _read_carrier_records(inputs, SECOND_LAYOUTS)
    lines = records.withColumn("line_text", _record_line())
    outputs.write_files("branch_carrier_masters", lines, file_name="branch_code")
    fields = {name: F.get("record", index) for index, name in enumerate(SECOND_FIELDS)}
    return records.withColumns(fields).drop("record")
