"""Build the arrival master, which lists delivery destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.branches import HEAD_OFFICE, tag_branch
from crossdock.functions.cells import (
    COMMA,
    TAB,
    get_cell,
    filled_cells,
    get_last_nonempty_cell,
    remap_cells,
    splice_cells,
    split_cells,
)
from crossdock.functions.numbers import plain_code
from crossdock.functions.render import format_line_with_location
from crossdock.functions.text import EOF_MARKER, non_empty, or_empty
from crossdock.operators.joins import look_up
from crossdock.plans.codes.recoding import BUYER, OLD_NO_BUYER, SHIPPER, or_no_buyer
from crossdock.plans.context import Source, open_job

# Default for the second cell of every migrated arrival master line, which has no host source field.
PLACEHOLDER = "999999"

# Cell indexes in a host place line and in an arrival master line, respectively.
HOST_BUYER, HOST_SHIPPER = 2, 4
PLACE_CELL, BUYER_CELL = 2, 5


def _split_place_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name", "line_no", split_cells("line_text", COMMA).alias("cells")
    )


def arrival_master_recoded_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    place_file: str = "master/M10.csv",
    branch: str = HEAD_OFFICE.code,
) -> DataFrame:
    """Convert a place file to the arrival master layout, remapping buyer and shipper codes.

    Codes missing from the branch's mapping are left unchanged. They are also flagged and reported,
    unless they are the sentinel for no buyer or no shipper.
    """
    inputs, outputs = open_job(spark, source, output)
    places = _split_place_lines(inputs.host_file(place_file))
    old_buyer = get_cell("cells", HOST_BUYER)
    old_shipper = get_cell("cells", HOST_SHIPPER)
    lookup_key = [plain_code("old_code")]
    for kind, old_code in ((BUYER, old_buyer), (SHIPPER, old_shipper)):
        code_map = inputs.code_map(kind).filter(F.col("branch_code") == branch)
        places = look_up(
            places, [plain_code(old_code)], code_map, lookup_key, **{kind: "new_code"}
        )

    buyer = F.coalesce(BUYER, old_buyer)
    shipper = F.coalesce(SHIPPER, old_shipper)
    layout = (branch, PLACEHOLDER, 0, 1, buyer, "", 3, "", shipper, "", "", "", "", "")
    result_df = places.withColumns(
        {
            "line_text": F.concat_ws(TAB, *remap_cells("cells", layout)),
            "buyer_unmapped": F.isnull(BUYER) & (old_buyer != OLD_NO_BUYER),
            "shipper_unmapped": F.isnull(SHIPPER) & (old_shipper != ""),
        }
    )
    outputs.write_text(
        "recoded_arrival_master",
        result_df,
        places="line_text",
        unmapped_buyers=F.when(
            F.col("buyer_unmapped"), format_line_with_location(old_buyer)
        ),
        unmapped_shippers=F.when(
            F.col("shipper_unmapped"), format_line_with_location(old_shipper)
        ),
    )
    return result_df.select(
        "line_no", "line_text", "buyer_unmapped", "shipper_unmapped"
    )


def arrival_master_plain_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    place_file: str = "master/M10Z.csv",
    branch: str = "22",
) -> DataFrame:
    """Convert a branch's place file to the arrival master layout without remapping its codes."""
    inputs, outputs = open_job(spark, source, output)
    layout = (branch, PLACEHOLDER, 0, 1, 2, "", "", 3, "", "", "", "", "", "")
    line = F.concat_ws(TAB, *remap_cells("cells", layout))
    result_df = _split_place_lines(inputs.host_file(place_file)).select(
        "line_no", line.alias("line_text")
    )
    outputs.write_text("plain_arrival_master", result_df, places="line_text")
    return result_df


def arrival_buyer_recode(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Remap the arrival master's buyer codes and write unmapped lines to an error report.

    Returns all lines, with ``status`` 'success' or 'error'.
    """
    inputs, outputs = open_job(spark, source, output)
    lines = inputs.work_folder("arrival_new")
    old_code = get_cell("cells", BUYER_CELL)
    joined_df = look_up(
        lines.select(
            "file_name", "line_no", filled_cells("line_text", TAB).alias("cells")
        ),
        [tag_branch("file_name"), plain_code(old_code)],
        inputs.code_map(BUYER),
        ["branch_code", plain_code("old_code")],
        new_code="new_code",
    )
    new_code = or_no_buyer("new_code", old_code)
    is_unmapped = new_code.isNull()
    cells = F.when(is_unmapped, F.col("cells")).otherwise(
        splice_cells("cells", BUYER_CELL, new_code)
    )
    result_df = joined_df.select(
        "file_name",
        "line_no",
        F.when(is_unmapped, "error").otherwise("success").alias("status"),
        F.array_join(cells, TAB).alias("line_text"),
    )
    outputs.write_text(
        "arrival_buyers", result_df.filter("status = 'error'"), errors="line_text"
    )
    return result_df


def arrival_billing_carry(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Enrich the new arrival master by appending each place's billing interval from the old one."""
    inputs, outputs = open_job(spark, source, output)
    new_df, old_df = (
        inputs.work_folder(folder).filter(F.col("line_text") != EOF_MARKER)
        for folder in ("arrival_new", "arrival_old")
    )
    join_key = [
        tag_branch("file_name"),
        non_empty(F.get(split_cells("line_text", TAB), PLACE_CELL)),
    ]
    billing_interval = or_empty("carried")
    result_df = look_up(
        new_df,
        join_key,
        old_df,
        join_key,
        carried=get_last_nonempty_cell("line_text", TAB),
    ).select(
        "file_name",
        "line_no",
        F.isnotnull("carried").alias("matched"),
        billing_interval.alias("billing_interval"),
        F.concat_ws(TAB, "line_text", billing_interval).alias("line_text"),
    )
    outputs.write_files("arrival_billing", result_df)
    return result_df
