"""Master data shared by shippers and buyers: bank accounts, fax numbers and email addresses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.branches import BRANCHES, tag_to_branch_code, tag_branch
from crossdock.functions.cells import TAB, get_cell, get_last_nonempty_cell, split_cells
from crossdock.functions.render import format_tab_line
from crossdock.functions.text import or_empty
from crossdock.operators.joins import look_up
from crossdock.operators.sheets import ROW, sheet_body, sheet_rows
from crossdock.plans.codes.recoding import BUYER, SHIPPER
from crossdock.plans.context import Source, open_job

# These masters identify the partner type by a marker in the last cell or by the data number.
KIND_BY_MARKER = {"masnin": SHIPPER, "maskai": BUYER}
KIND_BY_DATA_NO = {"D1": SHIPPER, "D2": BUYER}
PARTNER_CODE_CELL = 4

# Document types that partners can request by email, and the available file formats.
SALES_NOTICE = "売立通知書"
SHIPPER_DOCUMENTS = ("売買仕切書", SALES_NOTICE)
BUYER_DOCUMENTS = ("御買上明細書", "御買上データ")
PDF_FILE = "PDFファイル"
CSV_FILE = "CSVファイル"

MAIL_RECORD = "BS"
REQUEST_SHEET = "一覧表"


def _map_kind(marker: Column, kind_by_marker: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(marker == value, kind) for value, kind in kind_by_marker.items())
    )


def partner_old_code_append(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the partner's old code to each line of the bank account and fax masters.

    Each line yields one row per old code mapped to its new code, or one row with an empty old code
    if there is no match. Lines that belong to neither a shipper nor a buyer are left unchanged.
    """
    inputs, outputs = open_job(spark, source, output)
    partner_kind = _map_kind(F.col("mark"), KIND_BY_MARKER)
    joined_df = look_up(
        inputs.work_folder("account", "fax").withColumn(
            "mark", get_last_nonempty_cell("line_text", TAB)
        ),
        [
            partner_kind,
            tag_branch("file_name"),
            F.get(split_cells("line_text", TAB), PARTNER_CODE_CELL),
        ],
        inputs.code_map(SHIPPER, BUYER),
        ["map_kind", "branch_code", "new_code"],
        old_code="old_code",
    )
    old_code = F.when(partner_kind.isNotNull(), or_empty("old_code"))
    result_df = joined_df.select(
        "folder",
        "file_name",
        "line_no",
        old_code.alias("old_code"),
        F.concat_ws(TAB, "line_text", old_code).alias("line_text"),
    )
    outputs.write_files("partner_old_codes", result_df, file_name="folder")
    return result_df


def mail_master_build(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build each branch's mail master from its request list.

    The requested document type determines whether the partner is a shipper (D1) or a buyer (D2),
    and therefore which code mapping applies. Unmapped codes are left unchanged.
    """
    inputs, outputs = open_job(spark, source, output)
    document_type = get_cell("cells", 1)
    file_format = get_cell("cells", 2)
    data_no = (
        F.when(document_type.isin(*SHIPPER_DOCUMENTS), "D1")
        .when(document_type.isin(*BUYER_DOCUMENTS), "D2")
        .otherwise("")
    )
    is_pdf = (file_format == PDF_FILE) | (document_type == SALES_NOTICE)
    is_csv = file_format == CSV_FILE
    fields = {
        "branch_code": tag_branch("file_name"),
        "data_no": data_no,
        "partner_code": get_cell("cells", 3),
        "mail_address": get_cell("cells", 4),
        "pdf_flag": F.when(is_pdf, "1").when(is_csv, ""),
        "csv_flag": F.when(is_pdf, "").when(is_csv, "1"),
        "desk": get_cell("cells", 5),
        "copy_address": get_cell("cells", 7),
    }
    requests = (
        inputs.work_folder("mail")
        .withColumn("cells", split_cells("line_text", TAB))
        .withColumns(fields)
        .select("file_name", "line_no", *fields)
    )
    result_df = (
        look_up(
            requests,
            [
                _map_kind(F.col("data_no"), KIND_BY_DATA_NO),
                "branch_code",
                "partner_code",
            ],
            inputs.code_map(SHIPPER, BUYER),
            ["map_kind", "branch_code", "old_code"],
            new_code="new_code",
        )
        .withColumn("partner_code", F.coalesce("new_code", "partner_code"))
        .drop("new_code")
    )
    lines = result_df.withColumn(
        "line_text", format_tab_line(F.lit(MAIL_RECORD), *fields, F.lit(""))
    )
    outputs.write_files("mail_master", lines, file_name="branch_code")
    return result_df


def mail_master_verify(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find mail master rows with no matching request.

    Each row's new code is mapped back to its old codes. The row is reported once per old code
    missing from its branch's request list, or once with a null old code if it has no mapping.
    """
    inputs, outputs = open_job(spark, source, output)
    cells = inputs.table("sheet_cells")
    master = sheet_rows(
        sheet_body(cells, [branch.tag for branch in BRANCHES], first_row=12),
        {"data_no": "D", "new_code": "E", "mail_address": "F"},
    ).filter(F.col("data_no").isin(*KIND_BY_DATA_NO))
    requests = sheet_rows(
        sheet_body(cells, [REQUEST_SHEET], first_row=3), {"tag": "A", "code": "D"}
    )

    joined_df = look_up(
        master,
        [
            _map_kind(F.col("data_no"), KIND_BY_DATA_NO),
            tag_to_branch_code(F.col("sheet")),
            "new_code",
        ],
        inputs.code_map(SHIPPER, BUYER),
        ["map_kind", "branch_code", "new_code"],
        old_code="old_code",
    )
    unmatched_df = look_up(
        joined_df, ["sheet", "old_code"], requests, ["tag", "code"], "left_anti"
    ).select(*ROW, "data_no", "new_code", "old_code", "mail_address")
    line = format_tab_line(
        *(F.col(name).cast("string") for name in unmatched_df.columns)
    )
    outputs.write_text("mail_master_report", unmatched_df, untraced=line)
    return unmatched_df
