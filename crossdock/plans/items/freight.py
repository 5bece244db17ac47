"""Read workbook files, including freight reports, which identify items by name instead of code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.render import format_tab_line
from crossdock.functions.text import stripped
from crossdock.functions.times import (
    MISSING_DATE_SENTINEL,
    timestamp_ntz_literal,
    parse_serial_timestamp,
)
from crossdock.layouts import ColumnSpec, TableSpec, numeric_columns, text_columns
from crossdock.operators.joins import look_up
from crossdock.operators.sequence import get_max_sequence_number, number_in_order
from crossdock.operators.sheets import sheet_body, sheet_rows, until_mark
from crossdock.operators.spelling import find_nearest_names
from crossdock.operators.typed_rows import cast_rows
from crossdock.plans.context import Source, open_inputs, open_job
from crossdock.session import run_concurrently
from crossdock.sinks.claims import file_slot
from crossdock.sinks.loading import LoadTransaction, build_unlisted_deliveries
from crossdock.sinks.outputs import Outputs
from crossdock.sinks.warehouse import Warehouse
from crossdock.sources import workbooks
from crossdock.storage import materialize

# Freight workbook layout: sheet names, column mappings, and the sequence number that ends a report.
REPORT_SHEET = "運賃日報"
ITEM_SHEET = "品目マスタ"
REPORT_COLUMNS = {
    "date": "C",
    "carrier": "D",
    "shipper_code": "E",
    "item_name": "F",
    "quantity": "G",
    "freight": "H",
}
ITEM_COLUMNS = {"name": "C", "code": "D"}
END_OF_REPORT = "300"

FREIGHT_TABLE = "freight"
FREIGHT = TableSpec.of(
    ColumnSpec("file_name"),
    ColumnSpec("row_no", "integer"),
    ColumnSpec("seq_no", "bigint"),
    *text_columns(
        "freight_date", "carrier", "shipper_code", "item_name", "item_code", "quantity"
    ),
    *numeric_columns(11, 0, "freight"),
)


def extract_cells(
    files: DataFrame, outputs: Outputs, *, binary: bool = False, any_case: bool = False
) -> DataFrame:
    """Extract the cells from the workbooks in ``files``.

    ``workbook_report`` lists the ``unreadable`` files, each with the reason, and the files
    ``skipped`` for not having a workbook name.
    """
    has_workbook_name = workbooks.has_workbook_name(any_case=any_case)
    scanned = workbooks.scan_workbooks(files.filter(has_workbook_name), binary=binary)
    scanned = outputs.write_table("workbook_scan", scanned)
    skipped = files.filter(~has_workbook_name).select("file_name")
    outputs.write_text(
        "workbook_report",
        workbooks.extract_file_errors(scanned).unionByName(
            skipped, allowMissingColumns=True
        ),
        unreadable=F.when(has_workbook_name, format_tab_line("file_name", "problem")),
        skipped=F.when(~has_workbook_name, F.col("file_name")),
    )
    return workbooks.cells_of(scanned)


def workbook_cell_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    binary: bool = False,
) -> DataFrame:
    """Extract the cell text of all .xlsx workbooks (and .xls, with ``binary``) into one table.

    Formulas are read as their cached results, and dates remain serial numbers.
    """
    inputs, outputs = open_job(spark, source, output)
    return extract_cells(
        inputs.table("workbook_files"), outputs, binary=binary, any_case=binary
    )


def binary_xls_cell_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    any_case: bool = False,
) -> DataFrame:
    """Extract the legacy binary workbooks in ``xls_files`` into the same cell table format.

    The format is detected from the content, so an .xlsx workbook with an .xls name is also read.
    Names without '.xls' are reported as skipped. The match is case-sensitive unless ``any_case``
    is set.
    """
    inputs, outputs = open_job(spark, source, output)
    return extract_cells(
        inputs.table("xls_files"), outputs, binary=True, any_case=any_case
    )


class FreightWorkbooks:
    """Reader for the freight workbooks in a set of files. Each workbook is parsed only once."""

    def __init__(self, files: DataFrame, binary: bool) -> None:
        scanned = workbooks.scan_workbooks(files, binary=binary)
        self._scanned = materialize(scanned, "workbooks")
        self._cells = workbooks.extract_sheet_cells(self._scanned)

    def _lacking(self) -> DataFrame:
        required_sheets = [REPORT_SHEET, ITEM_SHEET]
        present_sheets = F.collect_set(
            F.when(F.col("sheet").isin(required_sheets), F.col("sheet"))
        )
        by_file = workbooks.extract_sheets(self._scanned).groupBy("file_name")
        return by_file.agg(
            F.array_except(F.lit(required_sheets), present_sheets).alias("lacking")
        )

    def complete(self) -> DataFrame:
        """Return the name of each ``workbook`` that has both required sheets."""
        return (
            self._lacking()
            .filter(F.size("lacking") == 0)
            .selectExpr("file_name AS workbook")
        )

    def problems(self) -> DataFrame:
        """Return the ``file_name`` and ``problem`` of each unreadable or incomplete workbook."""
        incomplete = self._lacking().filter(F.size("lacking") > 0)
        message = F.concat_ws(" ", F.lit("missing sheet:"), "lacking")
        return workbooks.extract_file_errors(self._scanned).union(
            incomplete.select("file_name", message)
        )

    def report_rows(self) -> DataFrame:
        """Return the dated report rows of complete workbooks, with the trimmed item ``name``."""
        body = sheet_body(self._cells, [REPORT_SHEET], first_row=4)
        dated_rows = sheet_rows(body, REPORT_COLUMNS).filter(F.col("date") != "")
        rows = until_mark(dated_rows, body, ["A"], END_OF_REPORT)
        rows = look_up(rows, ["workbook"], self.complete(), ["workbook"], "inner")
        return rows.withColumn("name", stripped("item_name"))

    def item_codes(self) -> DataFrame:
        """Return the ``code`` per workbook and trimmed item ``name``, keeping the last duplicate."""
        return (
            sheet_rows(sheet_body(self._cells, [ITEM_SHEET], first_row=3), ITEM_COLUMNS)
            .groupBy("workbook", stripped("name").alias("name"))
            .agg(F.max_by("code", "row_no").alias("code"))
            .filter(F.col("name") != "")
        )


def _parse_freight_rows(reader: FreightWorkbooks) -> DataFrame:
    join_key = ["workbook", "name"]
    joined = look_up(
        reader.report_rows(), join_key, reader.item_codes(), join_key, item_code="code"
    )
    rows = number_in_order(
        materialize(joined.fillna(""), "freight"), ["workbook"], "row_no"
    )
    date = F.coalesce(
        parse_serial_timestamp(F.col("date")),
        timestamp_ntz_literal(MISSING_DATE_SENTINEL),
    ).cast("date")
    rows = rows.withColumns(
        {
            "file_name": F.col("workbook"),
            "line_no": F.col("row_no"),
            "freight_date": F.replace(date.cast("string"), F.lit("-")),
            "quantity": F.replace("quantity", F.lit("."), F.lit(",")),
        }
    )
    return cast_rows(
        rows, FREIGHT, [F.col(name).cast("string") for name in FREIGHT.names]
    )


def _with_delivery_columns(df: DataFrame, run_no: int) -> DataFrame:
    """Add the metadata columns that identify each workbook as a delivery of this run."""
    run_metadata = {
        "target_table": FREIGHT_TABLE,
        "load_no": 1,
        "run_no": run_no,
        "folder": "",
    }
    path_cols = dict.fromkeys(("file_name", "source_path"), F.col("workbook"))
    df = df.withColumns({name: F.lit(value) for name, value in run_metadata.items()})
    return df.withColumns({**path_cols, "entry_no": F.lit(None).cast("bigint")})


def freight_workbook_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    truncate: bool = False,
    binary: bool = False,
) -> DataFrame:
    """Load freight reports, looking up each row's item code in the same workbook's item sheet.

    A workbook replaces any rows previously loaded under its name. Invalid workbooks and item
    names without a code are reported. Returns the contents of the freight table after the load.
    """
    inputs, outputs = open_job(spark, source, output)
    reader = FreightWorkbooks(
        inputs.expect(inputs.table("workbook_files"), "a workbook"), binary
    )
    warehouse = Warehouse(spark, outputs.path("freight_tables"))
    txn = LoadTransaction(warehouse, F.lit(True) if truncate else None)
    run_no = (
        1
        if txn.is_first
        else get_max_sequence_number(warehouse.log.read(), "run_no") + 1
    )

    def load_freight() -> DataFrame:
        parsed = materialize(_parse_freight_rows(reader), "freight")
        txn.store(FREIGHT.digest, _with_delivery_columns(parsed, run_no))
        line_counts = parsed.groupBy("workbook").agg(F.count("*").alias("line_count"))
        files = reader.complete().join(line_counts, "workbook", "left").fillna(0)
        files = _with_delivery_columns(files, run_no).withColumn(
            "load_layout", F.lit(FREIGHT.digest)
        )
        txn.commit(
            build_unlisted_deliveries(files, file_slot()), [run_no], replacing=True
        )
        rows = warehouse.rows(FREIGHT).select(*FREIGHT.names)
        report_line = format_tab_line(
            "file_name", F.col("row_no").cast("string"), "item_name"
        )
        outputs.write_text(
            "freight_item_report", rows.filter("item_code = ''"), no_code=report_line
        )
        return rows

    error_line = format_tab_line("file_name", "problem")
    rows, _ = run_concurrently(
        spark,
        load_freight,
        lambda: outputs.write_text(
            "freight_report", reader.problems(), unusable=error_line
        ),
    )
    return rows


def freight_item_name_suggest(
    spark: SparkSession, source: Source, *, max_edits: int = 2, binary: bool = False
) -> DataFrame:
    """Suggest the closest name on the item sheet for each unmatched item name.

    No suggestion is made if the edit distance to every candidate exceeds ``max_edits``.
    """
    reader = FreightWorkbooks(
        open_inputs(spark, source).table("workbook_files"), binary
    )
    join_key = ["workbook", "name"]
    item_codes = reader.item_codes()
    name_counts = (
        reader.report_rows().filter(F.col("name") != "").groupBy(*join_key).count()
    )
    unmatched = materialize(
        name_counts.join(item_codes, join_key, "left_anti"), "unknown-names"
    )
    suggestions = find_nearest_names(
        unmatched,
        item_codes.withColumnRenamed("name", "known_name"),
        ["workbook"],
        max_edits,
    )
    return unmatched.join(suggestions, join_key, "left").selectExpr(
        "workbook AS file_name",
        "name AS item_name",
        "count AS row_count",
        "known_name AS suggested_name",
        "code AS suggested_code",
        "distance",
    )
