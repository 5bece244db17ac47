"""Parse a table of workbook files into a single table of cells.

Workbook containers aren't splittable, so each is parsed into raw records by one task. That is the
only step that runs in Python. Spark decodes the values, joins cells to their shared strings, and
quarantines corrupt workbooks. ``crossdock.operators.sheets`` handles row and end marker detection.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import (
    materialize_unless_small,
    repartition_if_small,
)
from crossdock.sources import records, xls, xlsx
from crossdock.sources.records import (
    PROBLEM,
    RECORD_SCHEMA,
    SHARED_STRING,
    SHEET,
    Record,
)
from crossdock.storage import materialize

# Pickle the parser modules by value so executors don't need this package installed.
for _module in (sys.modules[__name__], records, xls, xlsx):
    cloudpickle.register_pickle_by_value(_module)

WORKBOOK_NAME_SUBSTRING = ".xls"
MAX_DECIMALS = 16
_BATCH_ROWS = 50_000


def format_plain_number(number: Column) -> Column:
    """Format in the shortest plain notation: up to 16 decimals, no decimal point for integers."""
    abs_value = F.abs(number)
    # Before version 19, Java prints some doubles with more digits than are needed to round-trip.
    candidates = (
        F.format_string(f"%.{decimals}e", abs_value) for decimals in (14, 15, 16)
    )
    shortest = F.coalesce(
        *(F.when(text.cast("double") == abs_value, text) for text in candidates)
    )

    def format_decimal(decimal_type: str) -> Column:
        pattern = F.lit("0." + "#" * MAX_DECIMALS)
        return F.call_function("format_number", shortest.cast(decimal_type), pattern)

    num_integer_digits = F.substring_index(shortest, "e", -1).cast("int") + 1
    digits = (
        F.when(
            (abs_value < 2**53) & (abs_value == F.rint(abs_value)),
            abs_value.cast("bigint").cast("string"),
        )
        .when(abs_value < 1, format_decimal("decimal(38, 37)"))
        .when(abs_value < 1e17, format_decimal("decimal(38, 20)"))
        .when(
            abs_value < float("inf"),
            F.rpad(F.regexp_replace(shortest, r"\.|e.*", ""), num_integer_digits, "0"),
        )
        .otherwise(abs_value.cast("string"))
    )
    needs_minus_sign = number < -float(f"0.5e-{MAX_DECIMALS}")
    return F.concat(F.when(needs_minus_sign, "-").otherwise(""), digits)


def _read_workbook_batches(
    file_name: str, content: bytes, binary: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a workbook's records in bounded batches, ending with an error record on failure."""

    def to_record_batch(rows: list[Record]) -> pa.RecordBatch:
        return pa.record_batch(
            [[file_name] * len(rows), *zip(*rows)], schema=RECORD_SCHEMA
        )

    try:
        record_iter = (
            xls if binary and content.startswith(xls.SIGNATURE) else xlsx
        ).unpack(content)
        while rows := list(islice(record_iter, _BATCH_ROWS)):
            yield to_record_batch(rows)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can fail in any layer (zip, deflate, XML, sectors), each with its own error.
        yield to_record_batch(
            [Record(PROBLEM, text=f"{type(error).__name__}: {error}")]
        )


def _find_corrupt_workbooks(records_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of each corrupt workbook."""
    role = F.col("role")
    string_no = F.col("string_no")
    file_checks_df = records_df.where(role.isin(PROBLEM, SHARED_STRING)).select(
        "file_name", "role", "text"
    )
    cell_checks_df = values_df.select("file_name", "string_no", "is_damaged")
    has_missing_string = (F.min(string_no) < 0) | (
        F.max(string_no) >= F.count_if(role == SHARED_STRING)
    )
    error_message = F.coalesce(
        F.min(F.when(role == PROBLEM, F.col("text"))),
        F.when(F.bool_or("is_damaged"), "a cell's value is damaged"),
        F.when(has_missing_string, "a shared string is missing"),
    )
    grouped_by_file = file_checks_df.unionByName(
        cell_checks_df, allowMissingColumns=True
    ).groupBy("file_name")
    return grouped_by_file.agg(error_message.alias("problem")).where(
        F.isnotnull("problem")
    )


def _resolve_cell_texts(records_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return non-empty cells with their text. Only shared string references need the join."""
    cell_cols = "file_name", "sheet", "row_no", "column", "from_formula"
    join_keys = ["file_name", "string_no"]
    is_shared = F.isnotnull("string_no")
    strings_df = records_df.where(F.col("role") == SHARED_STRING).select(
        *join_keys, "text"
    )
    shared_cells_df = skew_join(
        values_df.where(is_shared).select(*cell_cols, "string_no"),
        materialize_unless_small(strings_df),
        join_keys,
    )
    value_kind = F.when(F.isnotnull("number"), "number").when(
        F.isnotnull("flag"), "boolean"
    )
    number_text = F.when(F.isnotnull("number"), format_plain_number(F.col("number")))
    inline_cells_df = values_df.where(
        (F.col("text") != "") | value_kind.isNotNull()
    ).select(
        *cell_cols,
        value_kind.otherwise("text").alias("value_kind"),
        F.coalesce("text", F.col("flag").cast("string"), number_text).alias(
            "cell_text"
        ),
    )
    return inline_cells_df.union(
        shared_cells_df.where(F.col("text") != "").select(
            *cell_cols, F.lit("text"), "text"
        )
    )


def _index_to_column_letters(index: Column) -> Column:
    """Convert a 0-based column index to Excel letters (0 -> A, 26 -> AA, 702 -> AAA)."""

    def get_letter(min_index: int, divisor: int) -> Column:
        return F.when(
            index >= min_index,
            F.char(F.floor((index - min_index) / divisor) % 26 + ord("A")),
        )

    return F.concat_ws("", get_letter(702, 676), get_letter(26, 26), get_letter(0, 1))


def has_workbook_name(*, any_case: bool = False) -> Column:
    """Return whether ``file_name`` contains '.xls'."""
    return (F.lower("file_name") if any_case else F.col("file_name")).contains(
        WORKBOOK_NAME_SUBSTRING
    )


def scan_workbooks(files_df: DataFrame, *, binary: bool = False) -> DataFrame:
    """Parse each file (unique ``file_name``, ``file_bytes``) whose name contains '.xls'.

    The result contains three row types; select them with :func:`cells_of`, :func:`extract_sheets`
    and :func:`extract_file_errors`. A corrupt workbook produces only an error row. Set ``binary``
    to also read the legacy binary format and match names case-insensitively, since legacy files
    often have uppercase names.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(*batch.columns):
                yield from _read_workbook_batches(
                    file_name.as_py(), content.as_py(), binary
                )

    workbooks_df = files_df.where(has_workbook_name(any_case=binary)).select(
        "file_name", "file_bytes"
    )
    records_df = repartition_if_small(workbooks_df).mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )
    records_df = materialize(records_df, "records")
    values_df = xlsx.cell_values(records_df)
    if binary:
        values_df = values_df.unionByName(xls.cell_values(records_df))
    errors_df = materialize(_find_corrupt_workbooks(records_df, values_df), "problems")
    sheets_df = records_df.where(F.col("role") == SHEET).select("file_name", "sheet")
    parsed_df = _resolve_cell_texts(records_df, values_df).unionByName(
        sheets_df, allowMissingColumns=True
    )
    valid_df = skew_join(parsed_df, errors_df, ["file_name"], "left_anti")
    return valid_df.unionByName(errors_df, allowMissingColumns=True)


def cells_of(scan_df: DataFrame) -> DataFrame:
    """Return one row per cell with non-empty text."""
    return scan_df.where(F.col("row_no").isNotNull()).select(
        "file_name",
        "sheet",
        "row_no",
        _index_to_column_letters(F.col("column")).alias("col_letters"),
        "value_kind",
        "from_formula",
        "cell_text",
    )


def extract_sheet_cells(scan_df: DataFrame) -> DataFrame:
    """Return the cells in the schema of the ``sheet_cells`` landing table."""
    return cells_of(scan_df).select(
        F.col("file_name").alias("workbook"),
        "sheet",
        "row_no",
        "col_letters",
        "cell_text",
    )


def extract_sheets(scan_df: DataFrame) -> DataFrame:
    """Return one row per sheet of each readable workbook, including empty sheets."""
    return scan_df.where("sheet IS NOT NULL AND row_no IS NULL").select(
        "file_name", "sheet"
    )


def extract_file_errors(scan_df: DataFrame) -> DataFrame:
    """Return one row per unreadable file, with its error message."""
    return scan_df.where(F.col("problem").isNotNull()).select("file_name", "problem")
