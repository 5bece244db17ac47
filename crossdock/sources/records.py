"""Format-independent raw records produced by the workbook parsers."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa

SHEET = "sheet"
SHARED_STRING = "shared_string"
PROBLEM = "problem"
XML_CELL, BINARY_CELL = "xml_cell", "binary_cell"


class Record(NamedTuple):
    """A sheet, a shared string, a raw cell, or the error that stopped parsing."""

    role: str
    sheet: str | None = None
    text: str | None = None
    row_no: int | None = None
    column: int | None = None
    cell_type: str | None = None
    from_formula: bool | None = None
    string_no: int | None = None
    record_type: int | None = None
    data: bytes | None = None


RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "role": pa.string(),
        "sheet": pa.string(),
        "text": pa.string(),
        "row_no": pa.int32(),
        "column": pa.int32(),
        "cell_type": pa.string(),
        "from_formula": pa.bool_(),
        "string_no": pa.int64(),
        "record_type": pa.int32(),
        "data": pa.binary(),
    }
)
