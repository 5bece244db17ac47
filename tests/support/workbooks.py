"""Build small .xlsx files."""

from __future__ import annotations

import io
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(NamedTuple):
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


Sheet = dict[int, dict[str, str | float | bool | RawCell]]


def _build_cell_xml(
    address: str, value: str | float | bool | RawCell, shared_strings: list[str]
) -> str:
    if isinstance(value, str):
        phonetic_run = "<rPh><t>ヨミ</t></rPh>"
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:1], value[1:]))
        shared_strings.append(f"<si>{runs}{phonetic_run}</si>")
        value = RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
    elif isinstance(value, bool):
        value = RawCell("b", f"<v>{value:d}</v>")
    elif not isinstance(value, RawCell):
        value = RawCell("n", f"<v>{value}</v>")
    return f'<c r="{address}" t="{value.kind}">{value.xml}</c>'


def build_xlsx(sheets: dict[str, Sheet]) -> bytes:
    """Build an .xlsx file, storing text as rich-text shared strings with a phonetic guide."""
    shared_strings: list[str] = []
    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="s" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = ""
        for row_no, row in sorted(rows.items()):
            cells_xml = "".join(
                _build_cell_xml(f"{column}{row_no}", row[column], shared_strings)
                for column in row
            )
            rows_xml += f'<row r="{row_no}">{cells_xml}</row>'
        part = f"xl/worksheets/{index}.xml"
        parts[part] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="/{part}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for part, xml in parts.items():
            package.writestr(part, xml)
    return buffer.getvalue()
