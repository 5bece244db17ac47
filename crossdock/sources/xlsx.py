"""Parse .xlsx (Office Open XML) workbooks and decode their cell records."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.sources.records import SHARED_STRING, SHEET, XML_CELL, Record

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def cell_values(records_df: DataFrame) -> DataFrame:
    """Decode each cell into ``text``, ``string_no``, ``number`` or ``flag``, plus ``is_damaged``.

    Error and blank cells are dropped. Styles are ignored.
    """
    cell_type = F.col("cell_type")
    raw_value = F.col("text")
    cells_df = records_df.filter(
        (F.col("role") == XML_CELL) & (cell_type != "e") & (raw_value != "")
    )
    value_cols = {
        "text": F.when(~cell_type.isin("s", "n", "b"), raw_value),
        "string_no": F.when(cell_type == "s", raw_value.try_cast("bigint")),
        "number": F.when(cell_type == "n", raw_value.try_cast("double")),
        "flag": F.when(cell_type == "b", raw_value.isin("1", "true")),
    }
    is_damaged = cell_type.isin("s", "n") & F.isnull("string_no") & F.isnull("number")
    return cells_df.withColumns(value_cols).withColumn("is_damaged", is_damaged)


def unpack(content: bytes) -> Iterator[Record]:
    """Yield the shared strings, then each sheet followed by its cells, parsing incrementally."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        relationships = ElementTree.fromstring(
            package.read("xl/_rels/workbook.xml.rels")
        )
        parts_by_id = {rel.get("Id"): _resolve_part_name(rel) for rel in relationships}
        shared_strings = (
            item
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
            for item in _elements(package, _resolve_part_name(rel), "si")
        )
        for string_no, item in enumerate(shared_strings):
            yield Record(SHARED_STRING, text=_extract_text(item), string_no=string_no)
        workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            yield Record(SHEET, name := sheet.attrib["name"])
            yield from _cells(name, _elements(package, parts_by_id[rel_id], "row"))


def _resolve_part_name(rel: ElementTree.Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip("/")


def _elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield elements with the given tag name, clearing each after use to limit memory usage."""
    suffix = "}" + name
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's rich text runs, excluding phonetic guides."""
    fragments = []
    for child in item:
        for node in child if child.tag.endswith("}r") else (child,):
            if node.tag.endswith("}t"):
                fragments.append(node.text or "")
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(fragments)
    )


def _cells(sheet: str, rows: Iterator[ElementTree.Element]) -> Iterator[Record]:
    row_no = 0
    for row in rows:
        # Addresses are optional: a row or cell without one defaults to the next position.
        row_no, column = int(row.get("r", row_no + 1)), -1
        namespace = row.tag[: -len("row")]
        value_tag = namespace + "v"
        formula_tag = namespace + "f"
        inline_tag = namespace + "is"
        for cell in row:
            address = cell.get("r")
            column = _parse_column_index(address) if address else column + 1
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if (
                cell_type == "inlineStr"
                and (inline := cell.find(inline_tag)) is not None
            ):
                raw_value = _extract_text(inline)
            has_formula = cell.find(formula_tag) is not None
            yield Record(
                XML_CELL, sheet, raw_value, row_no, column, cell_type, has_formula
            )


def _parse_column_index(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - 64
    return column_no - 1
