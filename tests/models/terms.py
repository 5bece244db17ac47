"""Pure-Python helpers for parsing strings, numbers, timestamps and branch codes."""

from __future__ import annotations

import re
from collections import defaultdict, namedtuple
from datetime import datetime, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal
from functools import cache, cached_property

import pyarrow.parquet as pq

EOF_MARKER = "\x1a"
LOAD_TIME = "2026-04-01 00:00:00"
BRANCH_CODES = ("21", "34", "35", "23", "22")
BRANCH_CODE_BY_TAG = dict(zip(("cho", "fun", "ich", "nak", "suz"), BRANCH_CODES))
BRANCH_CODE_BY_LETTER = dict(zip("HFKNZ", BRANCH_CODES))
SITE_NAME_BY_LETTER = dict(zip("HFKNZ", ("長野", "船橋", "市川", "中野", "須坂")))

_TRIM_CHARS = "".join(map(chr, range(33)))
_EXACT_DECIMAL_CONTEXT = Context(prec=5000, Emax=10**12, Emin=-(10**12))


def trim(text):
    return text.strip(_TRIM_CHARS)


def strip(text):
    return text.strip(_TRIM_CHARS + "\u3000")


def get_cell(cells, index):
    return cells[index] if index < len(cells) else ""


def split_and_drop_trailing_empty(line, separator):
    cells = line.split(separator)
    while cells and not cells[-1]:
        cells.pop()
    return cells


def branch_code_from_tag(name):
    return next(
        (code for tag, code in BRANCH_CODE_BY_TAG.items() if tag in name.lower()), "99"
    )


def branch_code_from_letter(file_name):
    if re.fullmatch(r"M[0-9]+\.csv", file_name):
        return "21"
    return next(
        (
            code
            for letter, code in BRANCH_CODE_BY_LETTER.items()
            if f"{letter}.csv" in file_name
        ),
        None,
    )


@cache
def plain(text):
    match = re.fullmatch(r"([0-9]+)(\.0)?", text or "")
    return match and (match[1].lstrip("0") or "0")


def parse_number(text):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return _EXACT_DECIMAL_CONTEXT.create_decimal(text)
    return None


def fit_decimal(value, precision, scale):
    """Round the value to `scale`, or return None if it is None or overflows `precision`."""
    if value is None or value.copy_abs() >= 10**precision:
        return None
    rounded = value.quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, _EXACT_DECIMAL_CONTEXT
    )
    return (
        _EXACT_DECIMAL_CONTEXT.plus(rounded)
        if rounded.copy_abs() < 10 ** (precision - scale)
        else None
    )


def decimal(text, precision, scale=0, trimmed=True):
    value = fit_decimal(parse_number(trim(text) if trimmed else text), precision, scale)
    return value or fit_decimal(Decimal(0), precision, scale)


def implied(text, precision, scale, exact=False):
    value = parse_number(trim(text))
    if value is not None:
        value = value.scaleb(-scale, _EXACT_DECIMAL_CONTEXT)
        value = (
            value
            if exact
            else value.to_integral_value(ROUND_DOWN, _EXACT_DECIMAL_CONTEXT)
        )
    return fit_decimal(value, precision, scale) or fit_decimal(
        Decimal(0), precision, scale
    )


def parse_integer(text, bits=32):
    if re.fullmatch("[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    ):
        return int(text)
    return None


def _build_datetime(*fields):
    try:
        return datetime(*(int(field or 0) for field in fields))
    except ValueError:
        return None


def dash_time(text):
    pattern = r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:\.(\d+))?"
    match = re.fullmatch(pattern, trim(text), re.ASCII)
    return match and _build_datetime(
        *match.groups()[:6], (match[7] or "").ljust(6, "0")[:6]
    )


def slash_time(text):
    pattern = r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d{1,3}))?)?"
    match = re.match(pattern, trim(text), re.ASCII)
    if not match or "-" in text:
        return None
    return _build_datetime(*match.groups()[:6], int(match[7] or 0) * 1000)


def serial_time(text):
    days = None if "-" in text else parse_number(trim(text))
    if days is None or days >= 2958466:
        return None
    return datetime(1899, 12, 30) + timedelta(
        seconds=int(_EXACT_DECIMAL_CONTEXT.multiply(days, 86400))
    )


def parse_strict_time(text):
    return dash_time(text) or slash_time(text)


def is_malformed_dash_time(text):
    return "-" in text and not dash_time(text)


def parse_lenient_time(text):
    fallback = datetime(1990 if "-" in text or "/" in text else 1900, 1, 1)
    return parse_strict_time(text) or serial_time(text) or fallback


def shown(value):
    if value is None:
        return "null"
    if isinstance(value, datetime):
        fraction = f"{value.microsecond:06}".rstrip("0") or "0"
        return f"{value.isoformat(' ', 'seconds')}.{fraction}"
    return f"{value:f}" if isinstance(value, Decimal) else str(value)


def to_pipe_delimited(values):
    return "|".join(map(shown, values))


class InputTables:
    """A folder's Parquet tables as lists of named tuples, with accessors for common lookups."""

    def __init__(self, folder):
        self._folder = folder

    @cache
    def table(self, name):
        table = pq.read_table(f"{self._folder}/{name}.parquet")
        row_cls = namedtuple("Row", table.column_names)
        return [row_cls(**values) for values in table.to_pylist()]

    @cached_property
    def host_bytes(self):
        """Map each (folder, file_name) to its (line_no, bytes) pairs in line order."""
        lines_by_file = defaultdict(list)
        for row in sorted(self.table("host_lines")):
            lines_by_file[row.folder, row.file_name].append(
                (row.line_no, row.line_bytes)
            )
        return dict(lines_by_file)

    def host_file(self, folder, file_name):
        lines = self.host_bytes.get((folder, file_name), [])
        return [(line_no, raw.decode("cp932", "replace")) for line_no, raw in lines]

    def host_folder(self, folder, *prefixes, end_marks=False):
        return [
            (file_name, line_no, line)
            for file_folder, file_name in self.host_bytes
            if file_folder == folder and file_name.startswith(prefixes or "")
            for line_no, line in self.host_file(folder, file_name)
            if end_marks or line != EOF_MARKER
        ]

    def data_lines(self, folder, file_name):
        """Return (seq_no, line_no, text) for each line that does not contain an EOF marker."""
        valid_lines = [
            line
            for line in self.host_file(folder, file_name)
            if EOF_MARKER not in line[1]
        ]
        return [(seq_no, *line) for seq_no, line in enumerate(valid_lines, start=1)]

    def work(self, folder):
        return [
            tuple(row[1:]) for row in self.table("work_lines") if row.folder == folder
        ]

    def entries(self, job_type=None, type_code=None):
        manifest_entries = (
            row._make("" if value is None else value for value in row)
            for row in sorted(self.table("job_manifest"))
        )
        return [
            entry
            for entry in manifest_entries
            if job_type in (None, entry.job_type.upper())
            and type_code in (None, entry.type_code.upper())
        ]

    @cache
    def columns(self, schema, table):
        table_key = (schema.lower(), table.lower())
        return sorted(
            row for row in self.table("catalog_columns") if row[:2] == table_key
        )

    @cache
    def code_map(self, kind, branch):
        return [
            (row.old_code, row.new_code)
            for row in self.table("code_maps")
            if row.map_kind == kind and branch_code_from_tag(row.file_name) == branch
            if row.old_code and row.new_code
        ]

    def sheets(self, sheet_name):
        """Return the named sheet's cell text, keyed by workbook, row number and column."""
        workbooks = defaultdict(lambda: defaultdict(lambda: defaultdict(str)))
        for cell in self.table("sheet_cells"):
            if cell.sheet == sheet_name:
                workbooks[cell.workbook][cell.row_no][cell.col_letters] = (
                    cell.cell_text or ""
                )
        return workbooks


def rows_until(sheet, start_row, is_end=lambda row: False):
    for row_no in sorted(sheet):
        if row_no >= start_row:
            if is_end(sheet[row_no]):
                return
            yield row_no, sheet[row_no]


def rows_while_nonempty(sheet, row_no, column):
    while row_no in sheet and sheet[row_no][column]:
        yield row_no, sheet[row_no]
        row_no += 1
