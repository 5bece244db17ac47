"""Parse binary .xls workbooks and decode their cell records.

Covers the Excel 97-2003 format (BIFF8 records in a compound file), as published in the
specifications [MS-XLS] and [MS-CFB].
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.sources.records import BINARY_CELL, SHARED_STRING, SHEET, Record

SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")

# Record types.
FORMULA = 0x0006
EOF = 0x000A
FILEPASS = 0x002F
CONTINUE = 0x003C
BOUNDSHEET = 0x0085
MULRK = 0x00BD
SST = 0x00FC
LABELSST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
BOOLERR = 0x0205
STRING = 0x0207
RK = 0x027E
BOF = 0x0809

# A cell record starts with its row, column and style (two bytes each). A MULRK record adds a
# style and a number for each additional column, and ends with the last column index.
_VALUE_OFFSET = _MULRK_STEP = 6
_MIN_RECORD_BYTES = {LABEL: 6, STRING: 6, BOOLERR: 8, LABELSST: 10, RK: 10, MULRK: 12}
_MIN_RECORD_BYTES |= {NUMBER: 14, FORMULA: 14}


def cell_values(records_df: DataFrame) -> DataFrame:
    """Decode each cell into ``text``, ``string_no``, ``number`` or ``flag``, plus ``is_damaged``.

    Error and blank cells have no value. Styles are ignored.
    """
    record_type = F.col("record_type")
    size = F.length("data")
    cell_index = F.col("step")
    low = F.col("low")
    high = F.col("high")
    extra_cell_count = F.when(
        record_type == MULRK, F.floor((size - _MIN_RECORD_BYTES[MULRK]) / _MULRK_STEP)
    )
    cell_indices = F.sequence(
        F.lit(0), F.greatest(extra_cell_count.cast("int"), F.lit(0))
    )
    cells_df = records_df.filter(F.col("role") == BINARY_CELL).withColumn(
        "step", F.explode(cell_indices)
    )
    field_cols = {
        "row_no": (_read_uint(0, 2) + 1).cast("int"),
        "column": (_read_uint(2, 2) + cell_index).cast("int"),
        "low": _read_uint(cell_index * _MULRK_STEP + _VALUE_OFFSET, 4),
        "high": _read_uint(_VALUE_OFFSET + 4, 4),
    }
    # A formula result is a double unless it ends in FF FF, in which case byte 0 gives its type.
    is_formula = record_type == FORMULA
    is_non_numeric = _extract_bits(high, 16, 16) == 0xFFFF
    is_double = (record_type == NUMBER) | is_formula & ~is_non_numeric
    is_boolean = (record_type == BOOLERR) & (_extract_bits(low, 8, 8) == 0)
    is_boolean_formula = is_formula & is_non_numeric & (_extract_bits(low, 0, 8) == 1)
    min_size_by_type = F.create_map(
        *(F.lit(value) for pair in _MIN_RECORD_BYTES.items() for value in pair)
    )
    value_cols = {
        "from_formula": record_type.isin(FORMULA, STRING),
        "string_no": F.when(record_type == LABELSST, low),
        "number": F.when(is_double, _decode_double(high, low)).when(
            record_type.isin(RK, MULRK), _decode_rk_number(low)
        ),
        "flag": F.when(is_boolean, _extract_bits(low, 0, 8)).when(
            is_boolean_formula, _extract_bits(low, 16, 8)
        )
        != 0,
        "is_damaged": size < min_size_by_type[record_type],
    }
    return (
        cells_df.withColumns(field_cols)
        .withColumns(value_cols)
        .drop("step", "low", "high")
    )


def _read_uint(offset: Column | int, size: int) -> Column:
    """Read an unsigned little-endian integer at ``offset`` in the ``data`` column."""
    big_endian_bytes = (
        F.substring("data", offset + position, 1) for position in range(size, 0, -1)
    )
    return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, 10).cast("bigint")


def _extract_bits(value: Column, start_bit: int, count: int) -> Column:
    return F.shiftright(value, start_bit).bitwiseAND(2**count - 1)


def _decode_double(high: Column, low: Column) -> Column:
    """Decode an IEEE 754 double from two 32-bit words. Subnormals are so small they format as 0."""
    significand = F.shiftleft(_extract_bits(high, 0, 20), 32) + low + 2**52
    return (
        (1 - 2 * _extract_bits(high, 31, 1))
        * significand
        * F.pow(2.0, _extract_bits(high, 20, 11) - 1075)
    )


def _decode_rk_number(bits: Column) -> Column:
    """Decode an RK number: a 30-bit integer or truncated double, optionally divided by 100."""
    int_value = _extract_bits(bits, 2, 29) - _extract_bits(bits, 31, 1) * 2**29
    number = F.when(_extract_bits(bits, 1, 1) == 1, int_value).otherwise(
        _decode_double(bits - bits % 4, F.lit(0))
    )
    return number / F.when(_extract_bits(bits, 0, 1) == 1, 100).otherwise(1)


def unpack(content: bytes) -> Iterator[Record]:
    """Yield the shared strings, then each sheet followed by its cell records."""
    stream = _read_workbook_stream(content)
    sheets = []
    for record_type, cursor in _iter_records(stream, 0):
        if record_type == FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == BOUNDSHEET:
            sheet_offset, _, name_length = cursor.unpack("<IHB")
            sheets.append((cursor.text(name_length), sheet_offset))
        elif record_type == SST:
            _, count = cursor.unpack("<II")
            for string_no in range(count):
                text = cursor.text(*cursor.unpack("<H"))
                yield Record(SHARED_STRING, text=text, string_no=string_no)
    for name, sheet_offset in sheets:
        yield Record(SHEET, name)
        yield from _cells(name, _iter_records(stream, sheet_offset))


def _unpack_int32s(data: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}i", data)


def _read_sector_chain(
    data: bytes, size: int, fat: Sequence[int], sector: int
) -> bytes:
    """Read the chain starting at ``sector`` by following the file allocation table (FAT)."""
    chunks = []
    while sector >= 0:
        if len(chunks) > len(fat):
            raise ValueError("the sectors form a loop")
        chunks.append(data[sector * size : (sector + 1) * size])
        sector = fat[sector]
    return b"".join(chunks)


def _read_workbook_stream(content: bytes) -> bytes:
    sector_size, mini_sector_size = (
        1 << shift for shift in struct.unpack_from("<HH", content, 30)
    )
    (
        directory_sector,
        _,
        mini_stream_cutoff,
        mini_fat_sector,
        _,
        difat_sector,
        difat_count,
    ) = _unpack_int32s(content[48:76])
    body = content[sector_size:]

    fat_sectors = list(_unpack_int32s(content[76:512]))
    for _ in range(min(difat_count, len(body) // sector_size)):
        *difat_entries, difat_sector = _unpack_int32s(
            body[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        fat_sectors += difat_entries
    fat = _unpack_int32s(
        b"".join(
            body[n * sector_size : (n + 1) * sector_size] for n in fat_sectors if n >= 0
        )
    )

    entries = list(
        struct.iter_unpack(
            "<64sH50xiI4x", _read_sector_chain(body, sector_size, fat, directory_sector)
        )
    )
    for name, name_size, start_sector, length in entries:
        if name[: max(name_size - 2, 0)].decode("utf-16-le").lower() != "workbook":
            continue
        if length >= mini_stream_cutoff:
            return _read_sector_chain(body, sector_size, fat, start_sector)[:length]
        mini_stream = _read_sector_chain(body, sector_size, fat, entries[0][2])
        mini_fat = _unpack_int32s(
            _read_sector_chain(body, sector_size, fat, mini_fat_sector)
        )
        return _read_sector_chain(
            mini_stream, mini_sector_size, mini_fat, start_sector
        )[:length]
    raise ValueError("the file holds no Excel 97-2003 workbook")


class _RecordCursor:
    """A cursor over a record's data, which may span CONTINUE records."""

    def __init__(self, chunks: list[bytes]) -> None:
        self._pieces, self._piece, self._at = chunks, 0, 0

    def _left(self) -> int:
        return len(self._pieces[self._piece]) - self._at

    def take(self, count: int) -> bytes:
        data = b""
        while len(data) < count:
            if not self._left():
                self._piece, self._at = self._piece + 1, 0
            chunk = self._pieces[self._piece][self._at : self._at + count - len(data)]
            self._at += len(chunk)
            data += chunk
        return data

    def rest(self) -> bytes:
        return self.take(self._left())

    def unpack(self, layout: str) -> tuple:
        return struct.unpack(layout, self.take(struct.calcsize(layout)))

    def text(self, length: int) -> str:
        """Read a string. Each CONTINUE record it spans starts with a new character width flag."""
        (flags,) = self.take(1)
        run_count = self.unpack("<H")[0] if flags & 0x08 else 0
        phonetic_size = self.unpack("<I")[0] if flags & 0x04 else 0
        utf16_bytes = b""
        while len(utf16_bytes) < 2 * length:
            if not self._left():
                (flags,) = self.take(1)
            remaining_chars = length - len(utf16_bytes) // 2
            if flags & 0x01:
                utf16_bytes += self.take(min(2 * remaining_chars, self._left()))
            else:
                utf16_bytes += (
                    self.take(min(remaining_chars, self._left()))
                    .decode("latin-1")
                    .encode("utf-16-le")
                )
        self.take(4 * run_count + phonetic_size)
        return utf16_bytes.decode("utf-16-le", "replace")


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, _RecordCursor]]:
    """Yield records from the sheet or globals substream at ``offset``, skipping embedded charts."""
    depth = 0
    while True:
        record_type = struct.unpack_from("<H", stream, offset)[0]
        chunks = []
        while not chunks or stream[offset : offset + 2] == CONTINUE.to_bytes(
            2, "little"
        ):
            (size,) = struct.unpack_from("<H", stream, offset + 2)
            chunks.append(stream[offset + 4 : offset + 4 + size])
            offset += 4 + size
        depth += (record_type == BOF) - (record_type == EOF)
        if depth <= 0:
            return
        if depth == 1:
            yield record_type, _RecordCursor(chunks)


def _cells(
    sheet: str, records: Iterator[tuple[int, _RecordCursor]]
) -> Iterator[Record]:
    data = b""
    for record_type, cursor in records:
        if record_type in (LABEL, STRING):
            # A STRING record holds the preceding formula's text result and has no cell address.
            data = (
                cursor.take(_VALUE_OFFSET)
                if record_type == LABEL
                else data[:_VALUE_OFFSET]
            )
            text = cursor.text(*cursor.unpack("<H"))
            yield Record(BINARY_CELL, sheet, text, record_type=record_type, data=data)
        elif record_type in _MIN_RECORD_BYTES:
            data = cursor.rest()
            yield Record(BINARY_CELL, sheet, record_type=record_type, data=data)
