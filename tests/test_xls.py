"""Tests for the workbook readers, using hand-built BIFF records and the sample files."""

from __future__ import annotations

import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crossdock.plans.items.freight import binary_xls_cell_extract, workbook_cell_extract
from crossdock.sources import workbooks, xls
from crossdock.sources.literals import create_local_df
from tests.support.expected import load_input_tables
from tests.support.tables import assert_same_rows, read_output_lines
from tests.support.workbooks import RawCell, build_xlsx

FILES_SCHEMA = "file_name string, file_bytes binary"


def build_record(record_type: int, struct_format: str = "", *values) -> bytes:
    payload = struct.pack(f"<{struct_format}", *values)
    return struct.pack("<HH", record_type, len(payload)) + payload


def build_substream(*records: bytes) -> bytes:
    return build_record(0x0809, "16x") + b"".join(records) + build_record(0x000A)


def build_workbook_stream(*cells: bytes, before: bytes = b"") -> bytes:
    """Build a stream with one sheet named 表, appending ``before`` to the workbook globals."""

    def build_globals(sheet_offset: int) -> bytes:
        return build_substream(
            build_record(
                0x0085, "IHBB2s", sheet_offset, 0, 1, 1, "表".encode("utf-16-le")
            ),
            before,
        )

    return build_globals(len(build_globals(0))) + build_substream(*cells)


@pytest.fixture
def scan(spark):
    def scan_files(files: dict[str, bytes]):
        return workbooks.scan_workbooks(
            create_local_df(spark, files.items(), FILES_SCHEMA), binary=True
        )

    return scan_files


@pytest.fixture
def cells_of(scan):
    def read_cells(stream: bytes) -> list[tuple]:
        cells_df = workbooks.cells_of(
            scan({"a.xls": build_small_compound_file(stream)})
        )
        return sorted(map(tuple, cells_df.drop("file_name", "sheet").collect()))

    return read_cells


def build_small_compound_file(stream: bytes) -> bytes:
    """Build an OLE2 compound file with four sectors: FAT, directory, mini FAT and mini stream."""

    def build_fat_sector(*sector_ids: int) -> bytes:
        return struct.pack(f"<{len(sector_ids)}i", *sector_ids).ljust(512, b"\xff")

    def build_dir_entry(name: str, start_sector: int, size: int) -> bytes:
        return struct.pack(
            "<64sH50xiI4x",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            size,
        )

    header = xls.SIGNATURE + struct.pack(
        "<22xHH10x9i", 9, 6, 1, 1, 0, 4096, 2, 1, -2, 0, 0
    )
    directory = build_dir_entry("Root Entry", 3, 512) + build_dir_entry(
        "Workbook", 0, len(stream)
    )
    sectors = (
        build_fat_sector(-3, -2, -2, -2),
        directory,
        build_fat_sector(*range(1, 8), -2),
        stream,
    )
    return header.ljust(512, b"\xff") + b"".join(
        data.ljust(512, b"\0") for data in sectors
    )


def test_rk_numbers_are_decoded(cells_of):
    # Two integers and two doubles (high 32 bits only); the second of each is scaled by 100.
    rk_values = (-7 << 2) | 2, (1234 << 2) | 3, 0x3FF80000, 0x405EC001
    stream = build_workbook_stream(
        build_record(0x00BD, "HH" + "2xi" * 4 + "H", 2, 1, *rk_values, 4)
    )
    expected = zip("BCDE", ("-7", "12.34", "1.5", "1.23"))
    assert cells_of(stream) == [
        (3, column, "number", False, text) for column, text in expected
    ]


def test_shared_string_can_switch_encoding_in_continue_record(cells_of):
    rich_phonetic_sst = build_record(0x00FC, "IIHBHI2s", 2, 2, 3, 0x0C, 1, 2, b"ab")
    continue_record = build_record(
        0x003C, "B2s6xHB1s", 1, "菜".encode("utf-16-le"), 1, 0, b"\xe9"
    )
    cells = (build_record(0x00FD, "HH2xI", 0, index, index) for index in (0, 1))
    stream = build_workbook_stream(*cells, before=rich_phonetic_sst + continue_record)
    assert [text for *_, text in cells_of(stream)] == ["ab菜", "é"]


def test_reads_cached_formula_results_and_skips_errors_and_charts(cells_of):
    stream = build_workbook_stream(
        build_record(0x0006, "HH2xd8x", 0, 0, 2.5),
        build_record(0x0006, "HH2xB5xH8x", 0, 1, 0, 0xFFFF)
        + build_record(0x0207, "HB1s", 1, 0, b"x"),
        build_record(0x0006, "HH2xBxB3xH8x", 0, 2, 2, 0x2A, 0xFFFF),
        build_record(0x0205, "HH2xBB", 0, 3, 0x07, 1),
        build_substream(build_record(0x0203, "HH2xd", 9, 9, 9.0)),
        build_record(0x0205, "HH2xBB", 0, 4, 1, 0),
        build_record(0x0006, "HH2xBxB3xH8x", 0, 5, 1, 0, 0xFFFF),
        build_record(0x0204, "HH2xHB2s", 65535, 255, 2, 0, b" y"),
    )
    assert cells_of(stream) == [
        (1, "A", "number", True, "2.5"),
        (1, "B", "text", True, "x"),
        (1, "E", "boolean", False, "true"),
        (1, "F", "boolean", True, "false"),
        (65536, "IV", "text", False, " y"),
    ]


def test_encrypted_workbook_is_rejected():
    with pytest.raises(ValueError, match="encrypted"):
        list(
            xls.unpack(
                build_small_compound_file(
                    build_workbook_stream(before=build_record(0x002F, "6x"))
                )
            )
        )


def test_numbers_are_formatted_in_shortest_decimal_notation(spark):
    def format_expected(number: float) -> str:
        text = f"{Decimal(repr(number)):.16f}".rstrip("0").removesuffix(".")
        return "0" if text == "-0" else text

    rng = random.Random(1)
    numbers = [
        0.0,
        -0.0,
        12.0,
        3e-7,
        -1e-20,
        -5e-17,
        -6e-17,
        0.1 + 0.2,
        2e23,
        2.0**53,
        -1.5e300,
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-20, 15) for _ in range(5000)]
    numbers += [
        float(f"{rng.randrange(10**15)}e{rng.randrange(-30, 30)}") for _ in numbers
    ]
    df = create_local_df(spark, [(number,) for number in numbers], "number double")
    formatted_rows = df.select(
        "number", workbooks.format_plain_number(F.col("number"))
    ).collect()
    assert [row for row in formatted_rows if row[1] != format_expected(row[0])] == []


def test_corrupt_cell_rejects_entire_workbook_without_affecting_others(scan):
    def build_xls(*cells: bytes) -> bytes:
        return build_small_compound_file(
            build_workbook_stream(build_record(0x0203, "HH2xd", 0, 0, 1.0), *cells)
        )

    # All but the first two files are deliberately corrupt.
    scanned_df = scan(
        {
            "a.xlsx": build_xlsx({"s": {1: {"A": "first"}}}),
            "b.xlsx": build_xlsx({"s": {1: {"A": "second"}}}),
            "number.xlsx": build_xlsx(
                {"s": {1: {"A": "x", "B": RawCell("n", "<v>one</v>")}}}
            ),
            "string.xlsx": build_xlsx(
                {"s": {1: {"A": "x", "B": RawCell("s", "<v>1</v>")}}}
            ),
            "number.xls": build_xls(build_record(0x0203, "HH2xi", 0, 1, 1)),
            "string.xls": build_xls(build_record(0x00FD, "HH2xI", 0, 1, 0)),
        }
    )
    cells_df = workbooks.cells_of(scanned_df).select("file_name", "cell_text")
    assert_same_rows(cells_df, [("a.xlsx", "first"), ("b.xlsx", "second")])
    assert_same_rows(
        workbooks.extract_sheets(scanned_df), [("a.xlsx", "s"), ("b.xlsx", "s")]
    )
    reasons = {
        "number": "a cell's value is damaged",
        "string": "a shared string is missing",
    }
    expected = [
        (f"{name}.{ext}", reason)
        for name, reason in reasons.items()
        for ext in ("xls", "xlsx")
    ]
    assert_same_rows(workbooks.extract_file_errors(scanned_df), expected)


def test_skewed_shared_string_is_resolved_without_broadcast(scan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = {1: {"A": "same"}} | {
        n: {"A": RawCell("s", "<v>0</v>")} for n in range(2, 40_001)
    }
    cells_df = workbooks.cells_of(scan({"a.xlsx": build_xlsx({"s": rows})}))
    counts_df = cells_df.groupBy("cell_text").agg(
        F.count("*"), F.count_distinct("row_no")
    )
    assert_same_rows(counts_df, [("same", 40_000, 40_000)])


@pytest.mark.parametrize("any_case", [False, True])
def test_files_skipped_by_extension_are_reported(spark, tmp_path, out, any_case):
    content = build_small_compound_file(
        build_workbook_stream(build_record(0x0203, "HH2xd", 0, 0, 1.0))
    )
    files = [(name, content) for name in ("a.xls", "B.XLS", "c.dat")]
    source = f"{tmp_path}/in"
    create_local_df(spark, files, FILES_SCHEMA).write.parquet(
        f"{source}/xls_files.parquet"
    )
    cells_df = binary_xls_cell_extract(spark, source, str(out), any_case=any_case)
    expected_files = {"a.xls", "B.XLS"} if any_case else {"a.xls"}
    assert {cell.file_name for cell in cells_df.collect()} == expected_files
    skipped = read_output_lines(out / "workbook_report")["skipped"]
    assert sorted(skipped) == sorted({"B.XLS", "c.dat"} - expected_files)


def test_sample_workbooks_have_consistent_values_or_are_reported_unreadable(
    spark, data_root, out
):
    source = str(data_root / "sf0.1")
    cells = binary_xls_cell_extract(spark, source, str(out)).collect()
    report = read_output_lines(out / "workbook_report")["unreadable"]
    unreadable = {line.split("\t")[0] for line in report}
    parsed = {cell.file_name for cell in cells}
    files = dict(
        row for row in load_input_tables(source).table("xls_files") if ".xls" in row[0]
    )
    intact = {
        name
        for name, raw in files.items()
        if len(raw) % 512 == 0 or raw.startswith(b"PK")
    }
    assert parsed | unreadable == files.keys() and not parsed & unreadable
    assert len(intact - parsed) <= 1 and parsed <= intact
    assert not any("\ufffd" in cell.cell_text for cell in cells)

    # In each report row, tax (column I) is 10% of freight (column H), regardless of number encoding.
    cells_by_address = {
        (c.file_name, c.row_no, c.col_letters): c
        for c in cells
        if c.sheet == "運賃日報"
    }
    pairs = [
        (cells_by_address.get((*row_key, "H")), tax)
        for (*row_key, column), tax in cells_by_address.items()
        if column == "I"
    ]
    numeric_pairs = [
        p for p in pairs if p[0] and p[0].value_kind == p[1].value_kind == "number"
    ]
    assert len(numeric_pairs) > 5000
    assert all(
        abs(float(freight.cell_text) / 10 - float(tax.cell_text)) < 1
        for freight, tax in numeric_pairs
    )
