"""Write small source tables and read job output without using Spark."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_CODE_TYPE = "decimal(12,0)"

_CATALOG_TYPES = {
    "text": "character varying",
    "int": "integer",
    "num": "numeric",
    "time": "timestamp without time zone",
}


def host_file(path: str, *lines: str | bytes) -> list[tuple]:
    folder, _, name = path.rpartition("/")
    encoded_lines = (
        line.encode("cp932") if isinstance(line, str) else line for line in lines
    )
    return [
        (folder, name, line_no, line)
        for line_no, line in enumerate(encoded_lines, start=1)
    ]


def make_work_file_rows(path: str, *lines: str) -> list[tuple]:
    folder, _, name = path.rpartition("/")
    return [
        (folder, name, line_no, line) for line_no, line in enumerate(lines, start=1)
    ]


def make_catalog_rows(table_name: str, column_specs: str) -> list[tuple]:
    """Build catalog rows from specs like 'code:text:8 price:num:9:2'. Omitted sizes are null."""
    rows = []
    for position, spec in enumerate(column_specs.split(), start=1):
        column_name, type_alias, *sizes = spec.split(":")
        parsed_sizes = [int(size) if size else None for size in (*sizes, "", "")]
        type_params = (
            (parsed_sizes[0], None, None)
            if type_alias == "text"
            else (None, *parsed_sizes[:2])
        )
        data_type = _CATALOG_TYPES.get(type_alias, type_alias)
        rows.append(
            (*table_name.split("."), 2 * position, column_name, data_type, *type_params)
        )
    return rows


def read_output_bytes(folder: Path) -> dict[str, bytes]:
    """Return each file_name partition's bytes, concatenating its part files in name order."""
    return {
        unquote(partition_dir.name.removeprefix("file_name=")): b"".join(
            part.read_bytes() for part in sorted(partition_dir.glob("part-*"))
        )
        for partition_dir in folder.glob("file_name=*")
    }


def read_output_lines(folder: Path, charset: str = "utf-8") -> dict[str, list[str]]:
    """Return each file_name partition's sorted lines, for outputs with no ordering guarantee."""
    files = read_output_bytes(folder).items()
    return {
        name: sorted(line.decode(charset) for line in raw.splitlines())
        for name, raw in files
    }


def list_parquet_files(folder: Path) -> set[tuple[Path, int]]:
    """Recursively list a folder's Parquet part files with their modification times."""
    return {(file, file.stat().st_mtime_ns) for file in folder.rglob("part-*.parquet")}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert actual_counts == expected_counts, (
        f"{len(unexpected)} surplus, such as {sorted(unexpected, key=repr)[:3]};\n"
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )
