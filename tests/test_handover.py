"""Tests for plain-file exports and their manifest."""

from __future__ import annotations
from pathlib import Path
from zlib import crc32

import pytest

from crossdock import storage, trees
from crossdock.operators.partitions import get_shuffle_partitions
from crossdock.plans.exports.delivery import export_file_handover
from crossdock.sinks.plain_files import write_plain_files
from crossdock.sources.literals import create_local_df

ITEM_MASTER_FILE = "RENDAYALL_ITEM_MASTER.txt"


def read_handover_files(output_dir: Path) -> dict[str, bytes]:
    files = (
        file for file in (output_dir / "handover").iterdir() if file.suffix != ".crc"
    )
    return {file.name: file.read_bytes() for file in files}


def expected_manifest_rows(files: dict[str, bytes]) -> list[tuple]:
    lines_by_file = {name: content.split(b"\n")[:-1] for name, content in files.items()}
    return [
        (name, len(files[name]), len(lines), sum(map(crc32, lines)))
        for name, lines in lines_by_file.items()
    ]


def test_part_files_are_concatenated_in_order(
    spark, out, remote, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder, part_contents = remote(out), []

    def fake_concatenate(spark, first, others):
        part_contents.extend(
            storage.read_bytes(spark, part, 1000) for part in (first, *others)
        )

    monkeypatch.setattr(storage, "can_concatenate", lambda *_: True)
    monkeypatch.setattr(storage, "concatenate", fake_concatenate)
    lines_df = spark.range(100).selectExpr(
        "'a/b' AS path", "-id AS n", "string(id) AS line_bytes"
    )
    write_plain_files(lines_df, lines_df.select("path").distinct(), folder, "\n", ["n"])
    assert len(part_contents) > 4 and [*map(int, b"".join(part_contents).split())] == [
        *range(99, -1, -1)
    ]


def test_scratch_file_count_is_bounded_by_shuffle_partitions(
    spark, out, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    files = {f"in/{n % 5}/{n}.csv": [b"%d" % n, b"", b"\0\xff"] for n in range(200)}
    files |= {
        "long.csv": [b"%d" % n for n in range(900)],
        "wide": [b"x" * (2**21 + 1), b"y"],
    }
    files |= {"null.csv": [None], "empty.csv": []}
    rows = [
        (path, 3 * n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines)
    ]
    scratch_files = []
    original_remove = storage.remove_made

    def list_and_remove(spark, folder):
        scratch_files.extend(Path(folder).rglob("*"))
        original_remove(spark, folder)

    monkeypatch.setattr(storage, "remove_made", list_and_remove)
    lines_df = create_local_df(
        spark, reversed(rows), "path string, n int, line_bytes binary"
    )
    write_plain_files(
        lines_df,
        create_local_df(spark, zip(files), "path string"),
        str(out),
        "\r\n",
        ["n"],
    )
    written = {
        str(x.relative_to(out)): x.read_bytes() for x in out.rglob("*") if x.is_file()
    }
    assert written == {
        path: b"".join((line or b"") + b"\r\n" for line in lines)
        for path, lines in files.items()
    }
    assert 1 < len(scratch_files) <= get_shuffle_partitions(spark)


def test_truncated_part_is_rejected(tmp_path):
    (tmp_path / "pack").write_bytes(b"abc")
    with pytest.raises(OSError, match="lacks some bytes"):
        trees.MountedFileTree(tmp_path).place("pack", "a.csv", 0, 3, 1)
