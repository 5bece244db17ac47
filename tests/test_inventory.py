"""Tests that the file inventory covers every file and lists directories on executors."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyarrow import fs

from crossdock import storage, trees
from crossdock.errors import InvalidInputError
from crossdock.plans.files.landing import land_host_files
from crossdock.plans.files.stocktaking import delivery_file_inventory
from crossdock.sources.inputs import Inputs
from tests.support.tables import assert_same_rows, host_file, read_output_lines

ZIP, COMPOUND = b"PK\x03\x04", b"\xd0\xcf\x11\xe0"
FILES = {
    "a.xlsx": ZIP + b"1",
    "_late/A.XLSX": COMPOUND,
    "_late/.deep/1/2/~$a.xlsx": b"lock",
    "船橋/É": b"",
    "船橋/é": b"PK",
}
EXPECTED_INVENTORY = [
    ("", "a.xlsx", 5, 2, "workbook"),
    ("_late", "A.XLSX", 4, 2, "misnamed_workbook"),
    ("_late/.deep/1/2", "~$a.xlsx", 4, 1, "false_workbook"),
    ("船橋", "É", 0, 1, "other"),
    ("船橋", "é", 2, 1, "other"),
]


def test_files_are_listed_recursively_on_executors(spark, make_tree, out, monkeypatch):
    root = make_tree(FILES)
    original_statuses = storage.statuses

    def guarded_statuses(spark, path):
        assert root not in path
        return original_statuses(spark, path)

    monkeypatch.setattr(storage, "statuses", guarded_statuses)
    assert_same_rows(delivery_file_inventory(spark, root, str(out)), EXPECTED_INVENTORY)
    assert_same_rows(
        Inputs(spark, str(out)).table("file_inventory"), EXPECTED_INVENTORY
    )


def test_inventory_and_landing_support_arrow_filesystem(
    spark, make_tree, out, monkeypatch
):
    def open_arrow_tree(spark, root):
        path = str(storage.get_mounted_path(spark, root))
        return trees.ArrowFileTree(fs.SubTreeFileSystem(path, fs.LocalFileSystem()))

    monkeypatch.setattr(trees, "open_tree", open_arrow_tree)
    assert_same_rows(
        delivery_file_inventory(spark, make_tree(FILES)), EXPECTED_INVENTORY
    )
    assert_same_rows(
        land_host_files(spark, make_tree({"a/_b": b"1"}), out), host_file("a/_b", "1")
    )


def test_inventory_supports_hadoop_only_filesystem(spark, make_tree, remote):
    assert_same_rows(
        delivery_file_inventory(spark, remote(Path(make_tree(FILES)))),
        EXPECTED_INVENTORY,
    )


def test_unreadable_paths_are_reported_without_failing_the_job(spark, make_tree, out):
    root = Path(make_tree({"a/sound": b"1"}))
    (root / "a/loop").symlink_to(root)
    (root / "dangling").symlink_to(root / "gone")
    (root / os.fsdecode("表".encode("cp932"))).touch()
    os.mkfifo(root / "pipe")
    inventory_df = delivery_file_inventory(spark, str(root), str(out))
    assert_same_rows(inventory_df, [("a", "sound", 1, 1, "other")])
    assert read_output_lines(out / "inventory_report")["unreadable"] == [
        "\\x95\\\tthe name is not UTF-8",
        "a/loop/\ta link to a folder above it",
        "dangling\tNo such file or directory",
        "pipe\tnot a regular file",
    ]


def test_empty_root_returns_no_rows_and_missing_root_raises(spark, make_tree, out):
    assert delivery_file_inventory(spark, make_tree({})).collect() == []
    with pytest.raises(InvalidInputError, match="not a folder"):
        delivery_file_inventory(spark, str(out))
