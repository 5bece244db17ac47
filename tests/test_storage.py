"""Tests for intermediate table storage and data-loss safeguards for tables and inputs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from crossdock import storage
from crossdock.errors import InvalidInputError
from crossdock.plans.files.searches import master_key_extract
from crossdock.session import run_concurrently
from crossdock.sources.parquet import ParquetFolder
from tests.support.tables import assert_same_rows


def make_failing_df(spark):
    return spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3), "rows").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_intermediate_tables(spark):
    def materialize_file() -> str:
        return storage.materialize(spark.range(3), "rows").inputFiles()[0]

    existing_file = materialize_file()
    with storage.scratch_scope(spark):
        scoped_files = run_concurrently(spark, materialize_file, materialize_file)
    files = [existing_file, *scoped_files, materialize_file()]
    assert [storage.exists(spark, path) for path in files] == [True, False, False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_supports_self_overwrite_and_empty_input(spark, out):
    tables = ParquetFolder(spark, str(out))
    tables.replace("s.t", spark.range(3))
    tables.replace("s.t", tables.read("s.t").filter("id > 0"))
    assert_same_rows(tables.read("S.T"), [(1,), (2,)])
    tables.replace("s.t", tables.read("s.t").filter("id > 9"))
    assert (tables.read("s.t").columns, tables.read("s.t").count()) == (["id"], 0)


def test_failed_write_does_not_modify_or_create_table(spark, out):
    tables = ParquetFolder(spark, str(out))
    tables.replace("old", spark.range(2))
    for write in (tables.replace, tables.append):
        for name in ("old", "new"):
            with pytest.raises(Exception, match="lost"):
                write(name, make_failing_df(spark))
    assert_same_rows(tables.read("old"), [(0,), (1,)])
    assert not tables.has("new")


def test_replace_rejects_tables_written_by_other_tools(spark, out):
    spark.range(2).write.parquet(str(out / "theirs.parquet"))
    with pytest.raises(InvalidInputError, match="not written by this library"):
        ParquetFolder(spark, str(out)).replace("theirs", spark.range(5))


@pytest.mark.parametrize("foreign", ["a.txt", "m.txt", "z.txt", ".notes", "_notes"])
def test_unexpected_file_among_many_partitions_blocks_overwrite(spark, out, foreign):
    for partition_value in range(400):
        (out / f"k={partition_value}").mkdir(parents=True)
    (out / "_SUCCESS").touch()
    storage.require_safe_overwrite(spark, str(out), "k")
    (out / foreign).touch()
    with pytest.raises(InvalidInputError, match=foreign):
        storage.require_safe_overwrite(spark, str(out), "k")


@pytest.mark.parametrize("name", ["../t", "a.b.c", "t; drop table t", ""])
def test_path_traversal_and_invalid_table_names_are_rejected(spark, out, name):
    with pytest.raises(InvalidInputError):
        ParquetFolder(spark, str(out)).path(name)
