"""Tests for the commit log: atomic, ordered commits and folder compaction."""

from __future__ import annotations

import random

import pytest

from crossdock import commits, storage
from crossdock.commits import CommitLog, count_folders_to_compact
from crossdock.errors import ConcurrentModificationError
from tests.support.tables import assert_same_rows


@pytest.fixture
def open_log(spark, out):
    return lambda: CommitLog(spark, str(out), "id bigint, version int")


def test_commits_are_atomic_and_reads_are_snapshot_isolated(spark, open_log, out):
    log = open_log()
    assert (log.version(), log.read().collect()) == (0, [])
    log.commit(spark.range(1), 1)
    snapshot_df = log.read()
    with pytest.raises(Exception, match="lost"):
        log.commit(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"), 2
        )
    assert len(list(out.iterdir())) == log.version() == 1
    log.commit_each(
        spark.range(2).selectExpr("id", "int(2 + 2 * id) AS version"), range(2, 5)
    )
    assert_same_rows(log.read(), [(0, 1), (0, 2), (1, 4)])
    assert_same_rows(snapshot_df, [(0, 1)])


def test_concurrent_commit_of_same_version_is_rejected(spark, open_log):
    first_log, second_log = open_log(), open_log()
    first_log.commit(spark.range(1), 1)
    with pytest.raises(ConcurrentModificationError):
        second_log.commit(spark.range(5), 1)
    assert_same_rows(second_log.read(), [(0, 1)])


def test_staged_folder_is_not_published_if_target_exists(spark, out):
    with pytest.raises(ConcurrentModificationError), storage.staged_folder(
        spark, str(out)
    ) as staging_dir:
        spark.range(1).write.parquet(staging_dir)
        out.mkdir()
    assert list(out.parent.rglob("*")) == [out]


def test_compaction_deletes_only_folders_written_by_same_job(
    spark, open_log, out, monkeypatch
):
    monkeypatch.setattr(commits, "FEWEST_MERGED", 3)
    open_log().commit(spark.range(1), 1)
    log = open_log()
    for version in (2, 3, 4):
        log.commit(spark.range(1), version)
        log.merge(lambda df, _: df)
    version_ranges = sorted(folder.name.replace("0", "") for folder in out.iterdir())
    assert version_ranges == ["versions=1-1", "versions=1-3", "versions=4-4"]
    assert_same_rows(open_log().read(), [(0, version) for version in (1, 2, 3, 4)])


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1, 40], range(1, 1000)])
def test_compaction_bounds_folder_count_and_write_amplification(sizes):
    rng = random.Random(1)
    folder_sizes = []
    rewritten_size = 0
    for _ in range(10_000):
        folder_sizes = sorted([*folder_sizes, rng.choice(sizes)], reverse=True)
        if count := count_folders_to_compact(folder_sizes):
            folder_sizes[-count:] = [sum(folder_sizes[-count:])]
            rewritten_size += folder_sizes[-1]
        assert len(folder_sizes) <= 20
    assert rewritten_size < 14 * sum(folder_sizes)
