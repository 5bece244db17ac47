"""Tests for atomic, idempotent database writes and partitioned JDBC reads."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crossdock.errors import ReconciliationError, InvalidInputError
from crossdock.sources.database import Database, Deletion
from crossdock.sources.literals import create_local_df
from tests.support.manifest import EXPECTED_TABLES
from tests.support.tables import assert_same_rows, to_multiset


@pytest.fixture
def database(spark, url) -> Database:
    return Database(spark, url)


def execute(database: Database, statement: str) -> None:
    with database.transaction() as txn:
        txn.execute(statement)


def count_tables(database: Database) -> int:
    with database.transaction() as txn:
        return int(
            txn.first("SELECT count(*) FROM sys.systables WHERE tabletype = 'T'")[0]
        )


def largest_task_share(df) -> float:
    partition_sizes = Counter(df.select(F.spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_has_returns_false_for_missing_table_but_raises_for_missing_database(
    spark, database
):
    assert not database.has("t") and not database.has("s.t")
    with pytest.raises(Exception, match="not found"):
        Database(spark, "jdbc:derby:memory:that does not exist").has("t")


def test_failed_replace_preserves_rows_and_table_definition(spark, database):
    execute(database, "CREATE TABLE t (id BIGINT CHECK (id < 5))")
    database.replace("t", spark.range(3))
    with pytest.raises(Exception, match="check constraint"):
        database.replace("t", spark.range(9))
    database.replace("t", database.read("t").filter("id > 0"))
    assert_same_rows(database.read("t"), [(1,), (2,)])
    assert count_tables(database) == 1


def test_duplicates_from_task_retry_never_reach_target_table(
    spark, database, monkeypatch
):
    df = spark.range(5)
    original_write = database._write
    retry_flags = iter([False, True, False])

    def write_with_simulated_retry(name, batch_df):
        original_write(name, batch_df)
        if next(retry_flags, True):
            original_write(name, batch_df.limit(1))

    monkeypatch.setattr(database, "_write", write_with_simulated_retry)
    database.append("t", df)
    with pytest.raises(ReconciliationError):
        database.append("t", df)
    assert_same_rows(database.read("t"), df)


def test_change_step_is_idempotent_and_deletes_by_exact_match(spark, database):
    names_df = create_local_df(
        spark, [("a",), ("a ",), ("it's",), (None,)], "Name string"
    )
    database.append("t", names_df)
    for _ in range(2):
        deletions = [Deletion("name", ["a", "it's"])]
        change = database.change(
            "t", names_df.limit(1), deletions, step="1", aggregates="count(*)"
        )
        assert change == (2, 1, ["4"], ["3"])
    assert_same_rows(database.read("t"), [("a",), ("a ",), (None,)])


def test_skewed_branch_and_table_without_sequence_column_are_range_partitioned(
    spark, database
):
    branch_expr = "if(id % 10 = 0, '22', '21') AS branch"
    slip_expr = "nullif(id - 50, 0) AS slip"
    df = spark.range(800).selectExpr(branch_expr, "id % 2 AS flag", slip_expr)
    database.replace("t", df)
    for actual_df in database.read("t"), database.read_by_code(
        "t", "branch", ["21", "22", "23"]
    ):
        assert_same_rows(actual_df, df)
        assert largest_task_share(actual_df) < 0.3


@pytest.mark.parametrize(
    "column",
    [
        "if(id = 7, 9000000000000000000, id)",
        "CAST(if(id % 2 = 0, -id, id * id * id) / 4 AS decimal(20,2))",
        "repeat('x', id % 90)",
    ],
)
def test_read_partitions_are_balanced_for_outliers_clusters_and_strings(
    spark, database, column
):
    df = spark.range(800).selectExpr(f"{column} AS seq_no")
    database.replace("t", df)
    actual_df = database.read("t")
    assert_same_rows(actual_df, df)
    assert largest_task_share(actual_df) < 0.17


def test_named_connections_have_their_own_options(spark, url, configure):
    configure("spark.crossdock.jdbc.user", "everyone")
    for name in ("old", "new"):
        configure(f"spark.crossdock.connection.{name}.url", url)
        configure(f"spark.crossdock.connection.{name}.user", f"{name}_owner")
    expected_users = {
        "jdbc:@old": "OLD_OWNER",
        "jdbc:@new": "NEW_OWNER",
        url: "EVERYONE",
    }
    for location, user in expected_users.items():
        with Database(spark, location).transaction() as txn:
            assert txn.first("VALUES CURRENT_USER") == [user]
    with pytest.raises(InvalidInputError, match="connection.other.url"):
        Database(spark, "jdbc:@other")


def assert_final_tables(database: Database) -> None:
    actual = {
        name: to_multiset(database.read(f"stage.{name}")) for name in EXPECTED_TABLES
    }
    assert actual == {name: to_multiset(rows) for name, rows in EXPECTED_TABLES.items()}
