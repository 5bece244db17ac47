"""JDBC transactions for statements that Spark's readers and writers can't execute."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def quoted(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    is_sql_exception = is_instance_of(
        spark.sparkContext._gateway, cause, "java.sql.SQLException"
    )
    return cause.getSQLState() if is_sql_exception else None


class Transaction:
    """A JDBC transaction that binds parameters and returns query results as strings."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    @contextmanager
    def _prepared(self, sql: str, *parameters: str) -> Iterator[JavaObject]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, parameter in enumerate(parameters, start=1):
                statement.setString(index, parameter)
            yield statement

    def execute(self, sql: str, *parameters: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, *parameters) as statement:
            return statement.executeLargeUpdate()

    def rows(self, sql: str, *parameters: str) -> list[list[str | None]]:
        """Fetch all rows of a query. Intended for small result sets."""
        with self._prepared(sql, *parameters) as statement:
            result_set = statement.executeQuery()
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                [result_set.getString(i) for i in column_indexes]
                for _ in iter(result_set.next, False)
            ]

    def first(self, sql: str, *parameters: str) -> list[str | None] | None:
        """Return the result of a single-row query, or None if there are no rows."""
        return next(iter(self.rows(sql, *parameters)), None)

    def columns(self, table: str) -> dict[str, str]:
        """Map a table's column names, as reported by the database, to their type names."""
        with self._prepared(f"SELECT * FROM {table} WHERE 1 = 0") as statement:
            metadata = statement.executeQuery().getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i): metadata.getColumnTypeName(i)
                for i in column_indexes
            }


@contextmanager
def transaction(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> Iterator[Transaction]:
    """Open a transaction via Spark's JDBC connection factory. Commit on success, roll back on error."""
    sql_package = spark._jvm.org.apache.spark.sql
    scala_options = spark._jvm.PythonUtils.toScalaMap(dict(options))
    jdbc_options = sql_package.execution.datasources.jdbc.JDBCOptions(
        url, "unused", scala_options
    )
    factory = sql_package.jdbc.JdbcDialects.get(url).createConnectionFactory(
        jdbc_options
    )
    with closing(factory.apply(-1)) as connection:
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
