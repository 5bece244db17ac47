"""Read and write relational database tables over JDBC.

Tasks never write directly to a target table. They write to a staging table in the same schema. Its
row count is verified, and the database then copies the rows in the same transaction as any deletes.
A failure or task retry therefore can't lose existing rows or duplicate new ones.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from decimal import Decimal
from functools import partial
from itertools import islice
from threading import Lock
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructType

from crossdock.errors import ReconciliationError, InvalidInputError
from crossdock.functions.render import named
from crossdock.sources.connection import Transaction, quoted, get_sql_state, transaction
from crossdock.sources.literals import create_local_df
from crossdock.sources.parquet import validate_table_name
from crossdock.sources.ranges import (
    ValueRange,
    compute_balanced_ranges,
    build_range_predicates,
    bucket_index_sql,
)
from crossdock.sources.schemas import as_struct
from crossdock.storage import is_single_process, get_mounted_path, new_scratch_path

Value = TypeVar("Value")

# Session config key for the database URL, used when the caller doesn't provide one.
DATABASE_SETTING = "spark.crossdock.database"

# Session settings with this prefix become JDBC options, such as ``user`` and ``password``.
OPTION_PREFIX = "spark.crossdock.jdbc."

# The URL 'jdbc:@NAME' resolves to the settings PREFIX.NAME.url, PREFIX.NAME.user and so on.
NAMED_URL = "jdbc:@"
CONNECTION_PREFIX = "spark.crossdock.connection."

BATCH_ROWS = 1000
CONNECTIONS = 8
STAGING_ATTEMPTS = 3
VALUES_PER_STATEMENT = 500

# A range with fewer rows doesn't justify its own connection.
MIN_ROWS_PER_RANGE = 50

# Maximum number of columns to try when looking for one that partitions a table evenly.
MAX_SPLIT_CANDIDATES = 4

# Internal tables that track exactly-once changes and received deliveries.
JOURNAL = "crossdock_journal"
RECEIPTS = "crossdock_receipts"
_INTERNAL_TABLES = {
    JOURNAL: "step CHAR(64) NOT NULL PRIMARY KEY, outcome VARCHAR(2000)",
    RECEIPTS: "receipt CHAR(64) NOT NULL PRIMARY KEY",
}

# SQLSTATE codes for an unknown table or schema in SQL/CLI, PostgreSQL, Db2 and Derby.
# The last two are syntax errors, raised for example when the name is a reserved word.
_TABLE_NOT_FOUND_STATES = {
    "42S02",
    "42P01",
    "3F000",
    "42704",
    "42X05",
    "42Y07",
    "42601",
    "42X01",
}


class Deletion(NamedTuple):
    """Rows to delete: ``column`` in ``values`` (a few hundred at most), or all if no column."""

    column: str | None = None
    values: Sequence[str] = ()


DELETE_ALL = Deletion()


class ChangeResult(NamedTuple):
    """Row counts for a change, plus aggregate values ``before`` and ``after`` it as strings."""

    deleted: int
    inserted: int
    before: list[str | None] | None
    after: list[str | None] | None

    def completed_by(self, later: ChangeResult) -> ChangeResult:
        """Merge this result with a later one. Assumes the aggregates are additive."""
        agg_values = zip(self.after or (), later.before or (), later.after or ())
        after = [
            str(Decimal(a or 0) - Decimal(b or 0) + Decimal(c or 0))
            for a, b, c in agg_values
        ]
        counts = self.deleted + later.deleted, self.inserted + later.inserted
        return (
            ChangeResult(*counts, self.before, after)
            if after
            else ChangeResult(*counts, *later[2:])
        )


class Receipt(NamedTuple):
    """The digest of a delivery that a change either loads (``comes`` is true) or withdraws."""

    digest: str
    comes: bool


def chunk_parameters(values: Iterable[Value]) -> Iterator[list[Value]]:
    """Split values into chunks small enough to bind to a single statement."""
    iterator = iter(values)
    return iter(lambda: list(islice(iterator, VALUES_PER_STATEMENT)), [])


def is_jdbc_url(location: object) -> bool:
    return str(location).startswith("jdbc:")


def open_database(spark: SparkSession, url: str | None) -> Database:
    """Open the database at ``url``, falling back to the session config, then a new embedded one."""
    if url := url or spark.conf.get(DATABASE_SETTING, None):
        return Database(spark, url)
    return create_embedded_database(spark)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database for trial runs. Requires a single-process session."""
    if not is_single_process(spark):
        raise InvalidInputError(
            f"give a JDBC URL that all executors reach, or set {DATABASE_SETTING}"
        )
    folder = new_scratch_path(spark, "database")
    location = get_mounted_path(spark, folder) or f"memory:{folder.rpartition('/')[2]}"
    return Database(spark, f"jdbc:derby:{location};create=true")


class Database:
    """A database accessed with the caller's URL and options. The library stores no credentials.

    A named connection uses only its own settings; any other URL uses those under ``OPTION_PREFIX``.
    The ``numPartitions`` option limits the number of connections used to read or write a table.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ) -> None:
        if not is_jdbc_url(url):
            raise InvalidInputError("a database URL starts with 'jdbc:'")
        self.spark = spark
        self.location = url
        name = url.removeprefix(NAMED_URL)
        prefix = OPTION_PREFIX if name == url else f"{CONNECTION_PREFIX}{name}."
        session_options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if name != url and not is_jdbc_url(url := session_options.pop("url", None)):
            raise InvalidInputError(f"set {prefix}url to a JDBC URL")
        self.url = url
        self._options = {
            "batchsize": str(BATCH_ROWS),
            "fetchsize": str(10 * BATCH_ROWS),
            "numPartitions": str(CONNECTIONS),
            "preferTimestampNTZ": "true",
            # Derby can't compare CLOB, the type that Spark uses for string columns.
            "pushDownPredicate": str(not url.startswith("jdbc:derby:")).lower(),
            **session_options,
            **(options or {}),
        }
        # Serialize CREATE and DROP TABLE, because concurrent DDL deadlocks some databases.
        self._defining = Lock()

    def _reader(self, **options: str | int) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options, url=self.url, **options
        )

    def transaction(self) -> AbstractContextManager[Transaction]:
        return transaction(self.spark, self.url, self._options)

    def _first(self, query: str, *parameters: str) -> list[str | None] | None:
        with self.transaction() as txn:
            return txn.first(query, *parameters)

    def has(self, name: str) -> bool:
        """Return whether the table exists. Other errors, such as a missing database, propagate."""
        with self.transaction() as txn:
            try:
                txn.first(f"SELECT 1 FROM {validate_table_name(name)} WHERE 1 = 0")
            except Py4JJavaError as error:
                if get_sql_state(self.spark, error) in _TABLE_NOT_FOUND_STATES:
                    return False
                raise
        return True

    def row_count(self, name: str) -> DataFrame:
        """Return one row with the table's ``row_count``, pushing the count down to the database."""
        count_df = self._reader(
            query=f"select count(*) as n from {validate_table_name(name)}"
        ).load()
        return count_df.select(F.col("n").cast("bigint").alias("row_count"))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table in parallel, using range partitions of roughly equal row count."""
        df = self._read_where(validate_table_name(name), ["1 = 1"])
        if schema is None:
            return df
        fields = as_struct(schema)
        return df.select(
            *(named(f.name).cast(f.dataType).alias(f.name) for f in fields)
        )

    def read_by_code(self, name: str, column: str, codes: Sequence[str]) -> DataFrame:
        """Read rows whose string ``column`` exactly matches a code, range-partitioned per code."""
        if not all(code.isalnum() for code in codes):
            raise InvalidInputError(f"codes are letters and digits: {list(codes)}")
        # Use LIKE because in some databases '=' ignores trailing spaces and fails on long text types.
        conditions = [
            f"{quoted(column)} LIKE '{code}'" for code in dict.fromkeys(codes)
        ]
        return self._read_where(validate_table_name(name), conditions)

    def _read_where(self, table: str, conditions: Sequence[str]) -> DataFrame:
        """Read matching rows, allocating connections in proportion to each condition's row count."""
        schema = self._reader(dbtable=table).load().schema
        split_exprs = _candidate_split_expressions(schema)
        stats_sql = ", ".join(
            ["count(*)", *(f"min({e}), max({e}), count({e})" for e in split_exprs)]
        )
        condition_stats = {
            c: self._first(f"SELECT {stats_sql} FROM {table} WHERE {c}")
            for c in conditions
        }
        max_connections = int(self._options["numPartitions"])
        total_rows = sum(int(stats[0]) for stats in condition_stats.values())
        target_rows = max(total_rows / max_connections, MIN_ROWS_PER_RANGE)
        predicates = []
        for condition, (row_count, *flat_stats) in condition_stats.items():
            expr_stats = zip(
                split_exprs, zip(flat_stats[::3], flat_stats[1::3], flat_stats[2::3])
            )
            full_ranges = {
                expr: _parse_value_range(stats)
                for expr, stats in expr_stats
                if stats[0] is not None
            }
            range_predicates = self._split(
                f"{table} WHERE {condition}", int(row_count), target_rows, full_ranges
            )
            predicates += [
                f"{condition} AND ({predicate})" for predicate in range_predicates
            ]
        reader = self.spark.read
        df = reader.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )
        return df.coalesce(max_connections)

    def _split(
        self,
        source: str,
        row_count: int,
        target_rows: float,
        full_ranges: Mapping[str, ValueRange],
    ) -> list[str]:
        """Build partition predicates from the first balanced expression, or else the least skewed."""
        best_predicates = ["1 = 1"]
        best_max_rows = row_count
        candidate_exprs = sorted(
            full_ranges, key=lambda expr: full_ranges[expr].low - full_ranges[expr].high
        )
        for expr in candidate_exprs[:MAX_SPLIT_CANDIDATES]:
            if best_max_rows <= 1.5 * target_rows:
                break
            full_range = full_ranges[expr]
            count_between = partial(self._count_between, source, expr)
            ranges = compute_balanced_ranges(
                full_range, round(full_range.rows / target_rows), count_between
            )
            first, *rest = build_range_predicates(expr, ranges)
            null_count = row_count - full_range.rows
            if (max_rows := max(null_count, *(r.rows for r in ranges))) < best_max_rows:
                with_nulls = [first, f"{expr} IS NULL"]
                merge_nulls = 2 * null_count < target_rows
                best_predicates = (
                    [" OR ".join(with_nulls)] if merge_nulls else with_nulls
                ) + rest
                best_max_rows = max_rows
        return best_predicates

    def _count_between(
        self, source: str, expr: str, split_points: Sequence[int]
    ) -> list[ValueRange]:
        bucketed_sql = f"SELECT {expr} AS v, {bucket_index_sql(expr, split_points)} AS place FROM {source}"
        stats_sql = f"SELECT min(v), max(v), count(*) FROM ({bucketed_sql}) placed WHERE v IS NOT NULL"
        with self.transaction() as txn:
            return [
                _parse_value_range(row)
                for row in txn.rows(f"{stats_sql} GROUP BY place")
            ]

    def append(self, name: str, df: DataFrame) -> None:
        """Insert the rows atomically, matching columns by name."""
        self.change(name, df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's rows, keeping its definition. ``df`` may derive from the table."""
        self.change(name, df, [DELETE_ALL])

    def change(
        self,
        name: str,
        df: DataFrame,
        deletions: Iterable[Deletion] = (),
        *,
        step: str | None = None,
        aggregates: str | None = None,
        receipts: Iterable[Receipt] | None = None,
        completes: bool = False,
    ) -> ChangeResult:
        """Delete and then insert rows in one transaction. A missing table is created from ``df``.

        Passing ``step`` makes the change idempotent: it is journaled in the same transaction, and a
        repeat call just returns the original result. ``aggregates`` is a SQL select list.

        Passing ``receipts``, which are also recorded in that transaction, means the caller has used
        :meth:`receipts` to find what the step is still missing. The change is then always applied.
        Its result replaces the journal entry, or is merged into it if ``completes`` is set.
        """
        table = validate_table_name(name)
        previous_result = step and self.recorded(table, step)
        if previous_result and receipts is None:
            return previous_result
        if not self.has(table):
            deletions = ()
            with self._defining:
                self._write(table, create_local_df(self.spark, [], df.schema))

        with self.transaction() as txn:
            column_types = txn.columns(table)
        column_lookup = {column.lower(): column for column in column_types} | {
            c: c for c in column_types
        }

        def resolve_column(column: str) -> str:
            return column_lookup.get(column) or column_lookup.get(
                column.lower(), column
            )

        columns = ", ".join(quoted(resolve_column(column)) for column in df.columns)
        with self._staged(
            table, columns, df
        ) as staging_table, self.transaction() as txn:
            before = aggregates and txn.first(f"SELECT {aggregates} FROM {table}")
            deleted = inserted = 0
            for column, values in deletions:
                condition, values = _build_delete_condition(
                    column and resolve_column(column), values, column_types
                )
                deleted += txn.execute(
                    f"DELETE FROM {table} WHERE {condition}", *values
                )
            if staging_table:
                insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                inserted = txn.execute(insert_sql)
            after = aggregates and txn.first(f"SELECT {aggregates} FROM {table}")
            result = ChangeResult(deleted, inserted, before, after)
            _record_receipts(txn, receipts or ())
            if previous_result:
                result = previous_result.completed_by(result) if completes else result
                txn.execute(
                    f"DELETE FROM {JOURNAL} WHERE step = ?", _step_key(table, step)
                )
            if step:
                journal_entry = _step_key(table, step), json.dumps(result)
                txn.execute(f"INSERT INTO {JOURNAL} VALUES (?, ?)", *journal_entry)
        return result

    def recorded(self, name: str, step: str) -> ChangeResult | None:
        """Return the journaled result of a step on a table, or None if it hasn't been applied."""
        query = f"SELECT outcome FROM {self._own_table(JOURNAL)} WHERE step = ?"
        row = self._first(query, _step_key(validate_table_name(name), step))
        return row and ChangeResult(*json.loads(row[0]))

    def receipts(self) -> DataFrame:
        """Return the ``receipt`` of every delivery that was received and not withdrawn."""
        return self.read(self._own_table(RECEIPTS), "receipt string")

    def _own_table(self, name: str) -> str:
        with self._defining:
            if not self.has(name):
                with self.transaction() as txn:
                    txn.execute(f"CREATE TABLE {name} ({_INTERNAL_TABLES[name]})")
        return name

    def _write(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, table, "append", self._options)

    @contextmanager
    def _staged(self, table: str, columns: str, df: DataFrame) -> Iterator[str | None]:
        """Yield a staging table loaded with ``df`` and drop it on exit. Yield None if ``df`` is empty.

        If an executor is lost just after committing, the task retry inserts duplicate rows. The row
        count check detects this, and the staging table is cleared and reloaded.
        """
        if not (expected_count := df.count()):
            yield None
            return
        schema, dot, _ = table.rpartition(".")
        staging_table = f"{schema}{dot}crossdock_staging_{uuid.uuid4().hex[:12]}"
        with self._defining, self.transaction() as txn:
            txn.execute(
                f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {table} WITH NO DATA"
            )
        try:
            for _ in range(STAGING_ATTEMPTS):
                self._write(staging_table, df)
                with self.transaction() as txn:
                    if txn.first(f"SELECT count(*) FROM {staging_table}") == [
                        str(expected_count)
                    ]:
                        break
                    txn.execute(f"DELETE FROM {staging_table}")
            else:
                raise ReconciliationError(
                    f"{expected_count} rows for {table} could not be staged exactly"
                )
            yield staging_table
        finally:
            with self._defining, self.transaction() as txn:
                txn.execute(f"DROP TABLE {staging_table}")


def _build_delete_condition(
    column: str | None, values: Sequence[str], column_types: Mapping[str, str]
) -> tuple[str, Sequence[str]]:
    """Return the WHERE condition and bind parameters for a DELETE."""
    if column is None:
        return "1 = 1", ()
    if column not in column_types:
        raise InvalidInputError(
            f"rows can't be replaced by {column}: the table has no such column"
        )
    placeholders = ", ".join("?" * len(values))
    if column_types[column] != "CLOB":
        return f"{quoted(column)} IN ({placeholders})", values
    # CLOBs can't be compared without a cast. Appending '|' keeps trailing spaces significant.
    varchar_expr = f"CAST({quoted(column)} AS VARCHAR(3000)) || '|'"
    return f"{varchar_expr} IN ({placeholders})", [f"{value}|" for value in values]


def _step_key(table: str, step: str) -> str:
    return hashlib.sha256(f"{table} {step}".encode()).hexdigest()


def _record_receipts(txn: Transaction, receipts: Iterable[Receipt]) -> None:
    """Delete withdrawn receipts and insert incoming ones.

    If another job has just published a delivery, the primary key violation aborts the whole change.
    """
    for chunk in chunk_parameters(receipts):
        if withdrawn := [receipt.digest for receipt in chunk if not receipt.comes]:
            placeholders = ", ".join("?" * len(withdrawn))
            txn.execute(
                f"DELETE FROM {RECEIPTS} WHERE receipt IN ({placeholders})", *withdrawn
            )
        if incoming := [receipt.digest for receipt in chunk if receipt.comes]:
            placeholders = ", ".join(["(CAST(? AS CHAR(64)))"] * len(incoming))
            txn.execute(f"INSERT INTO {RECEIPTS} VALUES {placeholders}", *incoming)


def _candidate_split_expressions(schema: StructType) -> list[str]:
    """Return SQL expressions to partition by: integral and decimal columns, or else string lengths."""
    numeric_columns = [
        f.name for f in schema if isinstance(f.dataType, IntegralType | DecimalType)
    ]
    string_columns = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return [*map(quoted, numeric_columns)] or [
        f"LENGTH({quoted(name)})" for name in string_columns
    ]


def _parse_value_range(stats: Sequence[str]) -> ValueRange:
    low, high, row_count = stats
    return ValueRange(Decimal(low), Decimal(high), int(row_count))
