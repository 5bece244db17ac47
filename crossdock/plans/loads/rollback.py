"""Roll back runs that were loaded by mistake, and preview the changes a rollback would undo.

Replaced rows are retained in their folders, so both jobs work from the claims. They read only the
rows of deliveries added or removed since the given run, and a rollback writes only metadata.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossdock import storage
from crossdock.errors import ReconciliationError, InvalidInputError
from crossdock.functions.render import format_pipe_line
from crossdock.layouts import get_business_columns
from crossdock.operators.checksums import row_digest
from crossdock.sinks.claims import (
    DELIVERY_KEY_COLUMNS,
    is_current,
    is_loaded,
    run_struct,
    get_states_as_of,
)
from crossdock.sinks.publishing import Publisher
from crossdock.sinks.warehouse import ORIGIN, ClaimSelection, Warehouse
from crossdock.sources.database import Database
from crossdock.sources.literals import create_local_df

_SIGNED_ROWS_SCHEMA = "target_table string, digest binary, row_text string, sign int"


def _open_warehouse(spark: SparkSession, source: str, load_no: int) -> Warehouse:
    if load_no < 0:
        raise InvalidInputError(
            "loads are numbered from 1, and 0 stands for the time before them"
        )
    storage.require_folder(spark, source, "the warehouse")
    return Warehouse(spark, source)


def _claim_states_as_of(
    warehouse: Warehouse, load_no: int, run_no: int | None
) -> DataFrame:
    """Return all claims as of the end of a run, with ``counts_now`` and ``has_changed`` flags."""
    end_state = F.struct("replaced_by", "dropped_by")
    current_df = warehouse.claims().withColumns(
        {"counts_now": is_current(), "ends_now": end_state}
    )
    as_of_df = get_states_as_of(current_df, run_struct(load_no, run_no))
    flagged_df = as_of_df.withColumn(
        "has_changed", end_state != F.col("ends_now")
    ).drop("ends_now")
    return storage.materialize(flagged_df, "earlier")


def _require_rows_retained(warehouse: Warehouse, selection: ClaimSelection) -> None:
    """Raise if any rows of the selected claims were deleted after being replaced."""
    for part in selection.parts:
        if not storage.exists(
            warehouse.spark, folder := f"{warehouse.root}/{part.part}"
        ):
            raise ReconciliationError(
                f"earlier rows of {part.target_table} are gone with {folder}"
            )
    expected = sum(part.wanted_rows for part in selection.parts)
    if (actual := selection.read(selection.parts, StructType()).count()) != expected:
        raise ReconciliationError(
            f"{actual} earlier rows are stored, but {expected} were loaded"
        )


def warehouse_changes(
    spark: SparkSession, source: str, *, load_no: int, run_no: int | None = None
) -> DataFrame:
    """List the rows added to or removed from the warehouse at ``source`` since a given run.

    ``run_no`` defaults to the last run of the load. Sequence and audit columns are ignored, so a
    redelivered row is not reported as a change. Returns ``target_table``, ``change`` ('added' or
    'removed'), the business columns as ``row_text``, and the net row count as ``copies``.
    """
    warehouse = _open_warehouse(spark, source, load_no)
    claims = _claim_states_as_of(warehouse, load_no, run_no).filter(is_loaded())
    added = ClaimSelection(warehouse, claims, F.col("counts_now") & ~is_current())
    removed = ClaimSelection(warehouse, claims, ~F.col("counts_now") & is_current())
    _require_rows_retained(warehouse, removed)

    def read_signed_rows(
        selection: ClaimSelection, digest: str, sign: int
    ) -> DataFrame:
        table_schema = warehouse.fields(digest)
        fields = StructType(
            [table_schema[name] for name in get_business_columns(table_schema.names)]
        )
        parts = (part for part in selection.parts if part.load_layout == digest)
        return selection.read(parts, fields).select(
            f"{ORIGIN}.target_table",
            F.unhex(row_digest(fields)),
            format_pipe_line(fields),
            F.lit(sign),
        )

    signed_dfs = (
        read_signed_rows(selection, digest, sign)
        for selection, sign in ((added, 1), (removed, -1))
        for digest in {part.load_layout for part in selection.parts}
    )
    changes_df = reduce(
        DataFrame.union, signed_dfs, create_local_df(spark, [], _SIGNED_ROWS_SCHEMA)
    )
    # The digest distinguishes values that render as the same text, such as null and its literal.
    net_df = changes_df.groupBy("target_table", "digest", "row_text").agg(
        F.sum("sign").alias("net")
    )
    change_expr = "IF(net > 0, 'added', 'removed') AS change"
    return net_df.filter("net != 0").selectExpr(
        "target_table", change_expr, "row_text", "abs(net) copies"
    )


def warehouse_rollback(
    spark: SparkSession,
    source: str,
    *,
    load_no: int,
    run_no: int | None = None,
    url: str | None = None,
    schema: str | None = "stage",
) -> DataFrame:
    """Roll back the warehouse at ``source`` to its state at the end of a given run.

    Without ``run_no`` the whole load is kept; load 0 rolls back everything. A single commit
    withdraws later deliveries from all tables and their quarantine, and restores the files, years
    and snapshots that they replaced or truncated. If any rows to restore are no longer stored, the
    job fails without making changes. Rolled-back runs can be loaded again.

    If ``url`` is set, the tables in that database's ``schema`` are synced too, preserving rows from
    other sources. If interrupted, rerun the job to complete the remaining work.

    Returns each affected claim with its ``action`` ('withdrawn' or 'restored') and ``row_count``.
    """
    warehouse = _open_warehouse(spark, source, load_no)
    database = url and Database(spark, url)
    version = warehouse.log.version()
    is_active_now = F.col("counts_now")
    claims = _claim_states_as_of(warehouse, load_no, run_no)
    _require_rows_retained(
        warehouse, ClaimSelection(warehouse, claims, is_current() & ~is_active_now)
    )
    if not (changed_df := claims.filter("has_changed")).isEmpty():
        warehouse.log.commit(
            changed_df.select(*warehouse.log.read().columns), version + 1
        )
    if database:
        Publisher(warehouse, database, schema).catch_up()
    action = F.when(is_active_now, "withdrawn").otherwise("restored").alias("action")
    affected_df = claims.filter(is_active_now != is_current())
    return affected_df.select(*DELIVERY_KEY_COLUMNS, "load_state", action, "row_count")
