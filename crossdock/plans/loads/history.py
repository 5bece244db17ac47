"""Load manifests incrementally and track the load history of each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.errors import ReconciliationError
from crossdock.plans.context import Source, open_job
from crossdock.plans.exports.transfers import table_count_report
from crossdock.plans.loads.catalog_loads import ManifestLoad
from crossdock.plans.loads.loader import LoadOptions
from crossdock.sinks.claims import DELIVERY_KEY_COLUMNS, is_current, is_loaded
from crossdock.sinks.publishing import Publisher
from crossdock.sinks.warehouse import Warehouse
from crossdock.sources.database import Database


def load_history(warehouse: Warehouse) -> DataFrame:
    """Return each delivery's loaded and remaining row counts, and the load that removed its rows.

    Deliveries that loaded no rows are omitted. Those loaded more than once show their latest state.
    """
    removed_by = F.least("replaced_by.load_no", "dropped_by.load_no")
    state = F.struct(
        F.col("row_count").alias("loaded_rows"),
        F.when(is_current(), F.col("row_count")).otherwise(0).alias("stored_rows"),
        removed_by.alias("replaced_by"),
    )
    committed_df = warehouse.claims().filter(is_loaded() & ~F.col("has_failed"))
    latest = F.max_by(state, F.struct(F.isnull("dropped_by"), "version")).alias("last")
    latest_df = (
        committed_df.groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(latest)
        .filter("last.loaded_rows > 0")
    )
    return latest_df.select(
        "load_no", "entry_no", "folder", "file_name", "target_table", "last.*"
    )


def _validate_row_counts(
    history_df: DataFrame, counts_df: DataFrame, condition: str, location: str
) -> None:
    """Reconcile each ``target_table``'s total ``stored_rows`` with its actual ``row_count``."""
    expected_df = history_df.groupBy("target_table").agg(
        F.sum("stored_rows").alias("stored_rows")
    )
    joined_df = expected_df.join(counts_df, "target_table", "full").fillna(0)
    if mismatch := joined_df.filter(f"NOT ({condition})").first():
        raise ReconciliationError(
            f"{mismatch.target_table} has {mismatch.row_count} rows in {location}, "
            f"but {mismatch.stored_rows} by its history"
        )


def successive_manifest_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    manifest: str | None = None,
    url: str | None = None,
    schema: str = "stage",
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the next manifest into the output tables and return the history of all loads.

    The manifest is read from the ``manifest`` table folder if given, otherwise from the source. It
    may reuse the run and entry numbers of earlier manifests; its runs are applied after theirs. To
    load an identical manifest again instead of restarting it, pass the next ``load_no``. If ``url``
    is set, the load is also published to that database.

    The history is saved as the ``load_history`` table. For each load, entry and file it records
    ``loaded_rows``, the remaining ``stored_rows``, and the replacing load in ``replaced_by``.
    It is reconciled against the table row counts; a database may contain additional rows.
    """
    inputs, outputs = open_job(spark, source, output)
    database = url and Database(spark, url)
    if manifest is not None:
        inputs = inputs.with_table("job_manifest", manifest)
    load = ManifestLoad(inputs, outputs, schema, options)
    load.run()
    history_df = outputs.write_table("load_history", load_history(load.warehouse))
    counts_df = load.warehouse.row_counts()
    _validate_row_counts(
        history_df, counts_df, "row_count = stored_rows", "the warehouse"
    )
    if database:
        Publisher(load.warehouse, database, schema).catch_up()
        if tables := [f"{schema}.{name}" for name in load.warehouse.table_names()]:
            name = F.substring_index("table_name", ".", -1).alias("target_table")
            counts_df = table_count_report(spark, database, tables=tables).select(
                name, "row_count"
            )
            _validate_row_counts(
                history_df, counts_df, "row_count >= stored_rows", "the database"
            )
    return history_df
