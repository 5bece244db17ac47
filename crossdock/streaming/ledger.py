"""Streaming ledger jobs. Postings can arrive months late, so these jobs never drop late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.branches import BRANCH_CODES
from crossdock.functions.numbers import exact_sum
from crossdock.operators.compare import NEW, OLD, both_sides, count_side
from crossdock.operators.joins import skew_join
from crossdock.plans.codes.recoding import BUYER, SHIPPER, new_codes, recode_partners
from crossdock.plans.context import Source, open_job
from crossdock.plans.exports.slices import TRADE_FLAG
from crossdock.sources.patches import DELETED, INSERTED, net_changes
from crossdock.sources.schemas import LEDGER_SCHEMA, NEW_LEDGER, OLD_LEDGER
from crossdock.storage import materialize
from crossdock.streaming.runner import (
    LARGE_STATE_CONF,
    StreamOptions,
    run_batches,
    store_batch,
)

SLIP_LINE_KEY = ["branch_code", "slip_no", "slip_line"]

MISSING_ROWS = "missing_rows"


def ledger_recode_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Map the shipper and buyer codes of incoming ledger rows to their new codes.

    Rows are written to ``recoded_ledger/status=success``, or to ``status=error`` if a code has no
    mapping. The mappings are snapshotted when the job starts.
    """
    inputs, outputs = open_job(spark, source, output)
    ledger = inputs.stream(OLD_LEDGER, LEDGER_SCHEMA, options.files_per_batch)
    code_map = inputs.code_map(SHIPPER, BUYER).filter(
        F.col("branch_code").isin(BRANCH_CODES)
    )
    mappings = [
        materialize(new_codes(code_map, kind), kind) for kind in (SHIPPER, BUYER)
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(
            outputs,
            "recoded_ledger",
            recode_partners(batch_df, *mappings),
            batch_id,
            "status",
        )

    run_batches(ledger, outputs, "recoded_ledger", write_batch, options)
    result_schema = (
        "seq_no bigint, new_shipper_code string, new_buyer_code string, status string"
    )
    return outputs.read_tables("recoded_ledger", result_schema)


def slice_totals_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain control totals per branch and month in the ``slice_totals`` table.

    The state is one row per branch and month, so it stays small without a watermark.
    """
    inputs, outputs = open_job(spark, source, output)
    trade_date = F.col("trade_date")
    month = F.when(
        trade_date.between(20000101, 20991231), trade_date.cast("string").substr(3, 4)
    )
    totals = (
        inputs.stream(OLD_LEDGER, LEDGER_SCHEMA, options.files_per_batch)
        .groupBy("branch_code", F.concat(F.lit(TRADE_FLAG), month).alias("month_flag"))
        .agg(
            F.count("*").alias("row_count"),
            exact_sum("amount").alias("amount"),
            F.max("insert_sys_date").alias("last_posted"),
        )
    )

    def write_batch(totals_df: DataFrame, _: int) -> None:
        outputs.tables.replace("slice_totals", totals_df)

    run_batches(
        totals, outputs, "slice_totals", write_batch, options, output_mode="complete"
    )
    return outputs.read_table("slice_totals", totals.schema)


def _compute_missing_rows_delta(batch_df: DataFrame) -> DataFrame:
    """Compute a micro-batch's inserts and deletes using only its rows and their per-key totals."""
    key_counts = batch_df.groupBy("key").agg(
        *(F.max(f"{side}_total").alias(f"{side}_total") for side in (OLD, NEW)),
        *(count_side(side).alias(f"{side}_now") for side in (OLD, NEW)),
    )
    is_missing = F.col("new_total") == 0
    was_missing = F.expr("new_total = new_now AND old_total > old_now")
    key_counts = materialize(key_counts.filter(is_missing | was_missing), "keys")
    old_rows = batch_df.filter(F.col("side") == OLD).select("key", "seq_no", "amount")
    inserts = skew_join(
        old_rows, key_counts.filter(is_missing), ["key"], "left_semi"
    ).select(
        F.lit(INSERTED).alias("action"),
        "key",
        F.struct("seq_no", "key.*", "amount").alias("row"),
    )
    deletes = key_counts.filter(~is_missing).select(
        F.lit(DELETED).alias("action"), "key"
    )
    return inserts.unionByName(deletes, allowMissingColumns=True)


def two_stream_difference(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Reconcile a live copy, tracking old rows with no matching new key in ``missing_rows``.

    A row is deleted from the table when its branch, slip and line appear on the new side, however
    late. Spark's state store holds two running counts per key, one for old rows and one for new.
    They are partially aggregated before the shuffle, so even a heavily skewed key stays one small
    entry. Each micro-batch looks up only its own keys and appends one patch to the table, so its
    cost is independent of earlier batches.
    """
    inputs, outputs = open_job(spark, source, output)
    key = F.struct(*SLIP_LINE_KEY)
    old_stream, new_stream = (
        inputs.stream(name, LEDGER_SCHEMA, options.files_per_batch).withColumn(
            "key", key
        )
        for name in (OLD_LEDGER, NEW_LEDGER)
    )
    rows = both_sides(old_stream, new_stream, ["key", "seq_no", "amount"])
    totals = rows.groupBy("key").agg(
        *(count_side(s).alias(f"{s}_total") for s in (OLD, NEW))
    )
    change_log = outputs.tables.changes(MISSING_ROWS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State only advances if the batch is computed, so do that even if its patch already exists.
        batch_df = materialize(batch_df, "batch")
        if change_log.version() <= batch_id:
            change_log.commit(
                _compute_missing_rows_delta(batch_df).hint("rebalance"), batch_id + 1
            )
            change_log.merge(net_changes)

    rows_and_totals = rows.unionByName(totals, allowMissingColumns=True)
    run_batches(
        rows_and_totals,
        outputs,
        MISSING_ROWS,
        write_batch,
        options,
        "update",
        LARGE_STATE_CONF,
    )
    return outputs.read_table(
        MISSING_ROWS, rows.select("seq_no", "key.*", "amount").schema
    )
