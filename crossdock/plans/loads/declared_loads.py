"""Load jobs for individual file types, using schemas declared here instead of the catalog.

Each job returns the rows in its target tables after the load, keyed by ``entry_no`` and ``seq_no``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.render import format_tab_line
from crossdock.layouts import ColumnSpec, TableSpec, numeric_columns, text_columns
from crossdock.plans.context import Source, open_job
from crossdock.plans.loads.loader import HostLoader, LoadOptions
from crossdock.plans.loads.shapes import ParseSpec, LineFormat, entry_fiscal_year
from crossdock.session import run_concurrently
from crossdock.sinks.claims import WHOLE_TABLE, file_slot, is_loaded, year_slot
from crossdock.sinks.warehouse import ORIGIN, Warehouse
from crossdock.sources.manifest import DAILY_JOB, FISCAL_YEAR_JOB, PLAIN_JOB, is_job

ARRIVALS_TYPE = "R03"

_SEQUENCE = ColumnSpec("seq_no", "bigint")

SALE_SLIP = TableSpec.of(
    _SEQUENCE,
    *text_columns("shipper_code", "sale_date", "slip_no", "slip_line"),
    *text_columns("buyer_code", "item_code", "grade", "size_mark"),
    *numeric_columns(11, 0, "quantity", "loose_count", "unit_price", "amount"),
    *numeric_columns(11, 0, "discount", "tax", "commission"),
    *text_columns("staff_code", "note"),
)
BALANCE = TableSpec.of(
    _SEQUENCE,
    *text_columns("branch_code", "buyer_code", "buyer_name", "file_date"),
    *numeric_columns(11, 0, "balance", "paid"),
)
TARIFF = TableSpec.of(
    _SEQUENCE,
    *text_columns("tariff_no", "valid_from", "carrier_code", "route_code"),
    *text_columns("sub_no", "shipper_code", "grade", "item_code"),
    *numeric_columns(9, 1, "weight"),
    *numeric_columns(9, 2, "rate"),
)
DAILY_TOTAL = TableSpec.of(
    _SEQUENCE,
    *text_columns("shipper_code", "item_code"),
    *numeric_columns(11, 0, "quantity", "amount"),
)
YEARLY_TOTAL = TableSpec.of(*DAILY_TOTAL.columns, ColumnSpec("fiscal_year", "integer"))
SHIPPER = TableSpec.of(
    _SEQUENCE,
    *text_columns("shipper_code", "shipper_name", "shipper_kana", "postcode"),
    *numeric_columns(5, 2, "commission_rate"),
    *numeric_columns(11, 0, "deposit"),
)
ARRIVAL = TableSpec.of(
    _SEQUENCE,
    *text_columns("slip_no"),
    *numeric_columns(8, 0, "arrival_date"),
    *text_columns("shipper_code", "item_code"),
    *numeric_columns(9, 2, "quantity"),
    *numeric_columns(11, 0, "amount"),
    ColumnSpec("entered_at", "timestamp"),
    *text_columns("note"),
)


def _read_loaded_rows(
    warehouse: Warehouse, spec: TableSpec, *leading_cols: str
) -> DataFrame:
    """Read the loaded rows, selecting ``entry_no``, ``leading_cols``, then the other columns."""
    path = F.col(f"{ORIGIN}.source_path")
    table = F.col(f"{ORIGIN}.target_table")
    lineage_cols = {"target_table": table, "source_path": path, "file_name": path}
    remaining_cols = (name for name in spec.names if name not in leading_cols)
    loaded_df = warehouse.rows(spec).filter(is_loaded()).withColumns(lineage_cols)
    return loaded_df.select(f"{ORIGIN}.entry_no", *leading_cols, *remaining_cols)


def _has_target_table() -> Column:
    return F.col("target_table") != ""


def layout_cutover_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load sale slips from before and after the layout change into one 17-column schema.

    Invalid numeric cells are stored as 0 and recorded in ``sale_slip_bad_cells``.
    """
    inputs, outputs = open_job(spark, source, output)
    warehouse = Warehouse(spark, outputs.path("sale_slip_tables"))
    loader = HostLoader(inputs, is_job(PLAIN_JOB, LineFormat.SALE_SLIPS.value), options)
    loader.load_as(ParseSpec(LineFormat.SALE_SLIPS, SALE_SLIP), warehouse)
    outputs.tables.replace("sale_slip_bad_cells", warehouse.bad_cells())
    return _read_loaded_rows(warehouse, SALE_SLIP, "seq_no", "file_name")


def file_date_insert_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load buyer balances, adding the date extracted from the file name."""
    inputs, outputs = open_job(spark, source, output)
    warehouse = Warehouse(spark, outputs.path("balance_tables"))
    loader = HostLoader(inputs, is_job(PLAIN_JOB, LineFormat.BALANCES.value), options)
    loader.load_as(ParseSpec(LineFormat.BALANCES, BALANCE), warehouse)
    return _read_loaded_rows(warehouse, BALANCE, "seq_no", "file_name")


def carry_forward_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load freight tariffs, forward-filling each continuation line's item from the previous line.

    Weights and rates have implied decimals. Each target table is overwritten with the combined
    rows of its entries.
    """
    inputs, outputs = open_job(spark, source, output)
    warehouse = Warehouse(spark, outputs.path("tariff_tables"))
    is_tariff = is_job(PLAIN_JOB, LineFormat.TARIFFS.value)
    loader = HostLoader(inputs, is_tariff, replace(options, truncate=True))
    loader.load_as(ParseSpec(LineFormat.TARIFFS, TARIFF), warehouse)
    return _read_loaded_rows(warehouse, TARIFF, "seq_no")


def daily_folder_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Recursively load daily files with the same name from a branch's folder into one table."""
    inputs, outputs = open_job(spark, source, output)
    warehouse = Warehouse(spark, outputs.path("daily_total_tables"))
    loader = HostLoader(inputs, is_job(DAILY_JOB), options, search=True)
    loader.load_as(ParseSpec(LineFormat.PLAIN, DAILY_TOTAL), warehouse)
    return _read_loaded_rows(warehouse, DAILY_TOTAL, "source_path", "seq_no")


def fiscal_year_replace_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load yearly totals by fiscal year (April to March); a later run overwrites the whole year.

    Other years are unchanged. Entries whose file is missing or undated are skipped and reported.
    """
    inputs, outputs = open_job(spark, source, output)
    warehouse = Warehouse(spark, outputs.path("yearly_total_tables"))
    is_yearly = is_job(FISCAL_YEAR_JOB) & _has_target_table()
    year = entry_fiscal_year()
    loader = HostLoader(inputs, is_yearly & year.isNotNull(), options)

    skipped_df = loader.entries.filter(is_yearly).join(
        loader.deliveries, "entry_no", "left_anti"
    )
    line = format_tab_line(F.col("entry_no").cast("string"), "folder", "file_name")
    reports = {
        "no_date": F.when(year.isNull(), line),
        "no_file": F.when(year.isNotNull(), line),
    }
    parse_spec = ParseSpec(LineFormat.FISCAL_YEAR, YEARLY_TOTAL)
    run_concurrently(
        spark,
        lambda: loader.load_as(parse_spec, warehouse, year_slot(year)),
        lambda: outputs.write_text("yearly_total_report", skipped_df, **reports),
    )
    return _read_loaded_rows(
        warehouse, YEARLY_TOTAL, "seq_no", "target_table", "fiscal_year"
    )


def snapshot_replace_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load shipper master snapshots, keeping only the latest delivered run in each table."""
    inputs, outputs = open_job(spark, source, output)
    warehouse = Warehouse(spark, outputs.path("shipper_tables"))
    is_snapshot = (
        is_job(PLAIN_JOB, LineFormat.SHIPPER_MASTER.value) & _has_target_table()
    )
    loader = HostLoader(inputs, is_snapshot, options)
    loader.load_as(
        ParseSpec(LineFormat.SHIPPER_MASTER, SHIPPER), warehouse, F.lit(WHOLE_TABLE)
    )
    return _read_loaded_rows(warehouse, SHIPPER, "seq_no", "target_table")


def file_replace_reload(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load arrival files; a corrected file replaces earlier rows with the same file name.

    Lines with a malformed dash-separated timestamp are quarantined, leaving gaps in ``seq_no``.
    """
    inputs, outputs = open_job(spark, source, output)
    warehouse = Warehouse(spark, outputs.path("arrival_tables"))
    loader = HostLoader(
        inputs, is_job(PLAIN_JOB, ARRIVALS_TYPE) & _has_target_table(), options
    )
    loader.load_as(ParseSpec(LineFormat.PLAIN, ARRIVAL), warehouse, file_slot())
    return _read_loaded_rows(warehouse, ARRIVAL, "seq_no", "target_table", "file_name")
