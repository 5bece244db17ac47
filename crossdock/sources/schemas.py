"""Schemas for the landing tables (raw rows from delivered files) and the ledger."""

from __future__ import annotations

from pyspark.sql.types import StructType

LANDING_SCHEMAS = {
    "host_lines": "folder string, file_name string, line_no bigint, line_bytes binary",
    "work_lines": "folder string, file_name string, line_no bigint, line_text string",
    "code_maps": (
        "map_kind string, file_name string, line_no bigint, old_code string, new_code string"
    ),
    "job_manifest": (
        "entry_no bigint, run_no int, type_code string, table_name string, file_names string, "
        "folder string, job_type string"
    ),
    "catalog_columns": (
        "table_schema string, table_name string, ordinal_position int, column_name string, "
        "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int"
    ),
    "workbook_files": "file_name string, file_bytes binary",
    "sheet_cells": (
        "workbook string, sheet string, row_no int, col_letters string, cell_text string"
    ),
    "place_rules": "rule_no bigint, prefecture_code string, town_code string, name_regex string",
}

# Sales history. Batch jobs read the schema from the table; streaming jobs must declare it.
LEDGER_SCHEMA = (
    "seq_no bigint, branch_code string, trade_date int, pay_year int, pay_month int, "
    "slip_no bigint, slip_line int, shipper_code string, buyer_code string, item_code string, "
    "quantity decimal(9,2), unit_price decimal(9,0), amount decimal(13,0), item_name string, "
    "note string, insert_user_id string, insert_job_id string, insert_pro_id string, "
    "insert_sys_date timestamp_ntz, upd_user_id string, upd_job_id string, upd_pro_id string, "
    "upd_sys_date timestamp_ntz, partition_flag string"
)

# The sales history table in the legacy database, and its copy in the target database.
OLD_LEDGER = "trade_ledger"
NEW_LEDGER = "trade_ledger_new"


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
