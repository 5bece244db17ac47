"""Ingest delivered files into the landing tables, which all other jobs read.

Landing opens each file once. Lines are stored in columnar form with their position, so they can be
filtered by folder and file name without being scanned and no job depends on read order.

For the ``land_`` jobs, ``source`` is the folder of raw files and ``output`` the folder of tables.
Each job overwrites its table, or idempotently appends a named ``delivery``. Files are discovered
recursively, regardless of name. Files that are not landed are listed in ``landing_report``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.errors import InvalidInputError
from crossdock.functions.cells import COMMA, TAB, split_cells
from crossdock.functions.text import decoded
from crossdock.operators.partitions import materialize_unless_small
from crossdock.operators.sequence import get_max_sequence_number, number_sorted
from crossdock.operators.sheets import sheet_body, sheet_rows
from crossdock.plans.context import require_disjoint_paths
from crossdock.plans.files.stocktaking import has_workbook_signature, with_name_counts
from crossdock.session import prepare_session
from crossdock.sinks.outputs import Outputs
from crossdock.sources import workbooks
from crossdock.sources.database import Database
from crossdock.sources.inventory import basename
from crossdock.sources.manifest import HOST_FILE_KEY
from crossdock.sources.parquet import ParquetFolder
from crossdock.sources.schemas import LANDING_SCHEMAS
from crossdock.sources.text_files import DeliveryTree

# entry_no = run_no * ENTRIES_PER_RUN + line_no
ENTRIES_PER_RUN = 10**9


def report_skipped_files(outputs: Outputs, label: str, files: DeliveryTree) -> None:
    """List the files with a ``flaw`` in ``landing_report/LABEL``, one report file per flaw type."""
    flagged = files.files.dropna(subset="flaw").selectExpr(
        "flaw AS file_name", "path AS line_text"
    )
    report_name = f"landing_report/{label}"
    if not flagged.isEmpty() or storage.exists(
        outputs.spark, outputs.path(report_name)
    ):
        outputs.write_files(report_name, flagged)


def _write_landing_table(
    df: DataFrame,
    table: str,
    files: DeliveryTree | None,
    output: str,
    delivery: str | None = None,
) -> DataFrame:
    spark = df.sparkSession
    tables = ParquetFolder(spark, output)
    if files:
        require_disjoint_paths(storage.qualify_path(spark, files.root), tables.location)
    if delivery is None:
        tables.replace(table, df)
    else:
        tables.append_once(table, df, delivery)
    if files:
        label = f"{table}-{delivery}" if delivery else table
        report_skipped_files(Outputs(spark, output), label, files)
    return tables.read(table, LANDING_SCHEMAS[table])


def decode_lines(lines: DataFrame, charset: str) -> DataFrame:
    """Replace ``line_bytes`` with the decoded ``line_text``."""
    prepare_session(lines.sparkSession)
    return lines.withColumn("line_text", decoded("line_bytes", charset)).drop(
        "line_bytes"
    )


def land_host_files(
    spark: SparkSession, source: str, output: str, *, delivery: str | None = None
) -> DataFrame:
    """Land a folder tree of host files as ``host_lines``, preserving the raw bytes."""
    files = DeliveryTree(spark, source)
    return _write_landing_table(files.lines(), "host_lines", files, output, delivery)


def land_work_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    charset: str = "utf-8",
    delivery: str | None = None,
) -> DataFrame:
    """Land the team's text files as ``work_lines``. Each subfolder becomes a work folder."""
    files = DeliveryTree(spark, source)
    return _write_landing_table(
        decode_lines(files.lines(), charset), "work_lines", files, output, delivery
    )


def land_code_maps(
    spark: SparkSession, source: str, output: str, *, delivery: str | None = None
) -> DataFrame:
    """Land files of 'old,new' lines as ``code_maps``, using the subfolder as ``map_kind``."""
    files = DeliveryTree(spark, source)
    cells = split_cells("line_text", COMMA)
    mappings = decode_lines(files.lines(), "utf-8").select(
        F.col("folder").alias("map_kind"),
        "file_name",
        "line_no",
        F.get(cells, 0).alias("old_code"),
        F.get(cells, 1).alias("new_code"),
    )
    return _write_landing_table(mappings, "code_maps", files, output, delivery)


def land_manifests(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    first_run: int | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Land job files as ``job_manifest``, one run per file, ordered by file name.

    A line has five tab-separated cells: type code, table, file names, folder and job type. Run
    numbers start at ``first_run`` if given. Otherwise they follow the last landed run, so the new
    runs continue the same load.
    """
    if first_run is None:
        existing = Outputs(spark, output).read_table(
            "job_manifest", LANDING_SCHEMAS["job_manifest"]
        )
        first_run = get_max_sequence_number(existing, "run_no") + 1
    files = DeliveryTree(spark, source)
    lines = decode_lines(files.lines(), "utf-8").filter(F.col("line_text") != "")
    run_no = (F.col("place") + (first_run - 1)).cast("int")
    runs = number_sorted(
        lines.select(*HOST_FILE_KEY).distinct(), HOST_FILE_KEY, "place"
    )
    runs = runs.withColumn("run_no", run_no)
    cells = split_cells("line_text", TAB)
    column_names = ("type_code", "table_name", "file_names", "folder", "job_type")
    entries = lines.join(runs, HOST_FILE_KEY).select(
        (F.col("run_no").cast("bigint") * ENTRIES_PER_RUN + F.col("line_no")).alias(
            "entry_no"
        ),
        "run_no",
        *(F.get(cells, index).alias(name) for index, name in enumerate(column_names)),
    )
    return _write_landing_table(entries, "job_manifest", files, output, delivery)


def _select_workbook_files(files: DeliveryTree) -> DataFrame:
    """Select the files with a workbook name, using the full path to disambiguate duplicate names.

    Flags both the excluded files and those with duplicate names for the landing report.
    """
    name = basename("path")
    has_workbook_name = F.lower(name).contains(workbooks.WORKBOOK_NAME_SUBSTRING)
    files.files = storage.materialize(with_name_counts(files.files, name), "files")
    files.mark(
        F.when(has_workbook_name & (F.col("name_count") > 1), "landed_under_path")
    )
    files.mark(
        F.when(~has_workbook_name & has_workbook_signature(), "misnamed_workbook")
    )
    files.mark(F.when(~has_workbook_name, "no_workbook"))
    duplicates = files.files.filter(
        has_workbook_name & (F.col("name_count") > 1)
    ).select("path", "name_count")
    contents = files.contents(workbooks.WORKBOOK_NAME_SUBSTRING).join(
        materialize_unless_small(duplicates), "path", "left"
    )
    unique_name = F.when(F.isnull("name_count"), name).otherwise(F.col("path"))
    return contents.select(
        unique_name.alias("file_name"), F.col("content").alias("file_bytes")
    )


def _read_cells_strict(files: DeliveryTree) -> DataFrame:
    """Read workbook cells, failing on any unreadable workbook as master data must be complete."""
    scanned = workbooks.scan_workbooks(_select_workbook_files(files), binary=True)
    scanned = storage.materialize(scanned, "workbooks")
    is_lock_file = F.col("file_name").startswith("~$")
    if (
        unreadable := workbooks.extract_file_errors(scanned)
        .filter(~is_lock_file)
        .first()
    ):
        raise InvalidInputError(
            f"can't read {unreadable.file_name}: {unreadable.problem}"
        )
    return workbooks.extract_sheet_cells(scanned)


def land_workbook_files(
    spark: SparkSession, source: str, output: str, *, delivery: str | None = None
) -> DataFrame:
    """Land a folder of freight workbooks as ``workbook_files`` without parsing them."""
    files = DeliveryTree(spark, source)
    return _write_landing_table(
        _select_workbook_files(files), "workbook_files", files, output, delivery
    )


def land_sheet_cells(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rename: Sequence[str] = (),
    delivery: str | None = None,
) -> DataFrame:
    """Land the cells of a folder of .xlsx and .xls workbooks as ``sheet_cells``.

    Each 'OLD=NEW' in ``rename`` maps a sheet name to the name that downstream jobs expect.
    """
    if not all("=" in pair for pair in rename):
        raise InvalidInputError("a sheet is renamed by OLD=NEW")
    files = DeliveryTree(spark, source)
    name_mapping = dict(pair.rsplit("=", 1) for pair in rename)
    cells = _read_cells_strict(files).replace(name_mapping, subset="sheet")
    return _write_landing_table(cells, "sheet_cells", files, output, delivery)


def land_place_rules(
    spark: SparkSession, source: str, output: str, *, workbook: str, sheet: str
) -> DataFrame:
    """Land a sheet of municipality rules as ``place_rules``: B prefecture, C town, J pattern."""
    files = DeliveryTree(spark, source)
    cells = _read_cells_strict(files).filter(F.col("workbook") == workbook)
    columns = {"prefecture_code": "B", "town_code": "C", "name_regex": "J"}
    rules = sheet_rows(sheet_body(cells, [sheet], first_row=2), columns)
    numbered = rules.select(
        (F.col("row_no") - 1).cast("bigint").alias("rule_no"), *columns
    )
    return _write_landing_table(numbered, "place_rules", files, output)


def land_catalog(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    view: str = "information_schema.columns",
) -> DataFrame:
    """Land the column definitions of the database at the JDBC URL as ``catalog_columns``."""
    columns = Database(spark, source).read(view, LANDING_SCHEMAS["catalog_columns"])
    return _write_landing_table(columns, "catalog_columns", None, output)
