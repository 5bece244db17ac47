"""Build an inventory of every file in a delivery before landing it."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.functions.render import format_tab_line
from crossdock.operators.joins import skew_join
from crossdock.plans.context import require_disjoint_paths
from crossdock.sinks.outputs import Outputs
from crossdock.sources.inventory import dirname, basename, build_inventory

# Magic bytes of ZIP archives (.xlsx) and OLE compound files (.xls).
WORKBOOK_SIGNATURES = ("504B0304", "D0CF11E0")


def has_workbook_signature() -> Column:
    return F.hex(F.substring("head", 1, 4)).isin(*WORKBOOK_SIGNATURES)


def with_name_counts(files: DataFrame, name: Column) -> DataFrame:
    """Add ``name_count``, the number of files with the same name. Names may be heavily skewed."""
    keyed = files.withColumn("name", name)
    duplicates = (
        keyed.groupBy("name")
        .agg(F.count("*").alias("name_count"))
        .filter("name_count > 1")
    )
    joined = skew_join(
        keyed, storage.materialize(duplicates, "names"), ["name"], "left"
    )
    return joined.fillna(1, ["name_count"]).drop("name")


def write_inventory(outputs: Outputs, listing: DataFrame) -> DataFrame:
    """Write the inventory for a file listing that has ``folder`` and ``file_name`` columns."""
    errors = listing.filter(F.isnotnull("problem"))
    outputs.write_text(
        "inventory_report", errors, unreadable=format_tab_line("path", "problem")
    )
    has_workbook_name = F.col("file_name").contains(".xls")
    kind = (
        F.when(has_workbook_signature() & has_workbook_name, "workbook")
        .when(has_workbook_signature(), "misnamed_workbook")
        .when(has_workbook_name, "false_workbook")
        .otherwise("other")
    )
    lowercase_name = F.translate("file_name", ascii_uppercase, ascii_lowercase)
    files = with_name_counts(listing.filter(F.isnull("problem")), lowercase_name)
    inventory = files.select(
        "folder", "file_name", "byte_count", "name_count", kind.alias("kind")
    )
    return outputs.write_table("file_inventory", inventory)


def delivery_file_inventory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recursively list every file under ``source``, regardless of name.

    Returns each file's ``byte_count``, ``name_count`` (files with the same name, ignoring ASCII
    case) and ``kind``: 'workbook' if it has a workbook signature and '.xls' in its name,
    'misnamed_workbook' if only the signature matches, 'false_workbook' if only the name matches,
    or 'other'. The result is saved as the table ``file_inventory``. Unreadable files and folders
    don't fail the job; they are listed in ``inventory_report`` instead, with the reason.
    """
    storage.require_folder(spark, source, "the input")
    outputs = Outputs(spark, output or storage.new_scratch_path(spark, "trial"))
    if output:
        require_disjoint_paths(storage.qualify_path(spark, source), outputs.folder)
    path_cols = {"folder": dirname("path"), "file_name": basename("path")}
    return write_inventory(
        outputs, build_inventory(spark, source).withColumns(path_cols)
    )
