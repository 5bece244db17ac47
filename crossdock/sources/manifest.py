"""The job manifest, which maps host files to their target table, run and load type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.branches import HEAD_OFFICE, letter_to_site
from crossdock.functions.text import contains_eof_marker, non_empty, or_empty

# The job types that a manifest entry can specify.
PLAIN_JOB = "ADD_SEQ"
FIXED_WIDTH_JOB = "ADD_SEQ_AND_GROUP"
FISCAL_YEAR_JOB = "ADD_SEQ_AND_DATE"
DAILY_JOB = "ADD_SEQ_AND_JOIN_DAYS"
JOB_TYPES = (PLAIN_JOB, FIXED_WIDTH_JOB, FISCAL_YEAR_JOB, DAILY_JOB)

HOST_FILE_KEY = ["folder", "file_name"]

# Appended to a folder path, this sorts after the path of any of its subfolders.
_MAX_UNICODE_CHAR = "\U0010ffff"


def read_entries(job_manifest: DataFrame) -> DataFrame:
    """Normalize entries: replace nulls with empty strings, uppercase codes, lowercase table names.

    ``listed_table`` preserves the original table name for audit columns.
    ``listing`` is a hash of the entry's five string fields.
    """
    type_code = or_empty("type_code")
    table = or_empty("table_name")
    return job_manifest.select(
        "entry_no",
        "run_no",
        F.upper(type_code).alias("type_code"),
        F.upper(or_empty("job_type")).alias("job_type"),
        F.lower(table).alias("target_table"),
        table.alias("listed_table"),
        or_empty("folder").alias("folder"),
        or_empty("file_names").alias("file_name"),
    ).withColumn(
        "listing", F.xxhash64("type_code", "job_type", "listed_table", *HOST_FILE_KEY)
    )


def is_job(job_type: str, type_code: str | None = None) -> Column:
    matches_job_type = F.col("job_type") == job_type
    return (
        matches_job_type & (F.col("type_code") == type_code)
        if type_code
        else matches_job_type
    )


def is_data_line() -> Column:
    """Return a predicate for the host lines to load: those that contain no EOF marker."""
    return ~contains_eof_marker("line_bytes")


def substring_after_type_code(column: str, length: int, skip: int = 0) -> Column:
    """Extract a substring of a file or table name, after the entry's type code prefix."""
    return F.substring(column, F.length("type_code") + (1 + skip), length)


def filter_to_entry_range(host_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter host lines to the min/max range of the entries' folders and file names.

    Every line that an entry references is kept. The filter is pushed down to the scan, so loading
    one file type or one late run skips most of a large landing table.
    """
    min_folder, max_folder, min_name, max_name, has_daily_jobs = entries.agg(
        F.min("folder"),
        F.max(F.concat("folder", F.lit(_MAX_UNICODE_CHAR))),
        F.min("file_name"),
        F.max("file_name"),
        F.bool_or(is_job(DAILY_JOB)),
    ).first()
    lines = host_lines.filter(F.col("folder").between(min_folder, max_folder))
    return (
        lines
        if has_daily_jobs
        else lines.filter(F.col("file_name").between(min_name, max_name))
    )


def join_host_files(
    entries: DataFrame, files: DataFrame, *, search: bool = True
) -> DataFrame:
    """Join entries to the host files that they reference, adding each file's ``source_path``.

    Most entries match on folder and file name, and the file name is the source path. A daily entry
    lists several names, matched case-insensitively at any depth under its site's folder; the source
    path then starts at the site. To make this an equi-join, each file is exploded into a row per
    ancestor folder. ``search`` can be disabled if there are no daily entries.
    """
    if not search:
        return entries.join(files, HOST_FILE_KEY).withColumn(
            "source_path", F.col("file_name")
        )

    is_daily = is_job(DAILY_JOB)
    site_letter = substring_after_type_code("listed_table", 1)
    site = F.when(site_letter == "_", HEAD_OFFICE.site).otherwise(
        letter_to_site(site_letter)
    )
    listed_names = F.array_distinct(F.split(F.lower("file_name"), ","))
    keyed_entries = entries.withColumns(
        {
            "searched": is_daily,
            "root": F.concat_ws(
                "/", non_empty(F.col("folder")), F.when(is_daily, site)
            ),
            "name": F.explode(
                F.when(is_daily, listed_names).otherwise(F.array("file_name"))
            ),
        }
    ).drop(*HOST_FILE_KEY)

    depth = F.col("depth")
    is_recursive = F.col("depth") > 0
    folder_depth = F.size(F.split("folder", "/"))
    path_from_root = F.call_function(
        "substring_index",
        F.concat_ws("/", *HOST_FILE_KEY),
        F.lit("/"),
        depth - folder_depth - 2,
    )
    ancestor = F.call_function("substring_index", F.col("folder"), F.lit("/"), depth)
    keyed_files = files.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), folder_depth))
    ).withColumns(
        {
            "searched": is_recursive,
            "root": F.when(is_recursive, ancestor).otherwise(F.col("folder")),
            "name": F.when(is_recursive, F.lower("file_name")).otherwise(
                F.col("file_name")
            ),
            "source_path": F.when(is_recursive, path_from_root).otherwise(
                F.col("file_name")
            ),
        }
    )
    join_keys = ["searched", "root", "name"]
    return keyed_entries.join(keyed_files, join_keys).drop(*join_keys, "depth")
