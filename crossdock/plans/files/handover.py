"""Export data to downstream systems that expect plain files in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions.text import decoded
from crossdock.operators.checksums import differences
from crossdock.operators.sequence import number_in_order
from crossdock.plans.context import Source, open_job, require_disjoint_paths
from crossdock.sinks.file_tree import write_file_tree
from crossdock.sinks.text import HOST_TEXT
from crossdock.sources.manifest import HOST_FILE_KEY
from crossdock.sources.text_files import read_lines
from crossdock.storage import exists, qualify_path


def text_output_assemble(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge the part files of another job's text output into plain files in a new folder.

    Appends '.txt' to names without an extension. Returns the line count per file.
    """
    require_disjoint_paths(qualify_path(spark, source), qualify_path(spark, output))
    file_name = F.regexp_replace("file_name", r"\A([^.]*)\z", "$1.txt")
    # Splitting on LF keeps any preceding CR in the line, preserving both LF and CRLF endings.
    lines = read_lines(spark, source, line_end="\n").withColumn("file_name", file_name)
    write_file_tree(lines, output, "\n")
    return lines.groupBy(*HOST_FILE_KEY).agg(F.count("*").alias("line_count"))


def _has_line_break(bytes_col: str) -> Column:
    return F.contains(bytes_col, F.lit(b"\r")) | F.contains(bytes_col, F.lit(b"\n"))


def host_folder_read(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Restore the landed host files to a folder tree, byte for byte, and read that tree back.

    This exports a delivery to a file-based system and verifies that the round trip is lossless.
    The job is idempotent: an existing ``host_files`` tree is reused if it contains exactly the
    expected lines, and rejected otherwise. Returns every line read from disk, decoded, with its
    file and line position.
    """
    inputs, outputs = open_job(spark, source, output)
    lines = inputs.table("host_lines").filter(~_has_line_break("line_bytes"))
    restore_path = outputs.path("host_files")
    is_restored = exists(spark, restore_path)
    if not is_restored:
        write_file_tree(lines, restore_path, HOST_TEXT.line_end)
    actual = read_lines(spark, restore_path, escaped=True).withColumnRenamed(
        "line_no", "line_pos"
    )
    if is_restored:
        expected = number_in_order(lines, HOST_FILE_KEY, "line_no", "line_pos").select(
            *actual.columns
        )
        if not differences(expected, actual).isEmpty():
            raise InvalidInputError(
                f"{restore_path} holds other files than the landed ones"
            )
    return actual.select(
        *HOST_FILE_KEY, "line_pos", decoded("line_bytes").alias("line_text")
    )
