"""Deliver exports as plain files, with a checksum manifest that the recipient can verify."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.plans.context import Source, open_job
from crossdock.plans.exports.slices import (
    BACKUP_RULES,
    BRANCH_RULES,
    YEARLY_RULES,
    export_lines,
)
from crossdock.sinks.plain_files import write_plain_files
from crossdock.sinks.text import text_format
from crossdock.sources.literals import create_local_df
from crossdock.sources.text_files import decode_percent_escapes

RULES = (*YEARLY_RULES, *BRANCH_RULES, *BACKUP_RULES)

_CHECKSUM_TYPE = "decimal(38,0)"


def compute_file_checksums(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Return the byte count, line count and sum of per-line CRC-32s of each LF-terminated file.

    A line includes every byte before its line feed. Large files are read in splits.
    """
    in_first_split = F.col("_metadata.file_block_start") == 0
    lines_df = spark.read.text(folder, lineSep="\n").select(
        decode_percent_escapes("_metadata.file_name").alias("file_name"),
        "_metadata.file_size",
        F.when(in_first_split, F.monotonically_increasing_id()).alias("at"),
        F.col("value").cast("binary").alias("line"),
    )
    bom_crc_delta = F.crc32(F.concat(F.lit(BOM_UTF8), "line")) - F.crc32("line")
    stats_df = lines_df.groupBy("file_name").agg(
        F.max("file_size").alias("byte_count"),
        F.count("*").alias("line_count"),
        F.sum(F.crc32("line").cast(_CHECKSUM_TYPE)).alias("checksum"),
        F.sum(F.octet_length("line") + 1).alias("bytes_read"),
        F.min_by(bom_crc_delta, "at").alias("with_mark"),
    )
    # The reader strips a leading U+FEFF in a file's first value as a BOM, so correct the checksum.
    bom_correction = F.when(
        F.expr("bytes_read < byte_count"), F.col("with_mark")
    ).otherwise(0)
    checksum = (
        F.coalesce(F.col("checksum") + bom_correction, F.lit(0))
        .cast(_CHECKSUM_TYPE)
        .alias("checksum")
    )
    files_df = create_local_df(spark, zip(file_names), "file_name string").join(
        stats_df, "file_name", "left"
    )
    return files_df.select("file_name", "byte_count", "line_count", checksum).fillna(0)


def export_file_handover(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    charset: str = "utf-8",
    line_end: str = "lf",
    schema: str | None = None,
) -> DataFrame:
    """Write the yearly, branch, backup and company-wide exports as one plain file each.

    Files are written to ``handover`` under the output, on any file system, using ``charset`` (such
    as 'windows-31j') and ``line_end`` ('lf' or 'crlf'). A slice with no rows produces an empty file.
    All files are staged in a hidden folder and read back before they replace the existing ones.

    Returns the manifest, also saved as the ``delivery_note`` table and ``delivery_note.txt``: each
    file's byte count, line feed count, and sum of per-line CRC-32s (excluding the line feeds).
    """
    file_format = text_format(spark, charset, line_end)
    inputs, outputs = open_job(spark, source, output)
    file_names = sorted(name for rule in RULES for name in rule.file_names())
    lines_df = export_lines(inputs, RULES, schema).select(
        F.col("file_name").alias("path"),
        file_format.encoded(F.col("line_text")).alias("line_bytes"),
    )
    target_dir = outputs.path("handover")
    with storage.hidden_folder(spark, target_dir) as staging_dir:
        paths_df = create_local_df(spark, zip(file_names), "path string")
        write_plain_files(lines_df, paths_df, staging_dir, file_format.line_end)
        checksums_df = compute_file_checksums(spark, staging_dir, file_names)
        # Safe to collect: one row per file name.
        manifest_rows = sorted(checksums_df.collect())
        for name in file_names:
            storage.replace_file(spark, f"{staging_dir}/{name}", f"{target_dir}/{name}")
    manifest_text = "".join(
        "\t".join(map(str, row)) + file_format.line_end
        for row in [checksums_df.columns, *manifest_rows]
    )
    storage.write_text(spark, outputs.path("delivery_note.txt"), manifest_text)
    return outputs.write_table(
        "delivery_note", create_local_df(spark, manifest_rows, checksums_df.schema)
    )
