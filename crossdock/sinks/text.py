"""Write lines as text in a given character set.

Files are written in parallel rather than by a single task. Each logical file is a partition folder
``file_name=NAME``; concatenating its part files in name order produces the complete file.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage, trees
from crossdock.errors import InvalidInputError
from crossdock.functions.text import HOST_CHARSET
from crossdock.operators.partitions import get_shuffle_partitions
from crossdock.session import prepare_session

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# The JVM method that Spark's writers use to build partition folder names.
_PARTITION_FOLDER = (
    "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
    "getPartitionPathString",
)


class TextFormat(NamedTuple):
    charset: str
    line_end: str

    def encoded(self, line: Column) -> Column:
        """Encode the line as bytes, replacing characters outside the character set with '?'."""
        return (
            line.cast("binary")
            if self.charset == "utf-8"
            else F.encode(line, self.charset)
        )


UTF8_TEXT = TextFormat("utf-8", "\n")
HOST_TEXT = TextFormat(HOST_CHARSET, "\r\n")

LINE_ENDS = {"lf": "\n", "crlf": "\r\n"}


def text_format(spark: SparkSession, charset: str, line_ending: str) -> TextFormat:
    """Build a format from charset and line ending names. The ending must encode as it does in ASCII."""
    separator = LINE_ENDS.get(line_ending.lower(), line_ending)
    if separator not in LINE_ENDS.values():
        raise InvalidInputError(f"a line end is one of {', '.join(LINE_ENDS)}")
    prepare_session(spark)
    output_format = TextFormat(charset.lower(), separator)
    try:
        encoded_separator = (
            spark.range(1).select(output_format.encoded(F.lit(separator))).first()[0]
        )
    except (Py4JJavaError, PySparkException) as error:
        raise InvalidInputError(f"unknown character set {charset!r}") from error
    if encoded_separator != separator.encode():
        raise InvalidInputError(f"{charset} doesn't spell line ends as ASCII does")
    return output_format


def _partition_and_sort(
    lines: DataFrame,
    partition_columns: Sequence[str],
    order: Sequence[str],
    in_one_part: bool,
) -> DataFrame:
    """Shuffle each file's lines into consecutive partitions, or just one, and sort within them."""
    if lines.sparkSession.conf.get(_OPEN_FILES_SETTING) != "0":
        raise InvalidInputError(
            f"unset {_OPEN_FILES_SETTING}: with it, Spark may reorder lines"
        )
    if in_one_part:
        partitioned_df = lines.repartition(
            get_shuffle_partitions(lines.sparkSession), *partition_columns
        )
    else:
        # Hash first to avoid skew: small files often have similar names and would go to one task.
        partitioned_df = lines.repartitionByRange(
            F.xxhash64(*partition_columns), *partition_columns, *order
        )
    return partitioned_df.sortWithinPartitions(*partition_columns, *order)


def write_lines(
    lines: DataFrame,
    folder: str,
    line_ending: str,
    partition_columns: Sequence[str] = ("file_name",),
    order: Sequence[str] = (),
    *,
    keep_others: bool = False,
    in_one_part: bool = False,
) -> None:
    """Write the ``line_bytes`` column byte for byte, one file per value of ``partition_columns``.

    Overwrites all of ``folder`` or, with ``keep_others``, only the files that receive lines (dynamic
    partition overwrite). Lines are sorted by ``order`` if given. Unless ``in_one_part`` is set,
    this costs a range shuffle, which also spreads a large file across several tasks.
    """
    storage.require_safe_overwrite(lines.sparkSession, folder, partition_columns[0])
    if order or in_one_part:
        lines = _partition_and_sort(lines, partition_columns, order, in_one_part)
    # The text writer only accepts strings, but writes their bytes without validating them.
    (
        lines.select(*partition_columns, F.col("line_bytes").cast("string"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .options(**{"maxRecordsPerFile": 0} if in_one_part else {})
        .partitionBy(*partition_columns)
        .text(folder, compression="none", lineSep=line_ending)
    )


def add_empty_files(partitions_df: DataFrame, folder: str) -> None:
    """Create an empty file for each row of partition values, since Spark never writes these."""
    path_segments = (
        F.java_method(
            *map(F.lit, (*_PARTITION_FOLDER, column)), F.col(column).cast("string")
        )
        for column in partitions_df.columns
    )
    paths = partitions_df.select(
        F.concat_ws("/", *path_segments, F.lit("part-00000.txt")).alias("path")
    )
    trees.create_empty_files(paths, folder)
