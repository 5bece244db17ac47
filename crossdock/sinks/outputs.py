"""Job outputs: named text files and tables under a single output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossdock import storage
from crossdock.sinks.text import UTF8_TEXT, TextFormat, write_lines
from crossdock.sources.literals import create_local_df
from crossdock.sources.parquet import ParquetFolder
from crossdock.sources.schemas import as_struct


class Outputs:
    """An output folder. Jobs can share one, since each overwrites only its own named outputs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables = ParquetFolder(spark, folder)
        self.folder = self.tables.location

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_files(
        self,
        name: str,
        lines_df: DataFrame,
        text_format: TextFormat = UTF8_TEXT,
        *,
        file_name: str = "file_name",
        order: Sequence[str] = (),
        keep_others: bool = False,
    ) -> None:
        """Write each ``line_text`` to the file in the ``file_name`` column; see ``write_lines``."""
        sort_cols = {f"place_{i}": F.col(column) for i, column in enumerate(order)}
        line_bytes = text_format.encoded(F.col("line_text"))
        output_df = lines_df.withColumns(
            {**sort_cols, "file_name": F.col(file_name), "line_bytes": line_bytes}
        )
        write_lines(
            output_df,
            self.path(name),
            text_format.line_end,
            order=[*sort_cols],
            keep_others=keep_others,
        )

    def write_empty_file(self, name: str, file_name: str) -> None:
        empty_df = create_local_df(self.spark, [], "line_text string")
        empty_df.write.mode("overwrite").text(
            f"{self.path(name)}/file_name={file_name}"
        )

    def write_text(
        self,
        name: str,
        rows: DataFrame,
        text_format: TextFormat = UTF8_TEXT,
        /,
        **files: Column | str,
    ) -> None:
        """Write several files, such as a result and its report, in a single pass over the rows.

        Each keyword argument maps a file name to its line expression. Null lines are skipped.
        """
        line_by_file = F.create_map(
            *(x for file, line in files.items() for x in (F.lit(file), line))
        )
        lines_df = rows.select(F.explode(line_by_file).alias("file_name", "line_text"))
        self.write_files(
            name, lines_df.filter(F.col("line_text").isNotNull()), text_format
        )

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        self.tables.replace(name, rows)
        return self.tables.read(name, rows.schema)

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table with the given schema, or return an empty DataFrame if it is missing."""
        if not self.tables.has(name):
            return create_local_df(self.spark, [], schema)
        return self.tables.read(name, schema)

    def write_tables(
        self, name: str, rows: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Overwrite all ``name/COLUMN=VALUE`` partitions in a single pass and return their rows."""
        storage.require_safe_overwrite(self.spark, self.path(name), partition_cols[0])
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_cols).parquet(self.path(name))
        return self.read_tables(name, rows.schema)

    def read_tables(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all partitions under ``name`` with the given schema; empty if none exist yet."""
        struct_type = as_struct(schema)
        if not storage.exists(self.spark, self.path(name)):
            return create_local_df(self.spark, [], struct_type)
        return (
            self.spark.read.schema(struct_type)
            .parquet(self.path(name))
            .select(*struct_type.names)
        )
