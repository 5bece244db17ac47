"""Detect data loss when a table is round-tripped through text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from crossdock.functions.cells import PIPE, get_cell, split_cells
from crossdock.functions.numbers import number_or_zero, parse_number
from crossdock.functions.render import format_pipe_line, named
from crossdock.functions.text import HOST_CHARSET, is_encodable
from crossdock.functions.times import lenient_time
from crossdock.layouts import get_business_columns
from crossdock.plans.context import Source, open_inputs, open_job
from crossdock.sources.schemas import OLD_LEDGER

_LONG_DIGITS = 19


def _text_columns(df: DataFrame) -> list[Column]:
    return [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]


def charset_loss_report(
    spark: SparkSession,
    source: Source,
    *,
    table: str = OLD_LEDGER,
    charset: str = HOST_CHARSET,
) -> DataFrame:
    """Report the characters in each string column that the host charset cannot encode.

    Only the few values that fail to encode are exploded into individual characters.
    """
    df = open_inputs(spark, source).table(table)
    string_cols = _text_columns(df)
    text = F.col("text")
    character = F.col("character")
    unencodable_df = (
        df.filter(~is_encodable(F.concat_ws("", *string_cols), charset))
        .unpivot("seq_no", string_cols, "column_name", "text")
        .filter(~is_encodable(text, charset))
        .withColumn("character", F.explode(F.array_distinct(F.split(text, ""))))
        .filter(~is_encodable(character, charset))
    )
    return unencodable_df.groupBy(
        "column_name", F.ascii(character).alias("code_point")
    ).agg(
        F.sum(F.length(text) - F.length(F.replace(text, character))).alias(
            "occurrences"
        ),
        F.count("*").alias("row_count"),
        F.min("seq_no").alias("first_seq_no"),
    )


def _parse_dump_cell(text: Column, data_type: DataType) -> Column:
    """Parse a cell with the same rules as the table dump loader."""
    if isinstance(data_type, DecimalType):
        return number_or_zero(text, data_type.precision, data_type.scale, trim=False)
    if isinstance(data_type, IntegralType):
        number = parse_number(text, _LONG_DIGITS, trim=False)
        return F.coalesce(number.try_cast(data_type), F.lit(0))
    if isinstance(data_type, TimestampNTZType):
        return lenient_time(text)
    return text.try_cast(data_type)


def export_reload_reconcile(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = OLD_LEDGER,
) -> DataFrame:
    """Export a table as pipe-delimited text, reload it, and report the columns that changed.

    The format has no escaping, so nulls and embedded pipes are not preserved. Rows that contain a
    line break are not exported and get the status 'line_break'.
    """
    inputs, outputs = open_job(spark, source, output)
    df = inputs.table(table)
    df = df.select("seq_no", *map(named, get_business_columns(df.columns)))
    exportable_df = df.filter(~F.concat_ws("", *_text_columns(df)).rlike(r"[\r\n]"))
    outputs.write_text("reload_export", exportable_df, rows=format_pipe_line(df.schema))

    reloaded_df = spark.read.text(outputs.path("reload_export"), lineSep="\n").select(
        F.substring_index("value", PIPE, 1).cast("bigint").alias("seq_no"),
        F.col("value").alias("written_line"),
    )
    mismatch_exprs = (
        F.when(
            ~named(f.name).eqNullSafe(
                _parse_dump_cell(get_cell("cells", index), f.dataType)
            ),
            f.name,
        )
        for index, f in enumerate(df.schema[1:], start=1)
    )
    changed_columns = F.col("changed_columns")
    status = (
        F.when(changed_columns == "", "same")
        .when(changed_columns != "", "changed")
        .otherwise("line_break")
    )
    return (
        df.join(reloaded_df, "seq_no", "left")
        .withColumn("cells", split_cells("written_line", PIPE))
        .withColumn(
            "changed_columns",
            F.when(F.isnotnull("cells"), F.concat_ws(",", *mismatch_exprs)),
        )
        .select("seq_no", status.alias("status"), changed_columns)
    )
