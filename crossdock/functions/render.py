"""Serialize typed values to the text formats exchanged between the legacy and new systems."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from crossdock.functions.cells import PIPE, COMMA, TAB

NULL_TEXT = "null"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def format_value(
    value: Column, data_type: DataType, *, zero_fraction: bool = True
) -> Column:
    """Format a value of the given type as a string, preserving nulls.

    Decimals use plain notation at their scale, which only ``try_cast`` guarantees regardless of
    the session's ANSI mode. Whole-second timestamps end in '.0' unless ``zero_fraction`` is false.
    """
    if isinstance(data_type, StringType):
        return value
    text = value.try_cast("string")
    if zero_fraction and isinstance(data_type, TimestampNTZType | TimestampType):
        return F.substring_index(F.concat(text, F.lit(".0")), ".", 2)
    return text


def _joined(separator: str, columns: Iterable[Column | str]) -> Column:
    null_text = F.lit(NULL_TEXT)
    return F.concat_ws(
        separator, *(F.coalesce(column, null_text) for column in columns)
    )


def format_pipe_line(
    fields: Iterable[StructField],
    overrides: Mapping[str, Column] | None = None,
    *,
    zero_fraction: bool = True,
) -> Column:
    """Format the fields as a pipe-delimited line. Nothing is escaped, and nulls become 'null'.

    ``overrides`` maps column names to string expressions that replace their stored values.
    """
    formatted_columns = {
        field.name: format_value(
            named(field.name), field.dataType, zero_fraction=zero_fraction
        )
        for field in fields
    }
    return _joined(PIPE, {**formatted_columns, **(overrides or {})}.values())


def format_tab_line(*columns: Column | str) -> Column:
    """Format string columns as a tab-delimited line. Nulls become 'null'."""
    return _joined(TAB, columns)


def format_line_with_location(*columns: Column | str) -> Column:
    """Format a report line prefixed with the row's ``file_name`` and ``line_no``."""
    return format_tab_line("file_name", F.col("line_no").cast("string"), *columns)


def format_quoted_csv_line(fields: Iterable[StructField]) -> Column:
    """Format the fields as a CSV line. Strings are double-quoted to distinguish them from nulls."""

    def format_csv_cell(field: StructField) -> Column:
        text = format_value(named(field.name), field.dataType)
        if isinstance(field.dataType, StringType):
            return F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
        return text

    return _joined(COMMA, map(format_csv_cell, fields))
