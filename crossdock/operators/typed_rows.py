"""Cast the raw string cells of each line to a table's schema, recording cells that fail to parse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions import numbers, times
from crossdock.functions.text import trimmed
from crossdock.layouts import ColumnSpec, TableSpec

BAD_CELLS_TYPE = "array<struct<column_name:string,cell_text:string>>"


@dataclass(frozen=True)
class CastPolicy:
    """Rules for casting raw text to typed values.

    An unparseable numeric cell always becomes 0. The strict policy trims numbers, leaves
    unparseable timestamps null, and rejects rows with an invalid integer or a malformed timestamp
    containing a dash. The lenient policy doesn't trim numbers, also accepts spreadsheet serial
    dates, and stores a sentinel for unparseable timestamps. ``implied`` is None, or 'cut' or
    'exact' for files whose numbers have an implied decimal point.
    """

    lenient: bool = False
    implied: str | None = None

    def parse(self, text: Column, column: ColumnSpec) -> Column:
        """Return the parsed value, or null if the text can't be parsed."""
        if column.kind == "numeric" and self.implied and column.scale:
            exact = self.implied == "exact"
            return numbers.parse_implied(
                text, column.precision, column.scale, exact=exact
            )
        if column.kind == "numeric":
            return numbers.parse_number(
                text, column.precision, column.scale, trim=not self.lenient
            )
        if column.kind == "timestamp":
            return (
                times.parse_any_timestamp(text)
                if self.lenient
                else times.strict_time(text)
            )
        return numbers.parse_integer(text, column.data_type.simpleString())

    def stored(self, text: Column, parsed: Column, column: ColumnSpec) -> Column:
        """Return the value to store, with fallbacks applied. Null text stays null."""
        if column.kind == "numeric":
            return F.when(
                text.isNotNull(),
                numbers.coalesce_zero(parsed, column.precision, column.scale),
            )
        if column.kind == "timestamp" and self.lenient:
            return F.coalesce(parsed, times.sentinel_timestamp(text))
        return parsed

    def rejects(
        self, text: Column, parsed: Column, column: ColumnSpec
    ) -> Column | None:
        """Return the condition under which this cell rejects its row, or None if it never does."""
        if self.lenient or column.kind == "numeric":
            return None
        if column.kind == "timestamp":
            return parsed.isNull() & text.contains("-")
        return parsed.isNull()


STRICT = CastPolicy()
LENIENT = CastPolicy(lenient=True)


def audit_defaults(table_name: Column, load_time: str) -> dict[str, Column]:
    """Return the default raw values for audit columns missing from the end of a line."""
    load_timestamp = F.lit(load_time)
    return {
        "insert_user_id": table_name,
        "partition_flag": table_name,
        "insert_sys_date": load_timestamp,
        "upd_sys_date": load_timestamp,
    }


def align_cells_to_columns(
    cells: Column, columns: Sequence[ColumnSpec], defaults: Mapping[str, Column]
) -> list[Column]:
    """Return each column's cell, falling back to its default or "". Extra cells are dropped."""
    empty = F.lit("")
    return [
        F.coalesce(F.get(cells, index), defaults.get(column.key, empty))
        for index, column in enumerate(columns)
    ]


def cast_rows(
    lines_df: DataFrame,
    spec: TableSpec,
    raw_values: Sequence[Column],
    policy: CastPolicy = STRICT,
) -> DataFrame:
    """Cast ``raw_values``, one per column of ``spec``, without dropping lines or raising on bad cells.

    Adds three columns to ``lines_df``: ``row``, a struct of the typed values; ``rejected``; and
    ``bad_cells``, which is null unless a cell's content failed to parse (see :func:`bad_cells`).
    """
    return build_row_caster(spec, raw_values, policy)(lines_df)


def build_row_caster(
    spec: TableSpec, raw_values: Sequence[Column], policy: CastPolicy = STRICT
) -> Callable[[DataFrame], DataFrame]:
    """Return :func:`cast_rows` as a reusable transform, building its many expressions only once."""
    typed_columns = [
        (i, column) for i, column in enumerate(spec.columns) if column.kind != "text"
    ]
    raw_cols = {i: F.col(f"_text_{i}") for i, _ in typed_columns}
    raw_exprs = {f"_text_{i}": raw_values[i] for i, _ in typed_columns}
    parse_exprs = {
        f"_value_{i}": policy.parse(raw_cols[i], column) for i, column in typed_columns
    }

    values = list(raw_values)
    invalid_conditions = []
    error_structs = []
    reject_conditions = []
    for i, column in typed_columns:
        text, parsed = raw_cols[i], F.col(f"_value_{i}")
        values[i] = policy.stored(text, parsed, column)
        is_invalid = parsed.isNull()
        if column.kind in ("numeric", "timestamp"):
            is_invalid &= trimmed(text) != ""
        invalid_conditions.append(is_invalid)
        error_structs.append(
            F.when(is_invalid, F.struct(F.lit(column.name), text.alias("cell_text")))
        )
        if (reject_condition := policy.rejects(text, parsed, column)) is not None:
            reject_conditions.append(reject_condition)

    false_lit = F.lit(False)
    cell_errors = (
        F.when(reduce(or_, invalid_conditions), F.array(*error_structs))
        if invalid_conditions
        else F.lit(None)
    )
    output_cols = (
        F.struct(*(value.alias(name) for value, name in zip(values, spec.names))).alias(
            "row"
        ),
        F.coalesce(reduce(or_, reject_conditions, false_lit), false_lit).alias(
            "rejected"
        ),
        cell_errors.cast(BAD_CELLS_TYPE).alias("bad_cells"),
    )

    def apply_casts(lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.withColumns(raw_exprs)
            .withColumns(parse_exprs)
            .select(*lines_df.columns, *output_cols)
        )

    return apply_casts


def bad_cells(
    df: DataFrame, *keep_cols: Column | str, cells: str = "bad_cells"
) -> DataFrame:
    """Return one row per bad cell, with ``keep_cols`` followed by ``column_name`` and ``cell_text``."""
    return df.select(*keep_cols, F.inline(cells)).filter(
        F.col("column_name").isNotNull()
    )
