"""Parse the lines of each host file format into raw string values for a table's columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.branches import letter_to_site
from crossdock.functions.cells import COMMA, get_cell, splice_cells, split_cells
from crossdock.functions.text import decoded
from crossdock.functions.times import fiscal_year
from crossdock.layouts import FILE_NAME_COLUMN, TableSpec
from crossdock.operators.sequence import with_lag
from crossdock.operators.typed_rows import (
    STRICT,
    CastPolicy,
    audit_defaults,
    align_cells_to_columns,
    build_row_caster,
)
from crossdock.sources import manifest
from crossdock.sources.manifest import substring_after_type_code


class LineFormat(str, Enum):
    """A host file's line format. Each value is the job type or type code that selects it."""

    PLAIN = manifest.PLAIN_JOB
    FIXED_WIDTH = manifest.FIXED_WIDTH_JOB
    FISCAL_YEAR = manifest.FISCAL_YEAR_JOB
    SALE_SLIPS = "R05"
    BALANCES = "R27"
    BUYER_SNAPSHOT = "M041"
    TARIFFS = "I34"
    SHIPPER_MASTER = "M03"


# Sale slip files have 30 cells from this month (yyMM) onward. WIDE_SLIP_LAYOUT maps them to the
# legacy 17-cell layout; the two numeric fields that the host no longer sends default to 0.
WIDE_SLIPS_FROM = "2310"
WIDE_SLIP_CELLS = 30
WIDE_SLIP_LAYOUT = (0, 1, 2, 3, 4, 5, 6, 7, 8, "0", 18, 19, "0", 20, 21, 25, 29)

# Cell index at which the file date is inserted into a balance line.
BALANCE_DATE_CELL = 3

# Cell indexes in a tariff line, and the marker values for first and continuation lines.
TARIFF_SUB_NO = 4
TARIFF_SHIPPER = 5
TARIFF_ITEM = 7
FIRST_LINE = "00"
CONTINUATION = "01"
NO_ITEM = "00000"

# Buyer snapshots follow the column order of a sibling table, whose names use SIBLING_PREFIX.
SNAPSHOT_PREFIX, SIBLING_PREFIX = "m041", "m04"

NO_DATE_ERROR = "the file name has no date"


def entry_line_format() -> Column:
    """Return an entry's :class:`LineFormat` value. Type codes apply only to plain jobs."""
    job_type = F.col("job_type")
    type_code = F.col("type_code")
    known_codes = [
        fmt.value for fmt in LineFormat if fmt.value not in manifest.JOB_TYPES
    ]
    return (
        F.when(
            job_type.isin(LineFormat.FIXED_WIDTH.value, LineFormat.FISCAL_YEAR.value),
            job_type,
        )
        .when((job_type == manifest.PLAIN_JOB) & type_code.isin(known_codes), type_code)
        .otherwise(LineFormat.PLAIN.value)
    )


def entry_fiscal_year() -> Column:
    """Derive the fiscal year from the date after the file name's type code and branch letter."""
    return fiscal_year(substring_after_type_code("file_name", 4, skip=1))


def sibling_name(name: str) -> str:
    return name.replace(SNAPSHOT_PREFIX, SIBLING_PREFIX)


def sale_slip_cells(cells: Column) -> Column:
    """Normalize a sale slip's cells from either source layout to the 17-cell layout."""
    month = F.substring("file_name", 5, 4)
    is_wide = (
        (F.size(cells) >= WIDE_SLIP_CELLS)
        & (month >= WIDE_SLIPS_FROM)
        & month.rlike(r"\d{4}")
    )
    mapped_cells = (
        F.get(cells, i) if isinstance(i, int) else F.lit(i) for i in WIDE_SLIP_LAYOUT
    )
    return F.when(is_wide, F.array(*mapped_cells)).otherwise(cells)


def balance_cells(cells: Column) -> Column:
    """Insert the file date into the cells. Monthly files (yyMM.csv) use the first of the month."""
    date = F.substring("file_name", 5, 6)
    date = F.when(
        date.endswith(".c"), F.concat(date.substr(1, 4), F.lit("01"))
    ).otherwise(date)
    with_date = splice_cells(cells, BALANCE_DATE_CELL, date, drop=0)
    return F.when(F.size(cells) > BALANCE_DATE_CELL, with_date).otherwise(cells)


def forward_fill_items(lines: DataFrame) -> DataFrame:
    """Fill a tariff continuation line's missing item from the same shipper's preceding first line.

    Only continuation lines are filled and only first lines supply items, so a lag of 1 is enough.
    """
    sub_no, shipper, item = (
        get_cell("cells", i) for i in (TARIFF_SUB_NO, TARIFF_SHIPPER, TARIFF_ITEM)
    )
    fill_source = F.when(
        sub_no == FIRST_LINE, F.struct(shipper.alias("shipper"), item.alias("item"))
    )
    lines = with_lag(lines, ["entry_no"], "seq_no", fill_source, "before")
    # Splitting again is cheaper than shuffling the cells along with the line.
    lines = lines.withColumn("cells", split_cells("line_text", COMMA))
    should_fill = (
        (sub_no == CONTINUATION)
        & (item == NO_ITEM)
        & (shipper == F.col("before.shipper"))
    )
    filled_cells = splice_cells("cells", TARIFF_ITEM, F.col("before.item"))
    return lines.withColumn(
        "cells", F.when(should_fill, filled_cells).otherwise(F.col("cells"))
    )


@dataclass(frozen=True)
class ParseSpec:
    """The format and schemas used to parse a line. Tables with equal specs are loaded together."""

    shape: LineFormat
    spec: TableSpec
    sibling: TableSpec = TableSpec(())

    def missing_sibling_columns(self) -> list[str]:
        """Return the columns a buyer snapshot requires that are missing from its sibling table."""
        if self.shape is not LineFormat.BUYER_SNAPSHOT:
            return []
        available = {column.key for column in self.sibling.columns}
        required = (
            sibling_name(c.key)
            for c in self.spec.columns[1:]
            if c.key != FILE_NAME_COLUMN
        )
        return [name for name in required if name not in available]

    def apply(
        self, lines: DataFrame, load_time: str, exact_decimals: bool = False
    ) -> DataFrame:
        """Decode, parse and cast numbered lines; see ``cast_rows`` for the added columns.

        If a file cannot be loaded, all its lines are rejected with the reason in ``refusal``.
        """
        return self.prepared(load_time, exact_decimals)(lines)

    def prepared(
        self, load_time: str, exact_decimals: bool
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a transform equivalent to :meth:`apply` that can be reused across tables."""
        policy = STRICT
        if self.shape in (LineFormat.TARIFFS, LineFormat.SHIPPER_MASTER):
            policy = CastPolicy(implied="exact" if exact_decimals else "cut")
        row_caster = build_row_caster(self.spec, self._texts(load_time), policy)
        file_error = self._refusal()
        status_cols = {
            "refusal": file_error,
            "rejected": F.col("rejected") | file_error.isNotNull(),
        }

        def parse_lines(lines: DataFrame) -> DataFrame:
            lines = lines.withColumn("line_text", decoded("line_bytes"))
            return row_caster(self._with_cells(lines)).withColumns(status_cols)

        return parse_lines

    def _refusal(self) -> Column:
        if missing := self.missing_sibling_columns():
            return F.lit(f"the sibling table lacks {', '.join(missing)}")
        if self.shape is LineFormat.FISCAL_YEAR:
            return F.when(entry_fiscal_year().isNull(), NO_DATE_ERROR)
        return F.lit(None).cast("string")

    def _with_cells(self, lines: DataFrame) -> DataFrame:
        lines = lines.withColumn("cells", split_cells("line_text", COMMA))
        if self.shape is LineFormat.SALE_SLIPS:
            return lines.withColumn("cells", sale_slip_cells(F.col("cells")))
        if self.shape is LineFormat.BALANCES:
            return lines.withColumn("cells", balance_cells(F.col("cells")))
        if self.shape is LineFormat.TARIFFS:
            return forward_fill_items(lines)
        return lines

    def _texts(self, load_time: str) -> list[Column]:
        if self.shape is LineFormat.FIXED_WIDTH:
            return self._fixed_width_texts()
        if self.shape is LineFormat.BUYER_SNAPSHOT:
            return self._sibling_texts()
        values = self._positional_texts(load_time)
        if self.shape is LineFormat.FISCAL_YEAR:
            # Put the fiscal year in the last column, excluding the file name column.
            indexes = [
                i for i, c in enumerate(self.spec.columns) if c.key != FILE_NAME_COLUMN
            ]
            for index in indexes[-1:]:
                values[index] = entry_fiscal_year().cast("string")
        return values

    def _positional_texts(self, load_time: str) -> list[Column]:
        cells = F.col("cells")
        columns = self.spec.cell_columns
        defaults = audit_defaults(F.col("listed_table"), load_time)
        values = align_cells_to_columns(cells, columns, defaults)
        for index, column in enumerate(columns):
            if column.key == FILE_NAME_COLUMN:
                values[index] = F.col("source_path")
            elif column.key in defaults and not self.spec.has_sequence:
                # Without a sequence column, treat each line as having a trailing empty cell.
                values[index] = F.when(F.size(cells) == index, "").otherwise(
                    values[index]
                )
        return (
            [F.col("seq_no").cast("string"), *values]
            if self.spec.has_sequence
            else values
        )

    def _fixed_width_texts(self) -> list[Column]:
        widths = [column.width for column in self.spec.columns[2:]]
        starts = accumulate(widths, initial=1)
        values = [
            F.col("seq_no").cast("string"),
            letter_to_site(substring_after_type_code("file_name", 1)),
            *(
                F.substring("line_text", start, width)
                for start, width in zip(starts, widths)
            ),
        ]
        return values[: len(self.spec.columns)]

    def _sibling_texts(self) -> list[Column]:
        sibling_cols = [column.key for column in self.sibling.columns]

        def get_value(key: str) -> Column:
            if key == FILE_NAME_COLUMN:
                return F.col("file_name")
            name = sibling_name(key)
            return (
                get_cell("cells", sibling_cols.index(name))
                if name in sibling_cols
                else F.lit("")
            )

        date = F.concat(F.lit("20"), F.substring("file_name", 5, 6))
        return [date, *(get_value(column.key) for column in self.spec.columns[1:])]
