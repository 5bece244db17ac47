"""Rules that assign each row of a table its export file and partition flag.

A rule compiles to a per-row expression, so a table is scanned once regardless of its slice count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions.branches import BRANCH_CODES, BRANCHES, build_branch_case
from crossdock.functions.render import format_pipe_line, named
from crossdock.layouts import SEQUENCE_COLUMN, exclude_seq_no

# File names are prefixed with their target schema in the downstream system (daily, yearly or backup
# tables, closed years or the current year), followed by a branch tag or ALL.
DAILY = "RENDAY"
YEARLY = "RENYEA"
BACKUP = "RENBAK"
CLOSED_YEAR, CURRENT_YEAR = "WOR", "RENWOR"
ALL_BRANCHES = "ALL"

# Inclusive range of years to export. The last one is the current year.
YEARS = (2022, 2025)

PERIODS = ("date", "short_date", "calendar", "business")


@dataclass(frozen=True)
class ExportRule:
    """Defines how a table is split into export files.

    Without ``branch_column`` the table is not split by branch. With a ``period`` it is also split
    by year, which is derived from ``period_columns`` as follows:

    - 'date': a single yyyyMMdd number; 'short_date': a single yyMMdd number;
    - 'calendar': year and month columns;
    - 'business' (fiscal year from December to November): year and month columns, or yyyyMM.

    A trailing ``partition_flag`` column is exported as ``flag_prefix`` plus the row's yyMM, or as
    the table name if there is no prefix.
    """

    table: str
    prefix: str = DAILY
    branch_column: str | None = "branch_code"
    period: str | None = None
    period_columns: Sequence[str] = ()
    flag_prefix: str | None = None
    years: Sequence[int] = YEARS

    def __post_init__(self) -> None:
        if self.period and (self.period not in PERIODS or not self.period_columns):
            raise InvalidInputError(
                f"a period is one of {', '.join(PERIODS)} and needs its columns"
            )
        if self.flag_prefix and not self.period:
            raise InvalidInputError("a monthly flag needs a period")

    @property
    def table_label(self) -> str:
        return self.table.rpartition(".")[2].upper()

    def _numbers(self) -> list[Column]:
        return [named(name).try_cast("int") for name in self.period_columns]

    def year(self) -> Column:
        """Return the row's year, or null. Dates are only checked for an MMdd between 0101 and 1231."""
        first, *rest = (number.cast("bigint") for number in self._numbers())
        if self.period == "calendar":
            return first
        if self.period == "business":
            year_month = first * 100 + rest[0] if rest else first
            return F.floor((year_month - 12) / 100) + 1
        century = 2000 if self.period == "short_date" else 0
        return F.when(
            (first % 10000).between(101, 1231), F.floor(first / 10000) + century
        )

    def _year_and_month(self) -> Column:
        first, *rest = (number.cast("string") for number in self._numbers())
        if rest:
            return F.concat(first.substr(3, 2), F.lpad(rest[0], 2, "0"))
        if self.period == "short_date":
            return F.lpad(first, 6, "0").substr(1, 4)
        return first.substr(3, 4)

    def partition_flag(self) -> Column:
        if self.flag_prefix:
            return F.concat(F.lit(self.flag_prefix), self._year_and_month())
        return F.lit(self.table_label)

    def covers(self) -> Column:
        """Return a predicate that matches the rows to export."""
        first_year, last_year = self.years
        predicate = F.lit(True)
        if self.branch_column:
            predicate &= named(self.branch_column).isin(BRANCH_CODES)
        if self.period == "date":
            # Redundant with the year filter, but this form can be pushed down to skip whole files.
            predicate &= self._numbers()[0].between(
                first_year * 10000, last_year * 10000 + 1231
            )
        if self.period:
            predicate &= self.year().between(first_year, last_year)
        return predicate

    def file_name(self, year: Column | None = None) -> Column:
        """Return the file name for an exported row. ``year`` overrides the row's own year."""
        tag = F.lit(ALL_BRANCHES)
        suffix = F.lit(f"_{self.table_label}.txt")
        if self.branch_column:
            branch = named(self.branch_column)
            tag = build_branch_case(lambda b: branch == b.code, lambda b: b.tag.upper())
        if not self.period:
            return F.concat(F.lit(self.prefix), tag, suffix)
        year = self.year() if year is None else year
        closed_year_name = F.concat(
            F.lit(CLOSED_YEAR), tag, year.cast("string").substr(3, 2), suffix
        )
        current_year_name = F.concat(F.lit(CURRENT_YEAR), tag, suffix)
        return F.when(year == self.years[-1], current_year_name).otherwise(
            closed_year_name
        )

    def file_names(self) -> list[str]:
        """Return every name that :meth:`file_name` can produce."""
        tags = (
            [b.tag.upper() for b in BRANCHES] if self.branch_column else [ALL_BRANCHES]
        )
        name_parts = [(self.prefix, "")]
        if self.period:
            closed_year_parts = (
                (CLOSED_YEAR, str(year)[2:4]) for year in range(*self.years)
            )
            name_parts = [*closed_year_parts, (CURRENT_YEAR, "")]
        return [
            f"{prefix}{tag}{yy}_{self.table_label}.txt"
            for prefix, yy in name_parts
            for tag in tags
        ]

    def lines(self, df: DataFrame) -> DataFrame:
        """Return the rows to export as ``file_name``, ``seq_no`` and pipe-delimited ``line_text``."""
        fields = exclude_seq_no(df.schema)
        last_col = fields[-1].name
        overrides = (
            {last_col: self.partition_flag()}
            if last_col.lower() == "partition_flag"
            else {}
        )
        has_seq_no = len(fields) < len(df.columns)
        return df.filter(self.covers()).select(
            self.file_name().alias("file_name"),
            (F.col(SEQUENCE_COLUMN) if has_seq_no else F.lit(None))
            .cast("bigint")
            .alias("seq_no"),
            format_pipe_line(fields, overrides).alias("line_text"),
        )
