"""Configuration of the two tables to compare."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crossdock.plans.context import open_inputs
from crossdock.sources.inputs import Inputs
from crossdock.sources.schemas import NEW_LEDGER, OLD_LEDGER


@dataclass(frozen=True)
class TablePair:
    """The old and new tables of a comparison. Defaults to the ledger and its copy.

    If ``old_table`` is set, ``new_table`` defaults to the same name. The new table is read from
    ``new_source`` (a folder or a JDBC URL) if given, otherwise from the job's source.
    """

    old_table: str | None = None
    new_table: str | None = None
    new_source: str | None = None

    @property
    def old_name(self) -> str:
        return self.old_table or OLD_LEDGER

    @property
    def new_name(self) -> str:
        return self.new_table or self.old_table or NEW_LEDGER

    def read(self, inputs: Inputs) -> list[DataFrame]:
        old_name, new_name = self.old_name, self.new_name
        if self.new_source is None:
            return inputs.tables(old_name, new_name)
        return [
            inputs.table(old_name),
            open_inputs(inputs.spark, self.new_source).table(new_name),
        ]
