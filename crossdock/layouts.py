"""Table layouts: target table schemas and the role of each column."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEQUENCE_COLUMN = "seq_no"
SEQUENCE_KEYWORD = "レコード"
FILE_NAME_COLUMN = "file_name"

# Audit columns that the new system adds to its tables.
AUDIT_COLUMNS = (
    "insert_user_id",
    "insert_job_id",
    "insert_pro_id",
    "insert_sys_date",
    "upd_user_id",
    "upd_job_id",
    "upd_pro_id",
    "upd_sys_date",
    "partition_flag",
)

MAX_PRECISION = 38

_SIMPLE_TYPES = {
    "text": StringType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "timestamp": TimestampNTZType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """Definition of a target table column.

    ``kind`` is 'text', 'integer', 'bigint', 'numeric' or 'timestamp'. ``width`` is the number of
    characters that the column occupies in a fixed-width file.
    """

    name: str
    kind: str = "text"
    precision: int = MAX_PRECISION
    scale: int = 0
    max_length: int | None = None
    width: int = 0
    position: int = 0

    @property
    def key(self) -> str:
        """The lowercased name, for case-insensitive comparison."""
        return self.name.lower()

    @property
    def data_type(self) -> DataType:
        if self.kind == "numeric":
            return DecimalType(self.precision, self.scale)
        return _SIMPLE_TYPES[self.kind]


def text_columns(*names: str) -> list[ColumnSpec]:
    return [ColumnSpec(name) for name in names]


def numeric_columns(precision: int, scale: int, *names: str) -> list[ColumnSpec]:
    return [ColumnSpec(name, "numeric", precision, scale) for name in names]


@dataclass(frozen=True)
class TableSpec:
    """The ordered columns of a table. Specs with the same columns compare equal."""

    columns: tuple[ColumnSpec, ...]

    @classmethod
    def of(cls, *columns: ColumnSpec) -> TableSpec:
        return cls(columns)

    @classmethod
    def from_schema(cls, schema: StructType) -> TableSpec:
        """Build a spec from a Spark schema. Types that no loader supports are treated as text."""
        kind_by_type = {data_type: kind for kind, data_type in _SIMPLE_TYPES.items()}
        return cls(
            tuple(
                (
                    ColumnSpec(
                        f.name, "numeric", f.dataType.precision, f.dataType.scale
                    )
                    if isinstance(f.dataType, DecimalType)
                    else ColumnSpec(f.name, kind_by_type.get(f.dataType, "text"))
                )
                for f in schema
            )
        )

    @property
    def has_sequence(self) -> bool:
        return bool(self.columns) and is_sequence_column(self.columns[0].name)

    @property
    def records_file_name(self) -> bool:
        return any(column.key == FILE_NAME_COLUMN for column in self.columns)

    @property
    def cell_columns(self) -> tuple[ColumnSpec, ...]:
        """The columns that a line's cells map to, in order: all except the sequence column."""
        return self.columns[1:] if self.has_sequence else self.columns

    @property
    def names(self) -> list[str]:
        """The stored column names. Spark is case-insensitive, so duplicates get a numeric suffix."""
        unique_names: dict[str, str] = {}
        for position, column in enumerate(self.columns, start=1):
            name = column.name
            while name.lower() in unique_names:
                name = f"{name}_{position}"
            unique_names[name.lower()] = name
        return list(unique_names.values())

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, c.data_type)
                for name, c in zip(self.names, self.columns)
            ]
        )

    @property
    def digest(self) -> str:
        """A short, stable hash of the stored schema."""
        return hashlib.sha256(self.schema.simpleString().encode()).hexdigest()[:12]


def is_sequence_column(name: str) -> bool:
    """Check whether the name of a table's first column identifies it as a row sequence number."""
    return name.lower() == SEQUENCE_COLUMN or SEQUENCE_KEYWORD in name


def find_sequence_column(names: list[str]) -> str | None:
    return names[0] if names and is_sequence_column(names[0]) else None


def get_business_columns(names: list[str]) -> list[str]:
    """Return all column names except the sequence and audit columns."""
    sequence_column = find_sequence_column(names)
    return [
        name
        for name in names
        if name != sequence_column and name.lower() not in AUDIT_COLUMNS
    ]


def exclude_seq_no(fields: Iterable[StructField]) -> list[StructField]:
    """Return the fields to transfer between systems. Each database generates its own ``seq_no``."""
    return [field for field in fields if field.name.lower() != SEQUENCE_COLUMN]
