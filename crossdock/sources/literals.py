"""Small DataFrames built from a job's configuration values."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossdock.sources.schemas import as_struct


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows.

    Passing the rows as an Arrow table embeds them in the query plan, so the optimizer knows their
    size and no Python worker is started to read them.
    """
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
