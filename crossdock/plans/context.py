"""Common job setup: open and validate the input and output locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crossdock import storage
from crossdock.errors import InvalidInputError
from crossdock.sinks.outputs import Outputs
from crossdock.sources.database import is_jdbc_url
from crossdock.sources.inputs import Inputs, TableStore

# A folder of Parquet tables, a JDBC URL, or an already opened source of either kind.
Source = str | TableStore | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(spark, source)


def open_job(
    spark: SparkSession, source: Source, output: str | None
) -> tuple[Inputs, Outputs]:
    """Open a job's inputs and outputs, which must not overlap so the job can't overwrite its source.

    Without ``output`` the job is a dry run: it executes in full, but writes to a temporary folder
    that is removed when the Spark application ends.
    """
    inputs = open_inputs(spark, source)
    if output is None:
        return inputs, Outputs(spark, storage.new_scratch_path(spark, "trial"))
    if not output or is_jdbc_url(output):
        raise InvalidInputError("the output must be a folder")
    if storage.exists(spark, output):
        storage.require_folder(spark, output, "the output")
    outputs = Outputs(spark, output)
    require_disjoint_paths(inputs.store.location, outputs.folder)
    return inputs, outputs


def require_disjoint_paths(source: str, output: str) -> None:
    shorter, longer = sorted(
        (source.rstrip("/") + "/", output.rstrip("/") + "/"), key=len
    )
    if longer.startswith(shorter):
        raise InvalidInputError(
            "the output must not be the source, lie in it or contain it"
        )
