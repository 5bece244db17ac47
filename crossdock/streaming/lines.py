"""Streaming jobs that ingest raw text lines into the landing table and export them as text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.errors import InvalidInputError
from crossdock.functions.cells import COMMA, TAB, get_cell, split_cells
from crossdock.functions.text import split_into_chunks
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import materialize_unless_small
from crossdock.plans.context import Source, open_job, require_disjoint_paths
from crossdock.plans.files.landing import report_skipped_files, decode_lines
from crossdock.sinks.outputs import Outputs
from crossdock.sources.parquet import create_file_stream_reader
from crossdock.sources.schemas import LANDING_SCHEMAS
from crossdock.sources.text_files import DeliveryTree, number_lines, with_file_split
from crossdock.streaming.runner import (
    BATCH_COLUMN,
    StreamOptions,
    run_batches,
    store_batch,
)


def land_work_stream(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    charset: str = "utf-8",
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Watch a directory tree and append each new text file to ``work_lines`` in ``output``.

    Files must appear atomically, for example by being renamed into the directory. In-progress files
    may use a '_' or '.' prefix. Files that still have that prefix when the job ends, or are empty,
    are listed in ``landing_report``.
    """
    storage.require_folder(spark, source, "the input")
    root = storage.qualify_path(spark, source)
    outputs = Outputs(spark, output)
    require_disjoint_paths(root, outputs.folder)
    file_stream = create_file_stream_reader(spark, options.files_per_batch).text(root)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = decode_lines(number_lines(batch_df, root), charset)
        outputs.tables.append_once("work_lines", lines, f"batch-{batch_id}")

    run_batches(
        with_file_split(file_stream), outputs, "work_lines", write_batch, options
    )
    source_tree = DeliveryTree(spark, source)
    source_tree.mark(F.when(F.col("is_hidden"), "hidden"))
    report_skipped_files(outputs, "work_lines", source_tree)
    return outputs.read_table("work_lines", LANDING_SCHEMAS["work_lines"])


def _stream_to_text(
    lines: DataFrame,
    outputs: Outputs,
    name: str,
    text_column: str,
    options: StreamOptions,
    filter_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Filter and store each micro-batch, and write its ``text_column`` to a text file."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = store_batch(
            outputs, f"{name}_rows", filter_batch(batch_df), batch_id
        )
        outputs.write_text(
            f"{name}/{BATCH_COLUMN}={batch_id}", stored_df, lines=text_column
        )

    run_batches(lines, outputs, name, write_batch, options)
    return outputs.read_tables(f"{name}_rows", lines.schema)


def address_chunk_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    width: int = 14,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Split address lines into comma-separated chunks that fit the new system's address fields."""
    if width < 1:
        raise InvalidInputError("a piece has at least one character")
    inputs, outputs = open_job(spark, source, output)
    lines = inputs.work_stream("address", files_per_batch=options.files_per_batch)
    chunked = lines.withColumn("pieces", split_into_chunks("line_text", width)).select(
        "file_name",
        "line_no",
        F.array_join("pieces", COMMA).alias("chunked_text"),
        F.size("pieces").alias("piece_count"),
    )
    return _stream_to_text(chunked, outputs, "address_chunks", "chunked_text", options)


def key_difference_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    new_folder: str = "arrival_new",
    old_folder: str = "arrival_old",
    key_cells: Sequence[int] = (1, 2, 3),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Emit the lines of the new files whose key does not appear in the old files.

    Each micro-batch is anti-joined against all old lines present when the job started, so the
    arrival order of new lines doesn't matter.
    """
    inputs, outputs = open_job(spark, source, output)
    cells = split_cells("line_text", TAB)
    join_key = F.concat_ws(TAB, *(get_cell(cells, index) for index in key_cells)).alias(
        "key"
    )
    old_keys = materialize_unless_small(
        inputs.work_folder(old_folder).select(join_key).distinct()
    )
    new_lines = inputs.work_stream(
        new_folder, files_per_batch=options.files_per_batch
    ).drop("folder")

    def exclude_old_keys(batch_df: DataFrame) -> DataFrame:
        return skew_join(
            batch_df.select("*", join_key), old_keys, ["key"], "left_anti"
        ).drop("key")

    return _stream_to_text(
        new_lines, outputs, "key_difference", "line_text", options, exclude_old_keys
    )
