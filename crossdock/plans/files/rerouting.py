"""Reroute sales records between branch files for shippers that changed branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossdock.functions.cells import COMMA, get_first_cell
from crossdock.functions.numbers import plain_code
from crossdock.functions.render import format_tab_line
from crossdock.functions.text import decoded, is_eof_marker
from crossdock.operators.joins import look_up
from crossdock.operators.sequence import number_in_order
from crossdock.plans.context import Source, open_job
from crossdock.session import run_concurrently
from crossdock.sinks.text import HOST_TEXT, add_empty_files, write_lines
from crossdock.sources.manifest import (
    HOST_FILE_KEY,
    read_entries,
    filter_to_entry_range,
)
from crossdock.storage import materialize


def _entry_struct() -> Column:
    return F.struct("entry_no", "file_name")


def pair_entries(entries: DataFrame, files: DataFrame, from_type: str) -> DataFrame:
    """Pair the n-th manifest entry of type ``from_type`` with the n-th entry of the other type.

    ``gives`` is true for source entries, and ``taker`` holds the target entry's number and file
    name. ``problem`` is null if the entry is paired and both files exist.
    """
    is_source = F.col("type_code") == from_type
    ranked = number_in_order(entries, ["type_code"], "entry_no", "pair_no").join(
        files.withColumn("exists", F.lit(True)), HOST_FILE_KEY, "left"
    )

    def over_pair_window(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("pair_no"))

    skip_reason = (
        F.when(over_pair_window(F.count("*")) < 2, "no partner entry")
        .when(F.isnull("exists"), "no file")
        .when(over_pair_window(F.count("exists")) < 2, "the partner has no file")
    )
    return ranked.select(
        "entry_no",
        *HOST_FILE_KEY,
        is_source.alias("gives"),
        over_pair_window(F.max(F.when(~is_source, _entry_struct()))).alias("taker"),
        skip_reason.alias("problem"),
    )


def branch_file_reroute(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    from_type: str = "R052F",
    to_type: str = "R052Z",
    code_list: str = "route_codes",
    keep_end_marks: bool = False,
) -> DataFrame:
    """Move the listed shippers' lines from each source file to the end of its paired target file.

    Both files of each pair are rewritten in the host format, even if empty. Each is written to a
    folder named after its entry number, since file names are not unique. Unpaired entries and
    entries without a file are reported. Returns every line with its output file.
    """
    inputs, outputs = open_job(spark, source, output)
    is_source_or_target = F.col("type_code").isin(from_type.upper(), to_type.upper())
    entries = read_entries(inputs.table("job_manifest")).filter(is_source_or_target)
    host_lines = filter_to_entry_range(inputs.table("host_lines"), entries)
    files = host_lines.select(*HOST_FILE_KEY).distinct()
    paired = materialize(pair_entries(entries, files, from_type.upper()), "pairs")

    lines = (
        host_lines
        if keep_end_marks
        else host_lines.filter(~is_eof_marker("line_bytes"))
    )
    valid_entries = paired.filter(F.isnull("problem"))
    lookup_cols = {name: name for name in ("entry_no", "gives", "taker")}
    lines = look_up(
        lines, HOST_FILE_KEY, valid_entries, HOST_FILE_KEY, "inner", **lookup_cols
    )
    lines = lines.withColumn("line_text", decoded("line_bytes")).drop(
        "folder", "line_bytes"
    )
    codes = (
        inputs.work_folder(code_list)
        .select(plain_code("line_text").alias("code"))
        .distinct()
    )
    shipper_code = F.when(
        F.col("gives"), plain_code(get_first_cell("line_text", COMMA))
    )
    is_rerouted = F.isnotnull("listed")
    rows = look_up(lines, [shipper_code], codes, ["code"], listed="code").select(
        "entry_no",
        "line_no",
        F.when(is_rerouted, F.col("taker")).otherwise(_entry_struct()).alias("out"),
        is_rerouted.alias("moved"),
        "line_text",
    )
    # Sorting the output scans its input twice, so materialize to avoid recomputing the joins.
    rows = materialize(rows, "rerouted")

    def write_files() -> None:
        def get_path_columns(entry: Column) -> dict[str, Column]:
            return {"folder": entry["entry_no"], "file_name": entry["file_name"]}

        folder = outputs.path("rerouted_files")
        content = HOST_TEXT.encoded(F.col("line_text"))
        output_lines = rows.withColumns(
            {**get_path_columns(F.col("out")), "line_bytes": content}
        )
        write_lines(
            output_lines,
            folder,
            HOST_TEXT.line_end,
            HOST_FILE_KEY,
            ["moved", "line_no"],
        )
        expected = valid_entries.withColumns(get_path_columns(_entry_struct()))
        empty_files = expected.join(
            output_lines.select("folder").distinct(), "folder", "left_anti"
        )
        add_empty_files(empty_files.select(*HOST_FILE_KEY), folder)

    def write_report() -> None:
        line = format_tab_line(
            F.col("entry_no").cast("string"), *HOST_FILE_KEY, "problem"
        )
        outputs.write_text(
            "reroute_report", paired.dropna(subset="problem"), skipped=line
        )

    run_concurrently(spark, write_files, write_report)
    return rows.withColumn("out", F.col("out.file_name")).withColumnRenamed(
        "out", "out_file"
    )
