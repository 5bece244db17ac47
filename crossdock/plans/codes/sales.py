"""End-to-end sale slip pipeline: load host files, remap codes, export and reconcile line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.errors import ReconciliationError
from crossdock.functions.branches import letter_to_branch_code
from crossdock.functions.numbers import exact_sum
from crossdock.functions.render import format_pipe_line, format_tab_line
from crossdock.plans.codes.recoding import SHIPPER, new_codes, with_new_code
from crossdock.plans.context import Source, open_job
from crossdock.plans.loads.declared_loads import SALE_SLIP
from crossdock.plans.loads.loader import HostLoader, LoadOptions
from crossdock.plans.loads.shapes import ParseSpec, LineFormat
from crossdock.session import run_concurrently
from crossdock.sources.manifest import PLAIN_JOB, is_job


def sales_migration_end_to_end(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the host's sale slips, remap their shipper codes, and export them by branch and year.

    Rows are written to ``sales``, split by whether the shipper is mapped. Line breaks within a
    cell are exported as spaces, and the affected rows are reported. The job fails if the exported
    line count differs from the input line count. Returns control totals per branch, year and new
    shipper code.
    """
    inputs, outputs = open_job(spark, source, output)
    loader = HostLoader(
        inputs, is_job(PLAIN_JOB, LineFormat.SALE_SLIPS.value), LoadOptions()
    )
    sale_date = F.col("row.sale_date")
    slips_df = (
        ParseSpec(LineFormat.SALE_SLIPS, SALE_SLIP)
        .apply(loader.numbered_lines(loader.deliveries), loader.load_time)
        .select(
            "entry_no",
            "row.*",
            letter_to_branch_code(F.substring("file_name", 4, 1)).alias("branch_code"),
            F.when(
                sale_date.rlike(r"\A\d{8}\z"), sale_date.substr(1, 4).try_cast("int")
            ).alias("sale_year"),
        )
    )
    recoded_df = with_new_code(
        slips_df, new_codes(inputs.code_map(SHIPPER), SHIPPER), SHIPPER
    )
    mapping_status = F.when(F.isnull("new_shipper_code"), "unmapped").otherwise(
        "mapped"
    )
    sales_df = outputs.write_tables(
        "sales", recoded_df.withColumn("shipper", mapping_status), "shipper"
    )
    line = format_pipe_line(recoded_df.schema)
    line_break_pattern = r"[\r\n]"

    def report_line_breaks() -> None:
        row_key = format_tab_line(
            *(F.col(name).cast("string") for name in ("entry_no", "seq_no"))
        )
        outputs.write_text(
            "sales_report",
            sales_df.filter(line.rlike(line_break_pattern)),
            line_breaks=row_key,
        )

    def export_sales() -> int:
        year = F.coalesce(F.col("sale_year").cast("string"), F.lit("UNDATED"))
        export_df = sales_df.select(
            F.concat(
                F.concat_ws("_", F.lit("SALES"), "branch_code", year), F.lit(".txt")
            ),
            F.regexp_replace(line, line_break_pattern, " "),
        )
        outputs.write_files("sales_export", export_df.toDF("file_name", "line_text"))
        return spark.read.text(outputs.path("sales_export")).count()

    _, exported_count, input_count = run_concurrently(
        spark,
        report_line_breaks,
        export_sales,
        lambda: loader.deliveries.agg(F.sum("block_rows")).first()[0] or 0,
    )
    if exported_count != input_count:
        raise ReconciliationError(
            f"{input_count} sale lines were read, but {exported_count} were exported"
        )
    return sales_df.groupBy("branch_code", "sale_year", "new_shipper_code").agg(
        F.count("*").alias("line_count"), exact_sum("amount").alias("amount")
    )
