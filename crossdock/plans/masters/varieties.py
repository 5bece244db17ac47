"""Build the variety master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.cells import (
    COMMA,
    TAB,
    get_cell,
    filled_cells,
    get_first_cell,
    split_cells,
)
from crossdock.functions.text import non_empty, remove_full_width_spaces
from crossdock.operators.joins import look_up
from crossdock.plans.context import Source, open_job

NO_ITEM = "0"


def variety_master_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    variety_file: str = "master/M63F.csv",
    item_file: str = "master/M05F.csv",
) -> DataFrame:
    """Left join varieties to the items that reference them, using item 0 for unmatched varieties.

    An item's variety code is its second-to-last cell, ignoring trailing empty cells.
    """
    inputs, outputs = open_job(spark, source, output)
    varieties = inputs.host_file(variety_file).select(
        "line_no",
        get_first_cell("line_text", COMMA).alias("variety_code"),
        remove_full_width_spaces(get_cell(split_cells("line_text", COMMA), 1)).alias(
            "variety_name"
        ),
    )
    item_variety_code = F.try_element_at(filled_cells("line_text", COMMA), F.lit(-2))
    joined_df = look_up(
        varieties,
        [non_empty(F.col("variety_code"))],
        inputs.host_file(item_file),
        [F.coalesce(item_variety_code, "line_text")],
        item_code=get_first_cell("line_text", COMMA),
    ).fillna(NO_ITEM, "item_code")

    variety_code, variety_name, item_code = map(
        F.col, ("variety_code", "variety_name", "item_code")
    )
    layout = (variety_code, variety_name, "", item_code, "0", "", "", "0")
    result_df = joined_df.withColumn("line_text", F.concat_ws(TAB, *map(F.lit, layout)))
    outputs.write_text("variety_master", result_df, varieties="line_text")
    return result_df
