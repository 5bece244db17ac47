"""Enrich the shipper master with group, municipality and payment codes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions.branches import tag_branch
from crossdock.functions.cells import (
    COMMA,
    TAB,
    get_cell,
    filled_cells,
    get_first_cell,
    get_last_nonempty_cell,
    pad_cells,
    splice_cells,
)
from crossdock.functions.numbers import plain_code
from crossdock.functions.render import format_line_with_location, format_tab_line
from crossdock.functions.text import non_empty, trimmed
from crossdock.operators.joins import look_up, skew_join
from crossdock.operators.partitions import materialize_unless_small
from crossdock.operators.patterns import find_longest_match
from crossdock.operators.sheets import sheet_body, sheet_rows
from crossdock.plans.codes.recoding import SHIPPER
from crossdock.plans.context import Source, open_inputs, open_job
from crossdock.session import run_concurrently
from crossdock.sources.inputs import Inputs
from crossdock.storage import materialize

logger = logging.getLogger(__name__)

# Cell indexes in a shipper master line.
RECORD = 0
CODE = 5
POSTCODE = 9
PAYMENT_CODE = 41
GROUP_CODE = 50
PREFECTURE = 68
TOWN = 69

NO_GROUP = "9999999"
NO_MUNICIPALITY = "0"

# 1-based position of the payment flag in the terms file's flag string, which must extend past it,
# and the mapping from each flag to its collecting shipper's old code.
FLAG_POSITION = 21
COLLECTORS = {"6": "1286", "7": "1287"}


def _read_shipper_lines(inputs: Inputs) -> DataFrame:
    lines = inputs.work_folder("shipper")
    return lines.select(
        "file_name", "line_no", filled_cells("line_text", TAB).alias("cells")
    )


def shipper_group_code_default(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replace placeholder group codes with the shipper's own code.

    Lines too short to contain a group code are left unchanged and reported.
    """
    inputs, outputs = open_job(spark, source, output)
    defaulted_cells = splice_cells("cells", GROUP_CODE, get_cell("cells", CODE))
    result_df = (
        _read_shipper_lines(inputs)
        .withColumn("replaced", get_cell("cells", GROUP_CODE) == NO_GROUP)
        .withColumn(
            "cells",
            F.when(F.col("replaced"), defaulted_cells).otherwise(F.col("cells")),
        )
        .withColumn("group_code", get_cell("cells", GROUP_CODE))
        .withColumn("line_text", F.array_join("cells", TAB))
    )
    short_line = F.when(
        F.size("cells") <= GROUP_CODE, format_line_with_location("line_text")
    )
    outputs.write_text(
        "shipper_groups", result_df, shippers="line_text", short_lines=short_line
    )
    return result_df.drop("cells")


def match_places(inputs: Inputs) -> DataFrame:
    """Join each postal sheet row to the municipality rule with the longest match in its place name."""
    cells = sheet_body(inputs.table("sheet_cells"), ["postal"], first_row=2)
    columns = {"postcode": "B", "place_name": "I"}
    places = sheet_rows(
        cells.filter(F.col("col_letters").isin(*columns.values())), columns
    )
    rules = inputs.table("place_rules")
    longest_matches = find_longest_match(
        places, "place_name", rules, "name_regex", "rule_no"
    )
    return skew_join(
        places, materialize_unless_small(longest_matches), ["place_name"]
    ).select(
        "workbook",
        "row_no",
        "postcode",
        "place_name",
        "rule_no",
        plain_code("prefecture_code").alias("prefecture_code"),
        "town_code",
        "matched_text",
        F.length("matched_text").alias("match_length"),
    )


def place_longest_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return the longest-matching municipality rule and the matched text for each place name."""
    return match_places(open_inputs(spark, source))


def shipper_municipality_fill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Populate each shipper's prefecture and town codes from its postcode's place name.

    If a postcode has several places, the matching rule with the lowest ``rule_no`` is used. The
    postcode lookup table is written as a second output.
    """
    inputs, outputs = open_job(spark, source, output)
    code_columns = {name: F.col(name) for name in ("prefecture_code", "town_code")}
    postcodes = materialize(
        match_places(inputs)
        .groupBy("postcode")
        .agg(F.min_by(F.struct(*code_columns), "rule_no").alias("codes"))
        .select("postcode", "codes.*")
        .fillna(NO_MUNICIPALITY),
        "postcodes",
    )
    postcode = non_empty(trimmed(get_cell("cells", POSTCODE)))
    updated_cells = splice_cells(
        pad_cells("cells", TOWN + 1), PREFECTURE, *code_columns.values(), drop=2
    )
    result_df = (
        look_up(
            _read_shipper_lines(inputs),
            [postcode],
            postcodes,
            ["postcode"],
            **code_columns,
        )
        .fillna(NO_MUNICIPALITY, list(code_columns))
        .select(
            "file_name",
            "line_no",
            *code_columns,
            F.array_join(updated_cells, TAB).alias("line_text"),
        )
    )
    run_concurrently(
        spark,
        lambda: outputs.write_text(
            "shipper_municipalities", result_df, shippers="line_text"
        ),
        lambda: outputs.write_text(
            "postcodes", postcodes, codes=format_tab_line("postcode", *code_columns)
        ),
    )
    return result_df


def _collector_codes(shipper_map: DataFrame) -> dict[str, str]:
    """Return the new code for each flag whose collecting shipper is mapped exactly once."""
    collector_map = (
        shipper_map.filter(F.col("old_code").isin(*COLLECTORS.values()))
        .groupBy("old_code")
        .agg(F.when(F.count("*") == 1, F.min("new_code")))
    )
    new_codes = dict(collector_map.collect())
    return {
        flag: new_codes[old_code]
        for flag, old_code in COLLECTORS.items()
        if new_codes.get(old_code)
    }


def shipper_payment_code_derive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    branch: str = "34",
    terms_file: str = "master/M28F.csv",
) -> DataFrame:
    """Derive each shipper's payment code from the payment flag in the terms file.

    The flag identifies the collecting shipper it is paid through. Unflagged shippers keep their
    payment code. Unless both collecting shippers are mapped exactly once, no rows are written or
    returned. Flagged shippers missing from the mapping are reported.
    """
    inputs, outputs = open_job(spark, source, output)
    shipper_map = inputs.code_map(SHIPPER).filter(F.col("branch_code") == branch)
    flags = get_last_nonempty_cell("line_text", COMMA)
    terms = (
        inputs.host_file(terms_file)
        .withColumn(
            "flag",
            F.when(F.length(flags) > FLAG_POSITION, flags.substr(FLAG_POSITION, 1)),
        )
        .filter(F.col("flag").isin(*COLLECTORS))
        .select(
            "file_name",
            "line_no",
            "flag",
            get_first_cell("line_text", COMMA).alias("old_code"),
        )
    )
    terms = look_up(
        terms, [plain_code("old_code")], shipper_map, ["old_code"], code="new_code"
    )
    collector_codes, flagged_df = run_concurrently(
        spark,
        lambda: _collector_codes(shipper_map),
        lambda: materialize(terms, "flagged"),
    )

    shippers = (
        _read_shipper_lines(inputs)
        .filter(tag_branch("file_name") == branch)
        .select(
            "file_name",
            "line_no",
            get_cell("cells", RECORD).alias("record_no"),
            get_cell("cells", CODE).alias("shipper_code"),
            get_cell("cells", PAYMENT_CODE).alias("payment_code"),
        )
    )
    code_overrides = (
        F.when(F.col("flag") == flag, code) for flag, code in collector_codes.items()
    )
    result_df = look_up(
        shippers, ["shipper_code"], flagged_df, ["code"], flag="flag"
    ).withColumn("payment_code", F.coalesce(*code_overrides, "payment_code"))
    if collector_codes.keys() != COLLECTORS.keys():
        message = f"shippers {' and '.join(COLLECTORS.values())} must each be mapped exactly once"
        if inputs.require_rows:
            raise InvalidInputError(message)
        logger.warning("%s; nothing was written", message)
        return result_df.limit(0)

    line = format_tab_line("record_no", "shipper_code", "payment_code")
    unmapped_line = F.when(
        F.isnull("code"), format_line_with_location("old_code", "flag")
    )
    run_concurrently(
        spark,
        lambda: outputs.write_text("shipper_payments", result_df, shippers=line),
        lambda: outputs.write_text(
            "shipper_payments_report", flagged_df, unmapped=unmapped_line
        ),
    )
    return result_df
