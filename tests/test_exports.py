"""Tests for file exports and table transfers to another folder or through a database."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from crossdock.plans.exports import slices
from crossdock.plans.exports.rules import ExportRule
from crossdock.plans.files.landing import land_catalog
from crossdock.plans.loads.declared_loads import snapshot_replace_load
from crossdock.plans.reconcile.comparisons import table_compare, table_compare_multiset
from crossdock.sources.literals import create_local_df
from tests.support.tables import (
    assert_same_rows,
    host_file,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.mark.parametrize(
    ("period", "inside", "outside", "flag"),
    [
        ("short_date", "221231", "211231", "X2212"),
        ("business", "202112", "202111", "X2112"),
    ],
)
def test_rule_filters_by_period_in_single_string_column(
    spark, period, inside, outside, flag
):
    rows = [("34", inside, "old"), ("34", outside, "old"), ("34", "?", "old")]
    df = create_local_df(
        spark, rows, "branch_code string, p string, PARTITION_FLAG string"
    )
    rule = ExportRule("s.t", period=period, period_columns=["p"], flag_prefix="X")
    assert_same_rows(rule.lines(df), [("WORFUN22_T.txt", None, f"34|{inside}|{flag}")])


@pytest.mark.parametrize(
    ("example", "files"), [("history", 7 * 5 * 4), ("branch", 10 * 5 + 4)]
)
def test_example_rules_produce_one_file_per_slice(spark, example, files):
    rule_configs = json.loads(
        Path(EXAMPLES_DIR, f"host_{example}_rules.json").read_text()
    )
    period_templates = {
        "date": "20{}0615",
        "short_date": "{}0615",
        "calendar": "20{}",
        "business": "20{}06",
    }
    file_names = set()
    for rule in (ExportRule(**config) for config in rule_configs):
        rows = [
            (branch, int(period_templates.get(rule.period, "0").format(year)), 6)
            for branch in (21, 22, 23, 34, 35)
            for year in range(21, 27)
        ]
        columns = (rule.branch_column or "branch", *rule.period_columns)
        df = create_local_df(spark, rows, ", ".join(f"{name} int" for name in columns))
        file_names |= {row.file_name for row in rule.lines(df).collect()}
    assert len(file_names) == files
