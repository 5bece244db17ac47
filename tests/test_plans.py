"""Tests for physical plan properties that matter at scale but go unnoticed on small data."""

from __future__ import annotations

import re

import pytest

from crossdock.jobs import JOBS
from crossdock.plans.loads.loader import HostLoader, LoadOptions
from crossdock.sources.inputs import Inputs
from crossdock.sources.manifest import PLAIN_JOB, is_job


@pytest.fixture
def plan_of(configure, capsys):
    """Disable automatic broadcast joins and return a function that captures formatted plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_export_scans_each_table_once_with_filter_pushdown_and_no_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(JOBS["history_export_by_year"](spark, sample))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (2, 0)
    for pushed_filter in (
        "In(branch_code",
        "GreaterThanOrEqual(trade_date",
        "LessThanOrEqual(pay_year",
    ):
        assert pushed_filter in plan


def test_load_pushes_down_file_name_range_and_shuffles_lines_once(
    spark, sample, plan_of
):
    loader = HostLoader(Inputs(spark, sample), is_job(PLAIN_JOB, "R05"), LoadOptions())
    plan = plan_of(loader.numbered_lines(loader.deliveries))
    assert "GreaterThanOrEqual(file_name,R05" in plan
    # One shuffle for the lines and one for their index; the window adds no extra shuffle.
    assert (steps(plan, "Exchange"), steps(plan, "Window")) == (2, 1)


def test_control_totals_prune_to_five_columns_and_avoid_joins(spark, sample, plan_of):
    plan = plan_of(JOBS["control_total_reconcile"](spark, sample))
    assert [schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)] == [
        5,
        5,
    ]
    assert steps(plan, "Exchange") == 1


def assert_equi_joins_only(plan: str) -> None:
    assert steps(plan, "SortMergeJoin")
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "name", ["agent_code_pairing", "freight_item_name_suggest", "mail_master_build"]
)
def test_large_tables_use_equi_joins_without_broadcasts(spark, sample, plan_of, name):
    assert_equi_joins_only(plan_of(JOBS[name](spark, sample)))
