"""Tests for isolating the entries that cause a write to fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crossdock.plans.loads.failures import store_isolating_failures


def test_valid_deliveries_are_stored_despite_many_failures(spark):
    deliveries_df = spark.range(0, 60, 1, 1).selectExpr("id AS entry_no")
    line_expr = F.expr(
        "IF(entry_no % 2 = 1, raise_error(concat('bad <', entry_no, '>')), entry_no)"
    )
    stored_entries = []
    failures = store_isolating_failures(
        lambda predicate: deliveries_df.filter(predicate).select(line_expr),
        lambda lines_df: stored_entries.extend(
            entry_no for (entry_no,) in lines_df.collect()
        ),
        deliveries_df,
    )
    assert sorted(stored_entries) == list(range(0, 60, 2))
    assert sorted(failures) == list(range(1, 60, 2))
    assert all(f"bad <{entry_no}>" in reason for entry_no, reason in failures.items())


def test_write_error_unrelated_to_data_is_propagated(spark):
    deliveries_df = spark.range(3).selectExpr("id AS entry_no")
    with pytest.raises(Exception, match="disk full"):
        store_isolating_failures(
            deliveries_df.where,
            lambda lines_df: lines_df.select(F.raise_error("disk full")).collect(),
            deliveries_df,
        )
