"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from payrisk.operators.slicing import MIN_SLICE_ROWS_SETTING
from payrisk.plans import evaluation, evidence, history, outliers, splits, tables


@pytest.fixture
def plan_of(spark, small_dir, settings):
    """Return a function that renders a query's physical plan, with auto-broadcast disabled to mimic large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return (
        lambda query: query(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "query",
    [
        tables.engineered_training_table,
        tables.scoring_table_with_history,
        history.default_recency,
        splits.time_split,
        evidence.woe_encode,
        evaluation.roc_curve,
    ],
    ids=lambda query: query.__name__,
)
def test_windows_and_joins_are_partitioned_by_slice_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all("HashAggregate(keys=[_slice" in node for node in single_partition_inputs)
    row_level_windows = re.findall(
        r"Window .*(?:invoice_id#\d+L|_w\d+#\d+) ASC.*", plan
    )
    lookup_joins = re.findall(r"SortMergeJoin \[customer_id.*LeftOuter", plan)
    assert row_level_windows + lookup_joins
    assert all("_slice" in node for node in row_level_windows + lookup_joins)


@pytest.mark.parametrize(
    "slice_rows", ["1", "1000000"], ids=["with cuts", "without cuts"]
)
def test_history_and_lookup_joins_share_one_invoice_shuffle(
    plan_of, settings, slice_rows
):
    settings({MIN_SLICE_ROWS_SETTING: slice_rows})
    plan_above_invoice_scan = plan_of(tables.engineered_training_table).partition(
        "FileScan"
    )[0]
    assert plan_above_invoice_scan.count("SortMergeJoin") == 3
    assert plan_above_invoice_scan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query, n_scans, n_shuffles, n_shuffles_of_invoices",
    [
        (tables.labelled_invoices, 2, 8, 1),
        (tables.behaviour_features, 3, 9, 2),
        (tables.engineered_training_table, 3, 10, 2),
    ],
    ids=["labelled", "behaviour", "engineered"],
)
def test_total_scan_and_shuffle_counts(
    plan_of, query, n_scans, n_shuffles, n_shuffles_of_invoices
):
    """A multi-row lookback adds a second invoice sort, which covers only customers split across slices."""
    plan = plan_of(query)
    assert len(re.findall(r"FileScan.*/invoices.parquet", plan)) == n_scans
    assert plan.count("Exchange hashpartitioning") <= n_shuffles
    assert (
        len(re.findall(r"Sort \[customer_id.*invoice_id#", plan))
        == n_shuffles_of_invoices
    )


def test_time_filter_is_pushed_down_and_unused_columns_are_pruned(plan_of):
    plan = plan_of(splits.default_rate_by_month)
    assert "PushedFilters: [Or(LessThan(ref_month" in plan
    assert (
        "ReadSchema: struct<invoice_id:bigint,ref_month:date,due_date:date,paid_date:date>"
        in plan
    )


def test_outlier_filter_is_pushed_down(plan_of):
    plan = plan_of(outliers.amount_outliers)
    assert "PushedFilters: [Or(LessThan(amount" in plan
    assert "Exchange" not in plan
