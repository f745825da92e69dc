"""Test weight of evidence (WoE) on worked examples, and approximate bins against a NumPy reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators import evidence, small
from payrisk.operators.small import create_local_df
from payrisk.plans.evidence import approx_woe_bins
from payrisk.plans.splits_sql import INVOICE_OUTCOMES
from tests.compare import assert_same_rows, assert_within_rank_error, run_sql


def test_woe_table_with_single_class_category_and_string_target(spark):
    counts = {
        ("A", "paid"): 4,
        ("A", "late"): 1,
        ("B", "paid"): 2,
        ("B", "late"): 3,
        ("C", "early"): 2,
    }
    rows = [row for row, count in counts.items() for _ in range(count)] + [
        (None, "late"),
        ("A", None),
    ]
    woe_df = evidence.build_woe_table(
        create_local_df(spark, rows, "kind string, outcome string"),
        ["kind"],
        "outcome",
        "late",
    )
    assert_same_rows(
        evidence.round_measures(evidence.with_total_rows(woe_df), 6).select(
            "category", "n_obs", "bad_row_pct", "woe", "iv"
        ),
        [
            ("A", 5, 20.0, 0.693147, 0.173287),
            ("B", 5, 60.0, -1.098612, 0.549306),
            ("C", 2, 0.0, 19.336971, 4.834243),
            ("total", 12, 33.333333, None, 5.556836),
        ],
    )


def test_only_numeric_features_are_binned_and_upper_edges_are_inclusive(spark):
    df = create_local_df(
        spark,
        [(x, "same", x % 2) for x in range(1, 6)],
        "x int, kind string, label int",
    )
    assert_same_rows(
        evidence.build_woe_table(df, ["x", "kind"], bins=2).select(
            "feature", "category", "bin_lo", "bin_hi", "n_obs"
        ),
        [
            ("x", None, 1.0, 3.0, 3),
            ("x", None, 3.0, 5.0, 2),
            ("kind", "same", None, None, 5),
        ],
    )


def test_frequent_categories_and_other_features_are_broadcast_despite_long_tail(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(small, "MAX_BROADCAST_BYTES", 1_000)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    domain_expr = "CASE id % 3 WHEN 0 THEN 'common' WHEN 1 THEN concat('rare', id DIV 6) END AS domain"
    df = spark.range(3_000).selectExpr(
        "id", domain_expr, "string(id % 2) AS size", "int(id % 5 = 0) AS label"
    )
    woe_df = evidence.build_woe_table(df, ["size", "domain"])
    encoded_df = evidence.with_woe(df, woe_df, ["size", "domain"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("SortMergeJoin")
        == 1
    )
    rows = encoded_df.collect()
    woe_by_category = {row.category: row.woe for row in woe_df.collect()}
    assert len(rows) == 3_000 and max(Counter(row.task for row in rows).values()) < 500
    assert all(
        (row.size_woe, row.domain_woe)
        == (woe_by_category[row.size], woe_by_category.get(row.domain, 0))
        for row in rows
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_woe_bins_are_exact_given_their_edges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, outcomes = run_sql(
        f"SELECT amount, label FROM ({INVOICE_OUTCOMES}) WHERE amount IS NOT NULL",
        data_dir,
    )
    amounts, labels = np.array(outcomes).T
    rows = sorted(approx_woe_bins(spark, data_dir).collect())
    edges = np.array([row.bin_hi for row in rows])
    assert edges[-1] == amounts.max()
    cumulative_counts = np.searchsorted(np.sort(amounts), edges, side="right")
    for q in np.arange(1, 8) / 8:
        assert_within_rank_error(
            amounts, edges[cumulative_counts >= (q - 0.001) * len(amounts) - 1][0], q
        )

    bin_indices = np.searchsorted(edges, amounts)
    n_good = np.bincount(bin_indices, 1 - labels)
    n_bad = np.bincount(bin_indices, labels)
    good_dist = n_good / (n_good.sum() + 1e-9)
    bad_dist = n_bad / (n_bad.sum() + 1e-9)
    woe = np.log((good_dist + 1e-9) / (bad_dist + 1e-9))
    assert_same_rows(
        rows,
        zip(
            range(len(edges)),
            edges,
            n_good.astype(int),
            n_bad.astype(int),
            woe,
            (good_dist - bad_dist) * woe,
        ),
    )


def test_approx_woe_bins_are_empty_for_empty_input(spark, empty_dir):
    assert approx_woe_bins(spark, empty_dir).collect() == []
