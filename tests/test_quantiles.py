"""Check exact quantiles against NumPy and sketches against their documented error bounds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators import distributions, outliers, profiling, quantiles
from payrisk.operators.small import create_local_df
from payrisk.plans import distributions as distribution_plans
from payrisk.plans import distributions_sql, quality, quality_sql
from tests.compare import assert_same_rows, assert_within_rank_error, run_sql

PROBABILITIES = [0, 0.01, 0.25, 1 / 3, 0.5, 0.99, 1]


def test_quantiles_and_outliers_match_known_values(spark):
    df = create_local_df(
        spark, [(value,) for value in (1, 2, 3, 4, 5, 100, None)], "x int"
    )
    actual = quantiles.compute_column_quantiles(
        df, ["x"], [0.01, 0.25, 0.5, 0.75, 0.99]
    )["x"]
    assert actual.n_values == 6
    assert actual.values == pytest.approx([1.05, 2.25, 3.5, 4.75, 95.25])
    assert_same_rows(outliers.filter_outliers(df, "x"), [(100, "high")])


@pytest.mark.parametrize(
    "parts_per_cell", [8, quantiles.PARTS_PER_CELL], ids=["many scans", "two scans"]
)
def test_quantiles_of_pathological_distributions_match_numpy(
    spark, monkeypatch, parts_per_cell
):
    monkeypatch.setattr(quantiles, "PARTS_PER_CELL", parts_per_cell)
    rng = random.Random(1)
    columns = {
        "vast": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(900)
        ],
        "clustered": [1e9 + rng.random() ** 4 for _ in range(900)],
        "neighbours": [1 + rng.randrange(20) * 2**-52 for _ in range(900)],
        "tied": [
            rng.choice([0.0, -0.0, 0.0, 5.0, 5.0, rng.gauss(5, 0.01)])
            for _ in range(900)
        ],
        "constant": [0.1] * 900,
    }
    rows = [*zip(*columns.values()), [None] * 5, [float("nan")] * 5]
    df = create_local_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    for name, (n_values, values) in quantiles.compute_column_quantiles(
        df, list(columns), PROBABILITIES
    ).items():
        assert n_values == 900
        assert values == pytest.approx(
            np.quantile(columns[name], PROBABILITIES), rel=1e-12, abs=0
        ), name


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.compute_column_quantiles(spark.range(3), ["id"], [50])


def test_describe_includes_null_group_key(spark):
    rows = [(None, 1.0), (None, 1.001), (None, 1.002), (None, 1.003), ("a", None)]
    df = create_local_df(spark, rows, "grp string, x double")
    summary_df = distributions.describe(df, ["x"], by=["grp"]).select(
        "grp", "n_values", "q50"
    )
    assert_same_rows(summary_df, [(None, 4, 1.0015), ("a", 0, None)])


def test_describe_computes_quartiles_for_high_cardinality_group_key(spark):
    df = spark.range(450_000).select(
        F.least(F.expr("id DIV 3"), F.lit(100_000)).alias("grp"), "id"
    )
    summary = (
        distributions.describe(df, ["id"], by=["grp"])
        .select("grp", "q25", "q50", "q75")
        .toArrow()
    )
    groups, *quartiles = (
        column.to_numpy() for column in summary.sort_by("grp").columns
    )
    assert len(groups) == 100_001
    for actual, q in zip(quartiles, [0.25, 0.5, 0.75]):
        assert np.array_equal(
            actual, 3 * groups + q * np.where(groups < 100_000, 2, 149_999)
        )


def test_constant_feature_has_widened_histogram_single_bin_and_no_density(spark):
    df = spark.range(5).select(F.lit(3.0).alias("x"))
    non_empty_bins_df = distributions.compute_histogram(df, ["x"]).where("n_values > 0")
    assert_same_rows(non_empty_bins_df, [("x", 15, 3.0, 3 + 1 / 30, 5, 100.0)])
    assert_same_rows(
        distributions.with_quantile_bin(df, "x", 8).distinct(), [(3.0, 0, 3.0, 3.0)]
    )
    assert distributions.density_curve(df, ["x"]).isEmpty()


def test_constant_feature_has_null_correlation(spark):
    df = spark.range(100, numPartitions=7).select(
        "id", F.lit(0.1).alias("flat"), (-3 * F.col("id")).alias("falling")
    )
    actual = distributions.correlations(df, df.columns)
    assert_same_rows(
        actual,
        [
            ("flat", "id", 100, None),
            ("falling", "id", 100, -1.0),
            ("falling", "flat", 100, None),
        ],
    )


def test_monthly_approx_quantiles_are_within_rank_error(spark, medium_dir):
    sql = f"SELECT feature, ref_month, list(v) FROM ({distributions_sql.MEASURE_VALUES}) GROUP BY ALL"
    values = {
        (feature, month): np.array(group_values)
        for feature, month, group_values in run_sql(sql, medium_dir)[1]
    }
    rows = distribution_plans.approx_quantiles(spark, medium_dir).collect()
    assert len(rows) == 5 * len(values)
    for feature, month, pct, n_values, estimate in rows:
        assert n_values == len(values[feature, month])
        assert_within_rank_error(values[feature, month], estimate, pct / 100)


def test_merged_sketches_of_large_group_are_within_rank_error(spark):
    df = spark.range(300_000, numPartitions=16).select(F.exp(3 * F.randn(1)).alias("x"))
    values = df.toArrow()["x"].to_numpy()
    for row in distributions.approx_percentiles(
        df, ["x"], [1, 25, 50, 75, 99], by=[]
    ).collect():
        assert_within_rank_error(values, row.quantile_value, row.pct / 100)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT table_name, column_name, n_filled, n_distinct FROM ({quality_sql.COLUMN_COUNTS})"
    exact = sorted(run_sql(sql, data_dir)[1])
    estimated = sorted(quality.approx_distinct_counts(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_approx_distinct_counts_are_unaffected_by_duplicates_and_repartitioning(spark):
    df = spark.range(200_000, numPartitions=1).select(
        "id", (F.col("id") % 20_000).alias("fewer")
    )
    expected, actual = (
        profiling.estimate_distinct(input_df).drop("n_filled")
        for input_df in (df, df.union(df).repartition(5))
    )
    assert_same_rows(actual, expected)
