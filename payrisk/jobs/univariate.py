"""Univariate analysis job for the measures in the training invoices and their customers' monthly reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.outcomes import days_late
from payrisk.jobs.staging import write_all
from payrisk.operators import distributions, outliers, profiling
from payrisk.operators.cleaning import filter_registered
from payrisk.operators.features import filter_invoiced_customers
from payrisk.operators.quantiles import QUARTILES, compute_column_quantiles
from payrisk.operators.reshape import unpivot_numeric, union_all, union_with_source
from payrisk.operators.small import join_small, create_local_df
from payrisk.operators.splits import TEST_SHARE, get_training_invoices
from payrisk.session import run_concurrently
from payrisk.sources.schemas import PROFILE_MEASURES
from payrisk.sources.scratch import store
from payrisk.sources.warehouse import Warehouse

INVOICE_MEASURES = ["amount", "days_late"]
MEASURES = [*INVOICE_MEASURES, *PROFILE_MEASURES]
BOX_COLUMNS = ["whisker_lo", "whisker_hi", "n_below", "n_above"]
CHART_COLUMNS = [*BOX_COLUMNS, "clip_lo", "clip_hi", "bin_counts", "densities"]
QUANTILES_SCHEMA = "feature string, n_values bigint, lo double, hi double, q25 double, q50 double, q75 double"


def describe_measures(
    invoices: DataFrame,
    registry: DataFrame,
    profile: DataFrame,
    target: Warehouse,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Write and return ``univariate_report``: summary statistics, box plot, histogram and density per measure.

    The latest invoices are held out first, and missing values are not imputed. In addition to the 'all' cohort,
    income and headcount are summarised for the 'outlier' and 'other' income cohorts. Also writes the outlier rows
    (``outlying_invoices``, ``outlying_reports``), ``rows_per_customer`` and ``missing_by_customer``.
    """
    train_df = get_training_invoices(invoices, test_share).withColumn(
        "days_late", days_late()
    )
    reports = store(
        filter_invoiced_customers(filter_registered(profile, registry), train_df)
    )
    combined = union_all([train_df, reports]).withColumn("cohort", F.lit("all"))

    # Compute five quantiles per measure once and reuse them for all charts.
    quantiles = compute_column_quantiles(
        combined, MEASURES, [*distributions.TAIL_QUANTILES, *QUARTILES.values()]
    )
    quantiles_df = create_local_df(
        target.spark,
        [(name, n, *q) for name, (n, q) in quantiles.items() if n],
        QUANTILES_SCHEMA,
    )
    bounds = quantiles_df.drop(*QUARTILES)
    box_plots = {
        name: outliers.Box.of(values[2:]) for name, (_, values) in quantiles.items()
    }
    is_outlier = box_plots["prev_income"].excludes(F.col("prev_income"))
    cohorts = reports.withColumn(
        "cohort", F.when(is_outlier, "outlier").otherwise("other")
    )

    detail_tables = {
        "outlying_invoices": train_df.where(
            box_plots["amount"].excludes(F.col("amount"))
        ),
        "outlying_reports": reports.where(is_outlier),
        "rows_per_customer": union_with_source(
            {
                "invoices": profiling.rows_per_key(train_df),
                "monthly_profile": profiling.rows_per_key(reports),
            },
            "table_name",
        ),
        "missing_by_customer": union_all(
            [
                profiling.summarise_nulls_per_key(train_df, INVOICE_MEASURES),
                profiling.summarise_nulls_per_key(reports, PROFILE_MEASURES),
            ]
        ),
    }
    steps = [
        partial(distributions.describe, cohorts, PROFILE_MEASURES, ["cohort"]),
        partial(distributions.density_curve, combined, MEASURES, bounds=bounds),
        partial(write_all, target, detail_tables),
    ]
    cohort_stats, density_curves, _ = run_concurrently(target.spark, steps)

    overall_stats = distributions.compute_moments(combined, MEASURES, ["cohort"])
    for stats in (
        quantiles_df.select(
            "feature",
            *QUARTILES,
            F.col("lo").alias("clip_lo"),
            F.col("hi").alias("clip_hi")
        ),
        outliers.summarise_box_plots(combined, MEASURES, box_plots).select(
            "feature", *BOX_COLUMNS
        ),
        _collect_points(
            distributions.compute_histogram(combined, MEASURES, bounds=bounds),
            "bin",
            "n_values",
            "bin_counts",
        ),
        _collect_points(density_curves, "point_no", "density", "densities"),
    ):
        overall_stats = join_small(overall_stats, stats, ["feature"], "left")
    unpivoted = unpivot_numeric(
        union_all([combined, cohorts]), MEASURES, ["cohort", "customer_id"]
    )
    customer_counts = unpivoted.groupBy("feature", "cohort").agg(
        F.count_distinct("customer_id").alias("n_customers")
    )
    report = join_small(
        union_all([overall_stats, cohort_stats]), customer_counts, ["feature", "cohort"]
    )
    columns = [
        "feature",
        "cohort",
        "n_customers",
        *distributions.SUMMARY_COLUMNS,
        *CHART_COLUMNS,
    ]
    return target.write("univariate_report", report.select(columns))


def _collect_points(
    points: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect each feature's values into an array sorted by ``order_col``. Assumes few points per feature."""
    return points.groupBy("feature").agg(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col].alias(
            output_col
        )
    )
