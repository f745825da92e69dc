"""Outlier analysis of invoice amounts and incomes, and of the customers with outliers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import distributions, outliers
from payrisk.operators.reshape import union_all
from payrisk.plans.distributions import MEASURES, read_measure_rows
from payrisk.session import run_concurrently
from payrisk.sources.schemas import PROFILE_MEASURES
from payrisk.sources.warehouse import Warehouse


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure."""
    return outliers.summarise_box_plots(
        read_measure_rows(Warehouse(spark, data_dir)), MEASURES
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices whose amount is an outlier."""
    return outliers.filter_outliers(Warehouse(spark, data_dir).invoices, "amount")


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile rows whose declared income is an outlier."""
    return outliers.filter_outliers(Warehouse(spark, data_dir).profile, "prev_income")


def outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows and customers have an amount or income outlier."""
    warehouse = Warehouse(spark, data_dir)
    dfs_by_column = {"amount": warehouse.invoices, "prev_income": warehouse.profile}
    return union_all(
        run_concurrently(
            spark,
            [
                partial(outliers.outlier_share, df, [name])
                for name, df in dfs_by_column.items()
            ],
        )
    )


def outlier_cohort_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amounts and counts of outlier and non-outlier invoices for customers with at least one outlier."""
    comparison_df = outliers.compare_outlier_cohort(
        Warehouse(spark, data_dir).invoices, "amount"
    )
    return comparison_df.withColumnsRenamed(
        {"mean_rows": "mean_invoices", "mean_value": "mean_amount"}
    )


def describe_by_outlier_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise income and headcount across customer-months, grouped by the income outlier flag."""
    flagged_df = outliers.with_outlier_flag(
        Warehouse(spark, data_dir).profile, "prev_income"
    )
    return distributions.describe(flagged_df, PROFILE_MEASURES, by=["is_outlier"])
