"""Distribution queries for amounts, delays, incomes, headcounts and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.outcomes import days_late, default_label
from payrisk.jobs import exploration, univariate
from payrisk.operators import distributions, splits
from payrisk.operators.cleaning import clean_registry
from payrisk.operators.reshape import union_all
from payrisk.plans.tables import analysis_table
from payrisk.sources.scratch import new_scratch_path
from payrisk.sources.warehouse import Warehouse

MEASURES = ["amount", "days_late", "prev_income", "headcount"]
PERCENTILES = [1, 25, 50, 75, 99]


def read_measure_rows(tables: Warehouse) -> DataFrame:
    """Union invoice and profile rows; each has nulls for the other's measures."""
    invoices = tables.invoices.withColumns(
        {"days_late": days_late(), "label": default_label()}
    )
    return union_all([invoices, tables.profile])


def univariate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the univariate job; return each measure's summary, box plot, histogram and density in the training period."""
    tables = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir or new_scratch_path(spark, "univariate"))
    return univariate.describe_measures(
        tables.invoices, tables.registry, tables.profile, target
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each invoice and profile measure."""
    return distributions.describe(
        read_measure_rows(Warehouse(spark, data_dir)), exploration.CORRELATION_COLUMNS
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ``PERCENTILES`` of each measure."""
    return distributions.exact_percentiles(
        read_measure_rows(Warehouse(spark, data_dir)), MEASURES, PERCENTILES
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly ``PERCENTILES`` of each measure in one scan, within a small rank error."""
    measures_df = read_measure_rows(Warehouse(spark, data_dir))
    quantiles = distributions.approx_percentiles(
        measures_df, MEASURES, PERCENTILES, by=["ref_month"]
    )
    return quantiles.select("feature", "ref_month", "pct", "n_values", "quantile_value")


def winsorized_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's amount and delay, both raw and clipped to their 1st and 99th percentiles."""
    invoices = Warehouse(spark, data_dir).invoices.withColumn("days_late", days_late())
    clipped = distributions.winsorize(invoices, ["amount", "days_late"])
    return clipped.select(
        "invoice_id", "amount", "amount_clipped", "days_late", "days_late_clipped"
    )


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure with 30 equal-width bins, after clipping its tails."""
    return distributions.compute_histogram(
        read_measure_rows(Warehouse(spark, data_dir)), MEASURES
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density of each clipped measure at 200 points."""
    return distributions.density_curve(
        read_measure_rows(Warehouse(spark, data_dir)), MEASURES
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each invoice with a non-null amount to one of up to eight equal-frequency bins."""
    amounts = (
        Warehouse(spark, data_dir).invoices.select("invoice_id", "amount").dropna()
    )
    return distributions.with_quantile_bin(amounts, "amount", bins=8)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the training portfolio by interest rate and customer category."""
    tables = Warehouse(spark, data_dir)
    return exploration.compute_portfolio_distribution(
        splits.get_training_invoices(tables.invoices), clean_registry(tables.registry)
    )


def mean_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean invoice amount per customer segment, company size and email domain."""
    tables = Warehouse(spark, data_dir)
    totals = tables.invoices.groupBy("customer_id").agg(
        F.sum("amount").alias("total"), F.count("amount").alias("n_values")
    )
    enriched = totals.join(tables.registry, "customer_id")
    means = distributions.compute_category_means(
        enriched, ["segment", "company_size", "email_domain"]
    )
    return means.withColumnsRenamed(
        {"n_values": "n_amounts", "mean_value": "mean_amount"}
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the measures and the label of the analysis table."""
    return distributions.correlations(
        analysis_table(spark, data_dir), exploration.CORRELATION_COLUMNS
    )
