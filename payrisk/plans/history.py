"""Customer payment history at invoice and monthly granularity."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import history
from payrisk.sources.schemas import INVOICE_KEYS
from payrisk.sources.warehouse import Warehouse


def filled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing invoice amounts per customer, falling back to the overall median."""
    return history.fill_amounts(
        Warehouse(spark, data_dir).invoices.select(*INVOICE_KEYS, "amount")
    )


def default_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each invoice, count the invoices since the customer's last default."""
    recency_df = history.with_default_recency(
        history.with_label(Warehouse(spark, data_dir).invoices)
    )
    return recency_df.select(
        "invoice_id", "customer_id", "recency", "invoices_since_default"
    )


def monthly_default_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer-month's default flag with the customer's prior activity and defaults."""
    labelled_df = history.with_label(Warehouse(spark, data_dir).invoices)
    return history.with_default_history(history.aggregate_customer_months(labelled_df))


def delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer-month, aggregate payment delays over all the customer's invoices from prior months."""
    return history.compute_delay_history(Warehouse(spark, data_dir).invoices)


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer-month, compute the payment delay slope over the previous three calendar months."""
    return history.compute_delay_trend(Warehouse(spark, data_dir).invoices)
