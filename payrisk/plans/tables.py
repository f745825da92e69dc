"""Cleaned, labelled and joined input tables for analysis and modelling."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.jobs.training import build_train_test_table
from payrisk.operators import cleaning, features, splits
from payrisk.operators.cleaning import Customers
from payrisk.sources.warehouse import Warehouse


def load_customers(warehouse: Warehouse) -> Customers:
    """Load and clean the warehouse's registry and profile tables."""
    return Customers.of(warehouse.registry, warehouse.profile)


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the individual flag as 0/1, mark invalid area codes, null postal placeholders and add region columns."""
    return cleaning.clean_registry(Warehouse(spark, data_dir).registry)


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly profile of registered customers, with income and headcount forward-filled."""
    return load_customers(Warehouse(spark, data_dir)).profile


def labelled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label historical invoices, forward-fill amounts, and join the cleaned registry and same-month profile."""
    warehouse = Warehouse(spark, data_dir)
    invoices = warehouse.invoices
    customers = load_customers(warehouse)
    columns = dict.fromkeys(
        [
            *invoices.columns,
            "label",
            *customers.registry.columns,
            *customers.profile.columns,
        ]
    )
    return features.build_labelled_invoices(invoices, customers).select(*columns)


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training invoices with customer attributes, imputing nulls by forward fill and then with medians."""
    warehouse = Warehouse(spark, data_dir)
    return features.analysis_table(
        splits.get_training_invoices(warehouse.invoices), load_customers(warehouse)
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline modelling table: labelled invoices with customer, calendar and tenure features."""
    warehouse = Warehouse(spark, data_dir)
    return features.baseline_table(warehouse.invoices, load_customers(warehouse))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven payment-capacity and payment-history features for each historical invoice."""
    warehouse = Warehouse(spark, data_dir)
    return features.build_behaviour_table(warehouse.invoices, load_customers(warehouse))


def engineered_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full modelling table, computing baseline and behaviour features before the time-based split."""
    warehouse = Warehouse(spark, data_dir)
    return build_train_test_table(
        warehouse.invoices,
        load_customers(warehouse),
        [*features.BASELINE_COLUMNS, *features.BEHAVIOUR_COLUMNS],
    )


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model features for open invoices without using historical invoices."""
    warehouse = Warehouse(spark, data_dir)
    return features.build_scoring_table(
        warehouse.open_invoices, load_customers(warehouse)
    )


def scoring_table_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model features for open invoices, incorporating each customer's invoice history."""
    warehouse = Warehouse(spark, data_dir)
    return features.build_scoring_table(
        warehouse.open_invoices, load_customers(warehouse), warehouse.invoices
    )
