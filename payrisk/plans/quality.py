"""Data quality reports: column profiles, completeness and referential integrity of the source tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import cleaning, profiling
from payrisk.operators.reshape import union_with_source
from payrisk.plans.tables import training_table
from payrisk.sources.schemas import PROFILE_MEASURES
from payrisk.sources.warehouse import Warehouse

ACTIVITY_TABLES = ["monthly_profile", "invoices", "open_invoices"]
SOURCE_TABLES = ["registry", *ACTIVITY_TABLES]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and exact non-null, null and distinct counts of each column in the source files."""
    warehouse = Warehouse(spark, data_dir)
    profiles = {
        name: profiling.profile_columns(warehouse.read_as_stored(name))
        for name in SOURCE_TABLES
    }
    return union_with_source(profiles, "table_name")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each source column, for tables too large to count exactly."""
    return _union_table_reports(
        Warehouse(spark, data_dir), SOURCE_TABLES, profiling.estimate_distinct
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each non-ID column, to help detect placeholders and malformed codes."""
    return _union_table_reports(
        Warehouse(spark, data_dir),
        ["registry", "monthly_profile", "invoices"],
        lambda df: profiling.value_counts(df.drop("customer_id", "invoice_id")),
    )


def invalid_registry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a malformed or unassigned area code, or a placeholder postal prefix."""
    return cleaning.find_invalid_codes(Warehouse(spark, data_dir).registry)


def unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each activity table, find customers missing from the registry and registered customers with no rows."""
    warehouse = Warehouse(spark, data_dir)
    return profiling.find_unmatched_keys(
        warehouse.registry, {name: warehouse.read(name) for name in ACTIVITY_TABLES}
    )


def rows_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum row count per customer for each activity table."""
    counts = _union_table_reports(
        Warehouse(spark, data_dir), ACTIVITY_TABLES, profiling.rows_per_key
    )
    return counts.withColumnRenamed("n_keys", "n_customers")


def missing_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise nulls per customer, to assess whether they can be imputed from the customer's own history."""
    warehouse = Warehouse(spark, data_dir)
    amount_null_stats = profiling.summarise_nulls_per_key(
        warehouse.invoices, ["amount"]
    )
    return amount_null_stats.unionByName(
        profiling.summarise_nulls_per_key(warehouse.profile, PROFILE_MEASURES)
    )


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns of the baseline modelling table with the most nulls."""
    return profiling.find_top_null_columns(
        training_table(spark, data_dir).drop("invoice_id")
    )


def _union_table_reports(
    warehouse: Warehouse,
    names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_with_source(
        {name: report_fn(warehouse.read(name)) for name in names}, "table_name"
    )
