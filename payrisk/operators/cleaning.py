"""Customer table cleaning and missing value imputation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import codes
from payrisk.operators.quantiles import compute_column_quantiles
from payrisk.operators.sequences import with_row_number
from payrisk.operators.small import prefilter_by_keys
from payrisk.session import run_concurrently
from payrisk.sources.buckets import LookupTable
from payrisk.sources.schemas import PROFILE_MEASURES
from payrisk.sources.scratch import materialize


@dataclass(frozen=True)
class Customers:
    """Cleaned customer tables, ready to join to invoices."""

    registry: DataFrame
    profile: DataFrame

    @classmethod
    def of(cls, registry: DataFrame, profile: DataFrame) -> "Customers":
        """Build from source or staged tables, so training and scoring share the same cleaning logic."""
        return cls(
            clean_registry(registry),
            forward_fill_profile(filter_registered(profile, registry)),
        )

    def narrowed(self, customer_ids: DataFrame | None) -> "Customers":
        """Prefilter by the ids from ``try_broadcast_keys`` to avoid shuffling all customers for a small batch."""
        return Customers(
            prefilter_by_keys(self.registry, customer_ids),
            prefilter_by_keys(self.profile, customer_ids),
        )

    def materialized(self) -> "Customers":
        """Materialize the cleaned tables once, for jobs that join them to many batches."""
        tasks = [
            partial(LookupTable, df, "customer_id")
            for df in (self.registry, self.profile)
        ]
        lookups = run_concurrently(self.registry.sparkSession, tasks)
        return StoredCustomers(*[lookup.read() for lookup in lookups], lookups)


@dataclass(frozen=True)
class StoredCustomers(Customers):
    """Bucketed customer tables. Each batch reads only the buckets that contain its customers."""

    lookups: Sequence[LookupTable]

    def narrowed(self, customer_ids: DataFrame | None) -> Customers:
        return Customers(
            *[lookup.read(near=customer_ids) for lookup in self.lookups]
        ).narrowed(customer_ids)


def clean_codes(registry: DataFrame) -> DataFrame:
    """Make the individual flag numeric, mark invalid area codes and null the postal placeholder. Idempotent."""
    flag = F.col("is_individual")
    is_raw = dict(registry.dtypes)["is_individual"] == "string"
    return registry.withColumns(
        {
            "is_individual": codes.individual_flag(flag) if is_raw else flag,
            "area_code": codes.clean_area_code(F.col("area_code")),
            "postal_prefix": codes.clean_postal_prefix(F.col("postal_prefix")),
        }
    )


def clean_registry(registry: DataFrame) -> DataFrame:
    """Clean the codes and derive ``area_region`` and ``postal_region`` from them."""
    return clean_codes(registry).withColumns(
        {
            "area_region": codes.area_region(F.col("area_code")),
            "postal_region": codes.postal_region(F.col("postal_prefix")),
        }
    )


def find_invalid_codes(registry: DataFrame) -> DataFrame:
    """Return one row per customer and code column that cleaning would rewrite, with the raw value and the reason."""
    checks = {
        "area_code": codes.area_code_fault,
        "postal_prefix": codes.postal_prefix_fault,
    }
    results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            check(F.col(name)).alias("reason"),
        )
        for name, check in checks.items()
    ]
    return registry.select("customer_id", F.inline(F.array(*results))).where(
        F.col("reason").isNotNull()
    )


def filter_registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Drop rows whose customer is not in the registry."""
    return df.join(registry, "customer_id", "left_semi")


def forward_fill_profile(
    profile: DataFrame, measures: Sequence[str] = PROFILE_MEASURES
) -> DataFrame:
    """Forward-fill each measure per customer. Assumes at most one row per customer and month."""
    window = (
        Window.partitionBy("customer_id")
        .orderBy("ref_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return profile.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in measures}
    )


def with_invoice_ids(invoices: DataFrame) -> DataFrame:
    """Add ``invoice_id`` if it is missing, ordering by fields known at issue time and never by payment data."""
    if "invoice_id" in invoices.columns:
        return invoices
    # Input position only breaks ties between duplicates. Materialize it so that it is stable across task retries.
    indexed = materialize(
        invoices.withColumn("_arrival", F.monotonically_increasing_id())
    )
    order_by = [
        "ref_month",
        "issue_date",
        "due_date",
        "amount",
        "rate",
        "customer_id",
        "_arrival",
    ]
    return with_row_number(indexed, [], order_by, "invoice_id").select(
        "invoice_id", *invoices.columns
    )


def median_filled(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that impute each column's nulls with its exact median. Reads ``df`` several times."""
    medians = compute_column_quantiles(df, columns, [0.5])
    return {name: F.coalesce(name, F.lit(medians[name].values[0])) for name in columns}


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(median_filled(df, columns))
