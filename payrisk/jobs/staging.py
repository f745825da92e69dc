"""Load source data into the processed zone. Reruns overwrite the tables, including after an interrupted run."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import codes
from payrisk.operators.cleaning import (
    Customers,
    clean_codes,
    filter_registered,
    with_invoice_ids,
)
from payrisk.operators.merging import get_latest_per_key
from payrisk.operators.reshape import union_with_source
from payrisk.session import run_concurrently
from payrisk.sources import lines as raw_lines
from payrisk.sources import schemas
from payrisk.sources.warehouse import Warehouse

TABLE_NAME_BY_KIND = {
    "registry": "registry",
    "profile": "monthly_profile",
    "invoices": "invoices",
}
HISTORICAL_TABLES = list(TABLE_NAME_BY_KIND.values())


def read_raw(
    warehouse: Warehouse, table_names: Sequence[str], sep: str = ";"
) -> list[DataFrame]:
    """Read raw files with their declared schemas, generating invoice ids for files that have none."""
    tables = {name: warehouse.read(name, "raw", sep=sep) for name in table_names}
    return [
        with_invoice_ids(df) if name.endswith("invoices") else df
        for name, df in tables.items()
    ]


def write_all(
    target: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently, and return the written tables by name."""
    return dict(
        zip(
            tables,
            run_concurrently(
                target.spark,
                [partial(target.write, *table) for table in tables.items()],
            ),
        )
    )


def quarantine_lines(lines: DataFrame, target: Warehouse) -> DataFrame:
    """Write malformed export lines and their rejection reasons to the ``quarantine`` table."""
    return target.write(
        "quarantine", raw_lines.get_invalid_lines(raw_lines.validate_lines(lines))
    )


def stage_lines(lines: DataFrame, target: Warehouse) -> dict[str, DataFrame]:
    """Quarantine malformed lines, write one typed table per kind of export file, and return the tables by kind.

    Exported invoices have no key, so the line number is used as a surrogate ``invoice_id``.
    """
    quarantined = quarantine_lines(lines, target)
    typed = {
        kind: raw_lines.parse_lines_excluding(lines, kind, quarantined)
        for kind in TABLE_NAME_BY_KIND
    }
    typed["registry"] = typed["registry"].withColumn(
        "postal_prefix", codes.clean_postal_prefix(F.col("postal_prefix"))
    )
    typed["invoices"] = typed["invoices"].withColumn("invoice_id", F.col("line_id"))
    staged = write_all(
        target, {name: typed[kind] for kind, name in TABLE_NAME_BY_KIND.items()}
    )
    return {kind: staged[name] for kind, name in TABLE_NAME_BY_KIND.items()}


def get_staged_customers(staged: Mapping[str, DataFrame]) -> Customers:
    """Build ``Customers`` from the output of ``stage_lines``, deduplicating to the last line per key."""
    registry = get_latest_per_key(staged["registry"], ["customer_id"], ["line_id"])
    profile = get_latest_per_key(
        staged["profile"], schemas.CUSTOMER_MONTH_KEYS, ["line_id"]
    )
    return Customers.of(
        registry.select(schemas.REGISTRY.names),
        profile.select(schemas.MONTHLY_PROFILE.names),
    )


def stage_tables(
    registry: DataFrame, profile: DataFrame, invoices: DataFrame, target: Warehouse
) -> dict[str, DataFrame]:
    """Write the registry with cleaned codes, the profiles of registered customers, and the unchanged invoices."""
    cleaned = {
        "registry": clean_codes(registry),
        "monthly_profile": filter_registered(profile, registry),
    }
    return write_all(target, {**cleaned, "invoices": invoices})


def clean_and_stage(
    registry: DataFrame, profile: DataFrame, invoices: DataFrame, target: Warehouse
) -> DataFrame:
    """Stage the three tables and return an audit report with input, output and orphan row counts per table."""
    staged = stage_tables(registry, profile, invoices, target)
    sources = {"registry": registry, "monthly_profile": profile, "invoices": invoices}
    counts = union_with_source(
        {
            name: _audit_row_counts(sources[name], staged[name], registry)
            for name in sources
        },
        "table_name",
    )
    code_counts = staged["registry"].agg(
        F.lit("registry").alias("table_name"),
        F.count_if(F.col("area_code") == codes.INVALID_AREA_CODE).alias(
            "invalid_area_codes"
        ),
        F.count_if(F.col("postal_prefix").isNull()).alias("null_postal_prefixes"),
        F.count_if(F.col("is_individual") == 1).alias("individuals"),
    )
    return counts.join(code_counts, "table_name", "left")


def _audit_row_counts(
    source_df: DataFrame, staged_df: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row of audit counts, using a single pre-aggregated shuffle of the three inputs' customer ids."""
    inputs = {"read": source_df, "written": staged_df, "registered": registry}
    customer_ids = union_with_source(
        {name: df.select("customer_id") for name, df in inputs.items()}, "side"
    )
    customer_counts = customer_ids.groupBy("customer_id").agg(
        *[F.count_if(F.col("side") == name).alias(name) for name in inputs]
    )
    is_orphan = F.col("registered") == 0
    return customer_counts.agg(
        F.sum("read").alias("rows_read"),
        F.sum("written").alias("rows_written"),
        F.count_if(F.col("written") > 0).alias("customers_written"),
        F.sum(F.when(is_orphan, F.col("read"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_customers"),
    ).fillna(0)
