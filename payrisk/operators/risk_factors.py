"""Weight of evidence (WoE) for categorical customer and invoice features, and the scorecard inputs built from it.

Invoices are pre-aggregated per customer before joining the registry, so large customers do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from payrisk.operators import evidence, history
from payrisk.operators.features import CUSTOMER_CATEGORIES, select_customer_categories
from payrisk.operators.splits import is_training
from payrisk.sources.schemas import CUSTOMER_MONTH_KEYS, INVOICE_KEYS

RISK_FACTORS = ["rate", *CUSTOMER_CATEGORIES]
WOE_ENCODED = ["segment", "company_size", "email_domain"]
DELAY_INPUTS = [
    "prior_invoices",
    "mean_delay",
    "max_delay",
    "median_delay",
    "late_share",
    "delay_slope",
    "months_active",
]
SCORECARD_INPUTS = [*evidence.get_woe_column_names(WOE_ENCODED), *DELAY_INPUTS]


def compute_risk_factor_woe(
    invoices: DataFrame, clean_registry: DataFrame
) -> DataFrame:
    """Compute WoE measures for the interest rate and each categorical customer feature."""
    outcomes = _count_outcomes_by(invoices, ["customer_id", "rate"])
    enriched = outcomes.join(
        select_customer_categories(clean_registry), "customer_id", "left"
    )
    return evidence.with_woe_measures(
        evidence.count_outcomes_by_category(enriched, RISK_FACTORS)
    )


def encode_customers_woe(
    train_df: DataFrame, registry: DataFrame, features: Sequence[str] = WOE_ENCODED
) -> DataFrame:
    """Encode each registered customer's categorical features with WoE values fitted on the training invoices."""
    enriched = _count_outcomes_by(train_df, ["customer_id"]).join(
        registry, "customer_id"
    )
    woe_table = evidence.with_woe_measures(
        evidence.count_outcomes_by_category(enriched, features)
    )
    return evidence.with_woe(registry, woe_table, features).select(
        "customer_id", *evidence.get_woe_column_names(features)
    )


def encode_invoices_woe(
    invoices: DataFrame, registry: DataFrame, split: Column
) -> DataFrame:
    """Add the customer's WoE features to each invoice, fitted on the rows where ``split`` is 'train'."""
    invoices = invoices.withColumn("split", split)
    customer_woe = encode_customers_woe(invoices.where(is_training()), registry)
    encoded = history.by_customer(invoices).join(customer_woe).to_frame()
    return encoded.fillna(0.0, evidence.get_woe_column_names(WOE_ENCODED))


def build_scorecard_table(
    invoices: DataFrame, registry: DataFrame, split: Column
) -> DataFrame:
    """Return every invoice with its split, label and ``SCORECARD_INPUTS``."""
    labelled = history.with_label(invoices).withColumn("split", split)
    monthly_features = (
        history.compute_delay_history(invoices)
        .join(history.compute_delay_trend(invoices), CUSTOMER_MONTH_KEYS)
        .join(
            history.with_default_history(history.aggregate_customer_months(labelled)),
            CUSTOMER_MONTH_KEYS,
        )
        .select(*CUSTOMER_MONTH_KEYS, *DELAY_INPUTS)
    )
    customer_woe = encode_customers_woe(labelled.where(is_training()), registry)
    joined = (
        history.by_customer(labelled)
        .join(customer_woe)
        .join_monthly(monthly_features)
        .to_frame()
    )
    return joined.fillna(0.0, evidence.get_woe_column_names(WOE_ENCODED)).select(
        *INVOICE_KEYS, "split", "label", *SCORECARD_INPUTS
    )


def _count_outcomes_by(invoices: DataFrame, keys: Sequence[str]) -> DataFrame:
    return evidence.sum_outcomes(
        evidence.with_outcome(history.with_label(invoices)), keys
    )
