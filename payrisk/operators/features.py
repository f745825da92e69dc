"""Invoice-level tables for exploration, training and scoring, built from shared feature logic."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.codes import flag_text
from payrisk.functions.dates import calendar_features
from payrisk.functions.numbers import mean_or_zero, ratio_or_zero
from payrisk.functions.outcomes import days_late
from payrisk.operators.cleaning import Customers, fill_with_medians, median_filled
from payrisk.operators.history import (
    TRAILING_INVOICES,
    by_customer,
    aggregate_customer_months,
    with_amount_history,
    with_default_history,
    with_label,
)
from payrisk.operators.reshape import union_all
from payrisk.operators.sequences import Sequences
from payrisk.operators.small import try_broadcast_keys, prefilter_by_keys
from payrisk.session import run_concurrently
from payrisk.sources.schemas import CUSTOMER_MONTH_KEYS, INVOICE_KEYS, PROFILE_MEASURES
from payrisk.sources.scratch import materialize

CUSTOMER_CATEGORIES = [
    "is_individual",
    "segment",
    "email_domain",
    "company_size",
    "area_region",
    "postal_region",
]
BASELINE_COLUMNS = [
    "amount",
    "rate",
    "is_individual",
    "segment",
    "company_size",
    "area_region",
    "postal_region",
    "prev_income",
    "headcount",
    "due_day",
    "due_month",
    "payment_term",
    "ref_day",
    "ref_month_no",
    "tenure_months",
]
BEHAVIOUR_COLUMNS = [
    "debt_to_income",
    "amount_per_employee",
    "trailing_mean_amount",
    "payment_shock",
    "prior_default_months",
    "recent_default_rate",
    "prior_invoice_count",
]


def join_customers(invoices: Sequences, customers: Customers) -> Sequences:
    """Join the customer registry and the profile for the exact invoice month, then add calendar features."""
    return (
        invoices.join(customers.registry)
        .join_monthly(customers.profile)
        .with_columns(calendar_features())
    )


def join_default_history(
    invoices: Sequences, customer_months: DataFrame, also: Sequence[str] = ()
) -> Sequences:
    """Join the customer's default history before the invoice month, derived from ``is_bad`` per customer-month."""
    history = with_default_history(customer_months).select(
        *CUSTOMER_MONTH_KEYS, "prior_default_months", "recent_default_rate", *also
    )
    return invoices.join_monthly(history)


def capacity_ratios() -> dict[str, Column]:
    """Return the ratios of the invoice amount to the customer's income, headcount and trailing mean amount."""
    return {
        "debt_to_income": ratio_or_zero("amount", "prev_income"),
        "amount_per_employee": ratio_or_zero("amount", "headcount"),
        "payment_shock": ratio_or_zero("amount", "trailing_mean_amount"),
    }


def build_labelled_invoices(invoices: DataFrame, customers: Customers) -> DataFrame:
    """Label historical invoices, forward-fill their amounts and join all customer attributes."""
    forward_filled = by_customer(with_label(invoices)).with_lookback("amount")
    return join_customers(forward_filled, customers).to_frame().drop("position")


def baseline_table(invoices: DataFrame, customers: Customers) -> DataFrame:
    """Return the invoice keys, the label and the features that require no history."""
    return build_labelled_invoices(invoices, customers).select(
        *INVOICE_KEYS, "label", *BASELINE_COLUMNS
    )


def engineered_table(invoices: DataFrame, customers: Customers) -> DataFrame:
    """Return the baseline table plus behaviour features, which use only earlier months' labels to avoid leakage."""
    return _assemble_features(_with_invoice_history(invoices), customers, "label")


def build_behaviour_table(invoices: DataFrame, customers: Customers) -> DataFrame:
    """Return only the invoice keys and behaviour features, which require the profile but not the registry."""
    enriched = (
        _with_invoice_history(invoices)
        .join_monthly(customers.profile)
        .with_columns(capacity_ratios())
    )
    return enriched.to_frame().select(*INVOICE_KEYS, *BEHAVIOUR_COLUMNS)


def build_scoring_table(
    open_invoices: DataFrame,
    customers: Customers,
    past_invoices: DataFrame | None = None,
) -> DataFrame:
    """Build the engineered features for unlabelled invoices.

    If ``past_invoices`` is given, they seed each customer's history and sort before open invoices within a month.
    Otherwise, history starts at the customer's first open invoice with no prior defaults.
    """
    if past_invoices is None:
        empty_history = {
            "prior_default_months": F.lit(0).cast("bigint"),
            "recent_default_rate": F.lit(0.0),
        }
        return _assemble_features(
            with_amount_history(by_customer(open_invoices)).with_columns(empty_history),
            customers,
        )
    past = with_label(past_invoices).select(
        *INVOICE_KEYS, "amount", "label", F.lit(False).alias("is_open")
    )
    all_invoices = union_all([past, open_invoices.withColumn("is_open", F.lit(True))])
    ordered = Sequences.of(
        all_invoices, ["customer_id"], ["ref_month", "is_open", "invoice_id"]
    )
    open_with_history = with_amount_history(ordered).where(F.col("is_open"))
    return _assemble_features(
        join_default_history(
            open_with_history, aggregate_customer_months(all_invoices)
        ),
        customers,
    )


def build_next_invoice_table(
    open_invoices: DataFrame, month_end_states: DataFrame, customers: Customers
) -> DataFrame:
    """Build features from ``compute_month_end_states`` output, treating each invoice as its customer's only open one."""
    open_months = open_invoices.select(CUSTOMER_MONTH_KEYS).distinct()
    customer_ids = try_broadcast_keys(open_invoices, ["customer_id"])
    running_window = Window.partitionBy("customer_id").orderBy("ref_month")
    customer_months = prefilter_by_keys(month_end_states, customer_ids).join(
        open_months, CUSTOMER_MONTH_KEYS, "full"
    )
    customer_months = customer_months.withColumn(
        "state", F.last("state", ignorenulls=True).over(running_window)
    )
    lagged_amounts = [F.col("state.tail")[i] for i in range(TRAILING_INVOICES)]
    with_history = join_default_history(
        by_customer(open_invoices), customer_months, also=["state"]
    ).with_columns(
        {
            "amount": F.coalesce("amount", lagged_amounts[0]),
            "trailing_mean_amount": mean_or_zero(lagged_amounts),
            "prior_invoice_count": F.coalesce("state.n", F.lit(0)),
        }
    )
    return _assemble_features(with_history, customers.narrowed(customer_ids))


def select_customer_categories(clean_registry: DataFrame) -> DataFrame:
    """Select the customer dimensions used in reports, with ``is_individual`` formatted as text."""
    formatted = clean_registry.withColumn(
        "is_individual", flag_text(F.col("is_individual"))
    )
    return formatted.select("customer_id", *CUSTOMER_CATEGORIES)


def filter_invoiced_customers(df: DataFrame, invoices: DataFrame) -> DataFrame:
    """Keep the rows whose customer appears in ``invoices``."""
    return df.join(invoices.select("customer_id").distinct(), "customer_id")


def analysis_table(invoices: DataFrame, customers: Customers) -> DataFrame:
    """Build the exploratory analysis table, imputing nulls from the customer's history and then with medians.

    Medians are computed only from these invoices and their customers, so pass the training invoices.
    """
    profile = materialize(filter_invoiced_customers(customers.profile, invoices))
    outcomes = with_label(invoices).select(
        *INVOICE_KEYS, "amount", "rate", days_late().alias("days_late"), "label"
    )
    columns = [*outcomes.columns, *CUSTOMER_CATEGORIES, *PROFILE_MEASURES]

    def enrich_invoices() -> DataFrame:
        forward_filled = (
            by_customer(outcomes)
            .with_lookback("amount")
            .join(select_customer_categories(customers.registry))
        )
        joined = forward_filled.join_monthly(
            profile.withColumn("reported", F.lit(True))
        ).to_frame()
        return fill_with_medians(
            materialize(joined.select(*columns, "reported")), ["amount"]
        )

    enriched, imputed_exprs = run_concurrently(
        invoices.sparkSession,
        [enrich_invoices, partial(median_filled, profile, PROFILE_MEASURES)],
    )
    return enriched.withColumns(
        {
            name: F.when(F.col("reported"), value)
            for name, value in imputed_exprs.items()
        }
    ).select(columns)


def _with_invoice_history(invoices: DataFrame) -> Sequences:
    labelled = with_label(invoices)
    return join_default_history(
        with_amount_history(by_customer(labelled)), aggregate_customer_months(labelled)
    )


def _assemble_features(
    with_history: Sequences, customers: Customers, *also: str
) -> DataFrame:
    enriched = (
        join_customers(with_history, customers)
        .with_columns(capacity_ratios())
        .to_frame()
    )
    return enriched.select(*INVOICE_KEYS, *also, *BASELINE_COLUMNS, *BEHAVIOUR_COLUMNS)
