"""Features derived from each customer's invoice history.

Monthly history is aggregated before windowing, so a window partition is bounded by the number of months rather than
the customer's invoice count. Invoice-level history is computed on sliced sequences.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payrisk.functions.dates import month_index
from payrisk.functions.numbers import mean_or_zero
from payrisk.functions.outcomes import DEFAULT_DELAY_DAYS, days_late, default_label
from payrisk.operators.cleaning import fill_with_medians
from payrisk.operators.sequences import Sequences, aggregate_end_state, lag_names
from payrisk.sources.schemas import CUSTOMER_MONTH_KEYS, TIME_ORDER
from payrisk.sources.scratch import materialize

# Lookback lengths for the trailing mean amount and the recent default rate.
TRAILING_INVOICES = 3
RECENT_MONTHS = 3


def with_label(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("label", default_label())


def by_customer(invoices: DataFrame) -> Sequences:
    """Group invoices into a time-ordered sequence per customer."""
    return Sequences.of(invoices, ["customer_id"], TIME_ORDER)


def fill_amounts(invoices: DataFrame) -> DataFrame:
    """Forward-fill amounts per customer, then impute the median. ``origin`` records the source of each amount."""
    tagged = invoices.withColumn("origin", F.when(F.col("amount").isNotNull(), "given"))
    forward_filled = by_customer(tagged).with_lookback("amount").to_frame()
    origin = F.coalesce(
        "origin", F.when(F.col("amount").isNotNull(), "carried").otherwise("median")
    )
    return fill_with_medians(
        materialize(forward_filled.select(*invoices.columns, origin.alias("origin"))),
        ["amount"],
    )


def with_amount_history(invoices: Sequences, start: Column | None = None) -> Sequences:
    """Carry amounts forward, and add ``trailing_mean_amount`` and ``prior_invoice_count``.

    ``start`` is the month-end state that a customer's first invoice follows on, if earlier ones were left out.
    """
    lagged_amounts = [F.col(name) for name in lag_names("amount", TRAILING_INVOICES)]
    return invoices.with_lookback("amount", TRAILING_INVOICES, start).with_columns(
        {
            "trailing_mean_amount": mean_or_zero(lagged_amounts),
            "prior_invoice_count": F.col("position") - 1,
        }
    )


def with_default_recency(labelled: DataFrame) -> DataFrame:
    """Add ``invoices_since_default`` and ``recency``, which is the same value lagged by one invoice."""
    row_number = F.col("_number")
    lagged = (
        by_customer(labelled)
        .with_position("_number")
        .with_columns({"_default": F.when(F.col("label") == 1, row_number)})
        .with_lookback("_default", depth=2)
        .to_frame()
    )
    return lagged.select(
        *labelled.columns,
        (row_number - 1 - F.col("_default_lag2")).alias("recency"),
        (row_number - F.col("_default_lag1")).alias("invoices_since_default"),
    )


def aggregate_customer_months(labelled: DataFrame) -> DataFrame:
    """Compute ``n_invoices`` and ``is_bad`` per customer-month. ``is_bad`` is null if all labels are null."""
    return labelled.groupBy(*CUSTOMER_MONTH_KEYS).agg(
        F.count("*").alias("n_invoices"), F.max("label").alias("is_bad")
    )


def compute_month_end_states(invoices: Sequences) -> DataFrame:
    """Compute ``is_bad`` and the closing ``state`` per customer-month from labelled invoices with amount history."""
    grouped = invoices.to_frame().groupBy(*CUSTOMER_MONTH_KEYS)
    return grouped.agg(
        F.max("label").alias("is_bad"),
        aggregate_end_state("amount", TRAILING_INVOICES).alias("state"),
    )


def with_default_history(customer_months: DataFrame) -> DataFrame:
    """Add each customer's default history over prior months, skipping missing and unlabelled months."""
    customer_window = Window.partitionBy("customer_id").orderBy("ref_month")
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_outcomes = [
        F.expr(f"lag(is_bad, {i + 1}) IGNORE NULLS").over(customer_window)
        for i in range(RECENT_MONTHS)
    ]
    return customer_months.withColumns(
        {
            "months_active": F.count("is_bad").over(prior_window),
            "prior_default_months": F.coalesce(
                F.sum("is_bad").over(prior_window), F.lit(0)
            ),
            "recent_default_rate": mean_or_zero(recent_outcomes),
        }
    )


def compute_delay_history(invoices: DataFrame) -> DataFrame:
    """Compute the invoice count and delay statistics over all prior months, per customer-month.

    Invoices are pre-aggregated by month and delay before windowing to keep the input to the exact median small.
    """
    counts = invoices.groupBy(*CUSTOMER_MONTH_KEYS, days_late().alias("delay")).agg(
        F.count("*").alias("n")
    )
    delay, n = F.col("delay"), F.col("n")
    prior_window = _month_range_window(Window.unboundedPreceding, -1)

    def sum_prior(expr: Column) -> Column:
        return F.coalesce(F.sum(expr).over(prior_window), F.lit(0))

    return counts.select(
        *CUSTOMER_MONTH_KEYS,
        sum_prior(n).alias("prior_invoices"),
        F.try_divide(
            sum_prior(delay * n), sum_prior(F.when(delay.isNotNull(), n))
        ).alias("mean_delay"),
        F.max(delay).over(prior_window).alias("max_delay"),
        F.percentile(delay, 0.5, n).over(prior_window).alias("median_delay"),
        F.try_divide(
            sum_prior(F.when(delay >= DEFAULT_DELAY_DAYS, n)), sum_prior(n)
        ).alias("late_share"),
    ).distinct()


def compute_delay_trend(
    invoices: DataFrame, lookback_months: int = RECENT_MONTHS
) -> DataFrame:
    """Compute the slope of the monthly mean delay over the preceding calendar months, per customer-month."""
    monthly_means = invoices.groupBy(*CUSTOMER_MONTH_KEYS).agg(
        F.avg(days_late()).alias("mean_delay")
    )
    lookback_window = _month_range_window(-lookback_months, -1)
    return monthly_means.select(
        *CUSTOMER_MONTH_KEYS,
        F.count("mean_delay").over(lookback_window).cast("int").alias("n_months"),
        F.regr_slope("mean_delay", month_index("ref_month"))
        .over(lookback_window)
        .alias("delay_slope"),
    )


def _month_range_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("customer_id")
        .orderBy(month_index("ref_month"))
        .rangeBetween(start, end)
    )
