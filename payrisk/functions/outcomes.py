"""Payment default labels, binary predictions and risk bands for collections."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum days late to label a payment as a default, and the probability above which a default is predicted.
DEFAULT_DELAY_DAYS = 5
DECISION_THRESHOLD = 0.5


def days_late(paid_col: str = "paid_date", due_col: str = "due_date") -> Column:
    """Return the days from the due date to the payment date: negative if paid early, null if unpaid."""
    return F.datediff(paid_col, due_col)


def default_label(min_days: int = DEFAULT_DELAY_DAYS, unpaid: int | None = 0) -> Column:
    """Label an invoice 1 if paid at least ``min_days`` late, 0 if paid sooner, and ``unpaid`` if it has no payment."""
    return F.coalesce((days_late() >= min_days).cast("int"), F.lit(unpaid))


def is_flagged(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return the binary prediction: true if the probability is strictly above the threshold."""
    return probability > threshold


def risk_band(probability: Column) -> Column:
    """Map a probability to a collection priority, from low (automatic reminder) to critical (manual negotiation)."""
    return (
        F.when(probability < 0.20, "low")
        .when(probability < 0.45, "moderate")
        .when(probability <= 0.70, "high")
        .when(probability > 0.70, "critical")
    )
