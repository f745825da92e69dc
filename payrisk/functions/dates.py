"""Date arithmetic and calendar features."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(value: date | None) -> Column:
    """Build a date literal from an ISO string. ``lit`` fails on years before 1000, which mistyped dates can have."""
    return F.lit(value and value.isoformat()).cast("date")


def month_index(date_col: str | Column) -> Column:
    """Return a sequential calendar month index, ignoring the day of the month."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_features() -> dict[str, Column]:
    """Return seasonality, payment term and tenure features. Invoices must include the customer's ``signup_date``."""
    return {
        "due_day": F.dayofmonth("due_date"),
        "due_month": F.month("due_date"),
        "payment_term": F.datediff("due_date", "issue_date"),
        "ref_day": F.dayofmonth("ref_month"),
        "ref_month_no": F.month("ref_month"),
        "ref_year": F.year("ref_month"),
        "tenure_months": month_index("ref_month") - month_index("signup_date"),
    }
