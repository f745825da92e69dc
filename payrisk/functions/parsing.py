"""Strict parsers for raw text fields. Each returns null unless the entire string matches the expected format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for valid raw values. Year 0000 does not exist and is rejected.
INTEGER_PATTERN = "[0-9]+"
INTEGER = "-?[0-9]+"
DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_OR_MONTH_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}(-[0-9]{2})?"

VALUE_TYPES = ("empty", "integer", "decimal", "date", "text")


def _read(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_text(text: Column) -> Column:
    return F.when(text != "", text)


def parse_id(text: Column) -> Column:
    return _read(text, INTEGER_PATTERN, "bigint")


def parse_number(text: Column) -> Column:
    return _read(text, DECIMAL_PATTERN, "double")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _read(text, DATE_PATTERN, "date")


def parse_month(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, or a yyyy-MM month as the first day of that month."""
    return _read(text, DATE_OR_MONTH_PATTERN, "date")


def infer_value_type(text: Column) -> Column:
    """Return the first type in ``VALUE_TYPES`` that matches the text."""
    return (
        F.when(text == "", "empty")
        .when(_read(text, INTEGER, "bigint").isNotNull(), "integer")
        .when(parse_number(text).isNotNull(), "decimal")
        .when(parse_month(text).isNotNull(), "date")
        .otherwise("text")
    )
