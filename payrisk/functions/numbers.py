"""Numeric expressions with explicit handling of nulls, division by zero and rounding ties."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinity with 0."""
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return finite_or_zero(F.try_divide(numerator, denominator))


def mean_or_zero(values: Sequence[Column]) -> Column:
    """Return the row-wise mean, or 0 if any value is missing."""
    return finite_or_zero(reduce(add, values) / len(values))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if the total is 0."""
    return F.try_divide(100.0 * value, total)


def rounded_percent(count: Column, total: Column, decimals: int) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even as a decimal; null if the total is 0."""
    decimal_pct = F.try_divide(
        count.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")
    )
    return F.bround(decimal_pct, decimals).cast("double")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double half to even, pre-rounding at higher precision so floating-point error cannot break a tie."""
    return F.bround(F.bround(value, decimals + 6), decimals)


def clip(value: Column, lo: Column | float | None, hi: Column | float | None) -> Column:
    """Clip a value to [lo, hi]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < lo, lo).when(value > hi, hi).otherwise(value).cast("double")


def count_edges_below(
    value: Column, edges: Sequence[float], inclusive: bool = False
) -> Column:
    """Return the bin index: the number of edges below the value (or equal to it, if ``inclusive``).

    Intended for a small number of edges.
    """
    indicators = [
        (value >= edge if inclusive else value > edge).cast("int") for edge in edges
    ]
    return F.when(value.isNotNull(), reduce(add, indicators, F.lit(0)))


def pearson_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate for two columns without nulls; null if either is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance, clip(r, -1.0, 1.0))


def to_canonical_string(value: Column, data_type: str) -> Column:
    """Cast to strings that are equal if and only if the values are equal. Adding 0 normalises -0.0 to 0.0."""
    return (value + 0.0 if data_type in ("double", "float") else value).cast("string")


def format_category(value: Column, data_type: str) -> Column:
    """Format a category as a string, using two decimal places for floating-point values such as interest rates."""
    if data_type in ("double", "float"):
        return F.when(value.isNotNull(), F.format_string("%.2f", value))
    return value.cast("string")
