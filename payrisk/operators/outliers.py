"""Outlier detection by interquartile range (IQR): values strictly more than 1.5 * IQR below Q1 or above Q3."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numbers import percent
from payrisk.operators.quantiles import QUARTILES, compute_column_quantiles
from payrisk.operators.reshape import summarise_columns

IQR_MULTIPLIER = 1.5


class Box(NamedTuple):
    """A feature's quartiles as literal columns, which are null if the feature has no values."""

    q25: Column
    q50: Column
    q75: Column

    @classmethod
    def of(cls, quartiles: Sequence[float | None]) -> "Box":
        return cls(*[F.lit(value).cast("double") for value in quartiles])

    @property
    def fence_lo(self) -> Column:
        return self.q25 - IQR_MULTIPLIER * (self.q75 - self.q25)

    @property
    def fence_hi(self) -> Column:
        return self.q75 + IQR_MULTIPLIER * (self.q75 - self.q25)

    def excludes(self, value: Column) -> Column:
        return (value < self.fence_lo) | (value > self.fence_hi)


def compute_box_stats(df: DataFrame, features: Sequence[str]) -> dict[str, Box]:
    quantiles = compute_column_quantiles(df, features, list(QUARTILES.values()))
    return {name: Box.of(values) for name, (_, values) in quantiles.items()}


def filter_outliers(df: DataFrame, feature: str) -> DataFrame:
    """Return outlier rows with a low/high ``side`` column. The fences are literals, allowing predicate pushdown."""
    box = compute_box_stats(df, [feature])[feature]
    value = F.col(feature)
    return df.where(box.excludes(value)).withColumn(
        "side", F.when(value < box.fence_lo, "low").otherwise("high")
    )


def with_outlier_flag(df: DataFrame, feature: str) -> DataFrame:
    """Add ``is_outlier``, which is false for a null value."""
    box = compute_box_stats(df, [feature])[feature]
    return df.withColumn(
        "is_outlier", F.coalesce(box.excludes(F.col(feature)), F.lit(False))
    )


def summarise_box_plots(
    df: DataFrame, features: Sequence[str], boxes: Mapping[str, Box] | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts, skipping all-null features. Pass ``boxes`` if precomputed."""
    boxes = boxes or compute_box_stats(df, features)

    def build_aggs(name: str) -> dict[str, Column]:
        box = boxes[name]
        value = F.col(name).cast("double")
        inlier = F.when(~box.excludes(value), value)
        return {
            "n_values": F.count(value),
            "whisker_lo": F.min(inlier),
            **box._asdict(),
            "whisker_hi": F.max(inlier),
            "n_below": F.count_if(value < box.fence_lo),
            "n_above": F.count_if(value > box.fence_hi),
        }

    return summarise_columns(df, features, build_aggs).where(F.col("n_values") > 0)


def outlier_share(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's fences, outlier count and percentage, and number of customers with outliers."""
    boxes = compute_box_stats(df, features)
    per_customer = df.groupBy("customer_id").agg(
        F.count("*").alias("_rows"),
        *[
            F.count_if(boxes[name].excludes(F.col(name))).alias(name)
            for name in features
        ]
    )

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "fence_lo": boxes[name].fence_lo,
            "fence_hi": boxes[name].fence_hi,
            "n_rows": F.coalesce(F.sum("_rows"), F.lit(0)),
            "n_outliers": F.coalesce(F.sum(name), F.lit(0)),
            "n_customers": F.count_if(F.col(name) > 0),
            "outlier_pct": percent(F.sum(name), F.sum("_rows")),
        }

    return summarise_columns(per_customer, features, build_aggs)


def compare_outlier_cohort(df: DataFrame, feature: str) -> DataFrame:
    """Compare the mean row count and mean value of outliers and other rows, for customers with at least one outlier.

    Both groups are computed from one pre-aggregated row per customer, so customers are weighted equally.
    """

    def build_group_stats(is_outlier: bool) -> Column:
        in_group = F.col("is_outlier") == is_outlier
        return F.struct(
            F.lit(is_outlier).alias("is_outlier"),
            F.count_if(in_group).alias("n_rows"),
            F.avg(F.when(in_group, F.col(feature))).alias("mean"),
        )

    per_customer = with_outlier_flag(df, feature).groupBy("customer_id")
    cohort = per_customer.agg(
        build_group_stats(True).alias("outlying"),
        build_group_stats(False).alias("other"),
    ).where("outlying.n_rows > 0")
    return (
        cohort.select(F.inline(F.array("outlying", "other")))
        .where(F.col("n_rows") > 0)
        .groupBy("is_outlier")
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("n_rows").alias("mean_rows"),
            F.avg("mean").alias("mean_value"),
        )
    )
