"""Unpivot, union and aggregation helpers for processing any number of features in one scan."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numbers import format_category


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def unpivot_numeric(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature``, ``value`` rows, dropping nulls and NaNs."""
    value_columns = [F.col(name).cast("double").alias(name) for name in features]
    unpivoted = df.unpivot(list(id_columns), value_columns, "feature", "value")
    return unpivoted.where(F.col("value").isNotNull() & ~F.isnan("value"))


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Return one row of aggregates per column and group. Without ``by``, empty input still gives a row per column."""
    summaries = [
        F.struct(F.lit(column).alias(name), *alias_columns(statistics(column)))
        for column in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summaries).alias("_summaries"))
        .select(*by, F.inline("_summaries"))
    )


def aggregate_by_feature(
    df: DataFrame, features: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by each feature's non-null values. Feature columns other than the one named in ``feature`` are null."""
    grouped = df.groupingSets([[name] for name in features], *features).agg(
        *alias_columns(aggregates)
    )
    feature = F.coalesce(*[F.when(F.col(name).isNotNull(), name) for name in features])
    return grouped.withColumn("feature", feature).where(F.col("feature").isNotNull())


def summarise_categories(
    df: DataFrame, features: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row of aggregates per ``feature`` and non-null ``category``, with categories formatted as strings."""
    dtypes = dict(df.dtypes)
    category = F.coalesce(
        *[format_category(F.col(name), dtypes[name]) for name in features]
    )
    return aggregate_by_feature(df, features, aggregates).select(
        "feature", category.alias("category"), *aggregates
    )
