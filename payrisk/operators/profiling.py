"""Data profiling: column types, null counts, cardinality and referential integrity."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField

from payrisk.functions.numbers import rounded_percent
from payrisk.operators.reshape import (
    alias_columns,
    summarise_columns,
    union_with_source,
)
from payrisk.operators.small import limit_sketch_partitions, join_small, create_local_df

# A theta sketch keeps the 2^14 smallest hashes: exact up to that many values, with a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14
VALUE_COLUMN_TYPES = {
    "text_value": "string",
    "date_value": "date",
    "number_value": "double",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and exact row, null and distinct counts in a single scan.

    Each cell is unpivoted to a narrow row holding its column position and value, with one value column per data type.
    """
    value_cols = {
        dtype: f"slot{i}"
        for i, dtype in enumerate(dict.fromkeys(dtype for _, dtype in df.dtypes))
    }

    def build_cell_struct(position: int, name: str, column_type: str) -> Column:
        values = [
            (df[f"`{name}`"] if dtype == column_type else F.lit(None).cast(dtype))
            for dtype in value_cols
        ]
        return F.struct(
            F.lit(position).alias("column_no"),
            *alias_columns(dict(zip(value_cols.values(), values))),
        )

    columns = [
        (position, name, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    unpivoted = df.select(
        F.inline(F.array(*[build_cell_struct(*column) for column in columns]))
    )
    is_not_null = reduce(
        or_, [F.col(value_col).isNotNull() for value_col in value_cols.values()]
    )
    per_value = unpivoted.groupBy("column_no", *value_cols.values()).count()
    counts = per_value.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_not_null, F.col("count"))).alias("n_filled"),
        F.sum(F.when(~is_not_null, F.col("count"))).alias("n_null"),
        F.count_if(is_not_null).alias("n_distinct"),
    )
    metadata = create_local_df(
        df.sparkSession, columns, "column_no int, column_name string, data_type string"
    )
    profile = join_small(
        metadata.select("column_name", "column_no", "data_type"),
        counts,
        ["column_no"],
        "left",
    ).fillna(0)
    return profile.withColumn(
        "null_pct", rounded_percent(F.col("n_null"), F.col("n_rows"), 2)
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute non-null and approximate distinct counts per column. Only fixed-size sketches are shuffled."""

    def build_aggs(name: str) -> dict[str, Column]:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.theta_sketch_agg(hashed, SKETCH_SIZE_LOG2)
        return {
            "n_filled": F.count(name),
            "approx_distinct": F.theta_sketch_estimate(sketch),
        }

    return summarise_columns(
        limit_sketch_partitions(df), df.columns, build_aggs, name="column_name"
    )


def find_top_null_columns(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` columns with the most nulls, breaking ties by name."""
    entries = [
        F.struct(F.count(name).alias("n_filled"), F.lit(name).alias("name"))
        for name in df.columns
    ]
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.slice(F.sort_array(F.array(*entries)), 1, top_n).alias("emptiest"),
    )
    n_null = F.col("n_rows") - F.col("col.n_filled")
    return counts.select("n_rows", F.posexplode("emptiest")).select(
        F.col("col.name").alias("column_name"),
        (F.col("pos") + 1).alias("place"),
        n_null.alias("n_null"),
        rounded_percent(n_null, F.col("n_rows"), 3).alias("null_pct"),
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count rows per column and distinct value, including null. Each value goes in the output column for its type."""

    def build_cell_struct(field: StructField) -> Column:
        is_number = isinstance(field.dataType, NumericType)
        is_date = isinstance(field.dataType, DateType)
        target_type = "double" if is_number else "date" if is_date else "string"
        values = [
            (F.col(field.name) if dtype == target_type else F.lit(None))
            .cast(dtype)
            .alias(value_col)
            for value_col, dtype in VALUE_COLUMN_TYPES.items()
        ]
        return F.struct(F.lit(field.name).alias("column_name"), *values)

    unpivoted = df.select(
        F.inline(F.array(*[build_cell_struct(field) for field in df.schema]))
    )
    return unpivoted.groupBy("column_name", *VALUE_COLUMN_TYPES).agg(
        F.count("*").alias("n_rows")
    )


def rows_per_key(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Return the number of distinct keys and the mean, minimum and maximum row count per key."""
    return (
        df.groupBy(key)
        .count()
        .agg(
            F.count("*").alias("n_keys"),
            F.avg("count").alias("mean_rows"),
            F.min("count").alias("min_rows"),
            F.max("count").alias("max_rows"),
        )
    )


def summarise_nulls_per_key(
    df: DataFrame, features: Sequence[str], key: str = "customer_id"
) -> DataFrame:
    """For each feature, compute the mean, maximum and minimum of the per-key null count and null fraction."""
    if isinstance(features, str) or not features:
        raise ValueError("features must be a non-empty list of column names")
    if missing_cols := [name for name in features if name not in df.columns]:
        raise ValueError(
            f"Not a column: {', '.join(missing_cols)}; the table has {', '.join(df.columns)}"
        )
    per_key = df.groupBy(key).agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in features],
    )

    def build_aggs(name: str) -> dict[str, Column]:
        measures = {"count": F.col(name), "share": F.col(name) / F.col("_rows")}
        return {
            f"{statistic}_null_{measure}": aggregate(value)
            for measure, value in measures.items()
            for statistic, aggregate in {
                "mean": F.avg,
                "max": F.max,
                "min": F.min,
            }.items()
        }

    return summarise_columns(per_key, features, build_aggs)


def find_unmatched_keys(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str = "customer_id"
) -> DataFrame:
    """Find orphaned child keys ('not_registered') and parent keys missing from a child table ('no_rows').

    All tables are compared in a single shuffle with partial aggregation.
    """
    all_keys = union_with_source(
        {name: df.select(key) for name, df in {"_parent": parent, **children}.items()},
        "_table",
    )
    per_key = all_keys.groupBy(key).agg(
        F.bool_or(F.col("_table") == "_parent").alias("_known"),
        *[F.count_if(F.col("_table") == name).alias(name) for name in children],
    )
    counts = per_key.unpivot([key, "_known"], list(children), "table_name", "n_rows")
    problem = F.when(F.col("_known"), "no_rows").otherwise("not_registered")
    unmatched = counts.where(F.col("_known") == (F.col("n_rows") == 0))
    return unmatched.select("table_name", key, problem.alias("problem"), "n_rows")
