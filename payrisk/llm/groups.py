"""Grouped operations: Arrow functions for bounded groups and salted aggregation for skewed groups."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def apply_per_group(
    grouped: GroupedData, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply any callable to each group as ``func(*key_values, rows)``. The caller must limit group sizes."""
    return grouped.applyInArrow(
        lambda key, rows: func(*[value.as_py() for value in key], rows), schema
    )


def get_num_salts(rows: DataFrame) -> int:
    """Return the number of salts needed to spread one group across the shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add a column per group aggregate, each given as ``F.min``, ``F.max`` or ``F.sum`` and its input column.

    Keys must not be null. Rows are salted by the ``salt_by`` column, so each group's final aggregation only has to
    merge one partial result per salt.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_num_salts(rows)))
    )
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *[agg_fn(col).alias(name) for name, (agg_fn, col) in aggregates.items()]
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(final_aggs, [*keys, "salt"]).drop("salt")
