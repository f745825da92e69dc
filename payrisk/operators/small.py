"""Helpers to create, collect and broadcast small tables within a known or measured size limit."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from payrisk.sources.scratch import materialize

MAX_COLLECTED_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_SKETCHES = 10_000
# Maximum Bloom filter size in bits, stored as one 64-bit word per row.
KEY_FILTER_BITS = 2**26


def constant(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal, passed to Spark in one call rather than element by element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def extend_schema(keys: DataFrame, **columns: DataType) -> StructType:
    """Return the schema of ``keys`` with the given columns appended."""
    return StructType(
        [
            *keys.schema,
            *[StructField(name, data_type) for name, data_type in columns.items()],
        ]
    )


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows:,} {description}")
    return rows


def join_small(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe broadcast join. The caller must bound the size of ``small_df``."""
    aliases = {key: f"_small_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        F.broadcast(small_df.withColumnsRenamed(aliases)), join_condition, how
    ).drop(*aliases.values())


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges a group's sketches from every partition."""
    return df.coalesce(MAX_SKETCHES)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table of unknown size fits the broadcast limit, measured as JSON bytes."""
    (n_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def try_broadcast_keys(
    batch: DataFrame, key_columns: Sequence[str]
) -> DataFrame | None:
    """Return a batch's distinct keys with a broadcast hint, or None if they exceed the broadcast limit."""
    keys = materialize(batch.select(*key_columns).distinct())
    return F.broadcast(keys) if fits_broadcast(keys) else None


def prefilter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Semi-join a large table with the keys from ``try_broadcast_keys`` before joining it with the batch.

    This needs no shuffle and avoids most of the later join's shuffle. If ``keys`` is None, no rows are filtered out.
    """
    return rows if keys is None else rows.join(keys, keys.columns, "left_semi")


def with_bloom_filter_flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Flag all rows that match one of the keys, with possible false positives, without shuffling the rows.

    Each key sets one bit of a bounded, broadcast Bloom filter, so more keys only raise the false positive rate. The
    key columns must have the same types in both tables. Matching is null-safe.
    """
    index = F.pmod(F.xxhash64(*keys.columns), F.lit(KEY_FILTER_BITS))
    word = F.shiftright(index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (index % 64).cast("int"))
    bloom_filter = keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.withColumn("_word", word).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *rows.columns, (F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0).alias(name)
    )
