"""Range partitioning of skewed groups into ordered, task-sized slices.

A window or a join sends all rows of a key to one task, and one customer or scorer can hold a large share of a
table. As in a distributed sort, a bounded sample identifies the large groups and their slice boundaries. The
sample only affects load balancing: every row is processed, and any choice of boundaries gives the same results.
Boundaries are fixed before any row is assigned, so slice assignment is deterministic across task retries.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.operators.small import collect_bounded, create_local_df
from payrisk.sources.scratch import store

SLICE = "_slice"

PARTITION_SETTINGS = [
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
]

# Use several slices per shuffle partition, so that hashing distributes them evenly. Capping the slice count
# bounds the sample, the broadcast boundaries and the broadcast summaries.
MIN_SLICE_ROWS_SETTING = "spark.payrisk.minSliceRows"
MIN_SLICE_ROWS = 1_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 100_000
SAMPLED_ROWS_PER_SLICE = 32

# Binary search levels that compare against plan literals. Deeper levels use a broadcast page of boundaries.
CONSTANT_LEVELS = 8


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries. Each of ``cuts`` is the JSON key of a slice's first row: group hash, then sort values."""

    spark: SparkSession
    group_hash: str
    row_key: Column
    key_type: str
    cuts: Sequence[str]
    cut_hashes: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[Column]
    ) -> "Slicing":
        """Compute slice boundaries for ``df``. Triggers a count and one scan of its key columns."""
        # Cast the keys so that another table's narrower key type produces the same hash.
        casts = "".join(
            f", CAST(`{name}` AS {df.schema[name].dataType.simpleString()})"
            for name in group
        )
        group_hash = f"xxhash64(0{casts})"
        row_key = F.struct(
            F.expr(group_hash).alias("hash"),
            *[value.alias(f"by{i}") for i, value in enumerate(order)],
        )
        keys = df.select(row_key.alias("key"))
        boundaries = _sample_slice_boundaries(keys)
        boundary_keys = [key for _, key in boundaries]
        boundary_hashes = [hash_value for hash_value, _ in boundaries]
        return cls(
            df.sparkSession,
            group_hash,
            row_key,
            keys.dtypes[0][1],
            boundary_keys,
            boundary_hashes,
        )

    @cached_property
    def is_cut(self) -> Column:
        """Whether the row's group is split into multiple slices."""
        hashes = ",".join(
            f"{hash_value}L" for hash_value in sorted(set(self.cut_hashes))
        )
        return F.expr(f"{self.group_hash} IN ({hashes})") if hashes else F.lit(False)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: the number of boundaries at or before the row, or 0 if its group is not split.

        Uses a binary search with one projection per level to stay within whole-stage codegen.
        """
        df = df.select(
            "*", F.when(self.is_cut, self.row_key).alias("_key"), F.lit(0).alias(SLICE)
        )
        for power in reversed(range(self._page_levels, len(self.cuts).bit_length())):
            pivots = self._parsed(
                F.lit(_to_json_array(self.cuts[2**power - 1 :: 2 ** (power + 1)]))
            )
            df = _binary_search_step(df, F.get(pivots, SLICE))
        if self._page_levels:
            df = df.join(F.broadcast(self._pages), SLICE, "left").select(
                *df.columns, "_page"
            )
        for depth, power in enumerate(reversed(range(self._page_levels))):
            df = _binary_search_step(
                df, F.get("_page", (2 * (F.col(SLICE) % 2**depth) + 1) * 2**power - 1)
            )
        return df.drop("_key", "_page")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of another table to every slice of its group."""
        if not self.cuts:
            return df.withColumn(SLICE, F.lit(0))
        joined = df.join(
            F.broadcast(self._spans), F.expr(self.group_hash) == F.col("_hash"), "left"
        )
        first_slice, last_slice = (
            F.coalesce(name, F.lit(0)) for name in ("_first", "_last")
        )
        return joined.select(
            *df.columns, F.explode(F.sequence(first_slice, last_slice)).alias(SLICE)
        )

    @property
    def _page_levels(self) -> int:
        return max(len(self.cuts).bit_length() - CONSTANT_LEVELS, 0)

    @cached_property
    def _pages(self) -> DataFrame:
        page_size = 2**self._page_levels
        pages = [
            _to_json_array(self.cuts[start : start + page_size])
            for start in range(0, len(self.cuts), page_size)
        ]
        pages_df = create_local_df(
            self.spark, enumerate(pages), f"{SLICE} int, _page string"
        )
        return store(pages_df.withColumn("_page", self._parsed(F.col("_page"))))

    @cached_property
    def _spans(self) -> DataFrame:
        """The first and last slice index of each split group."""
        spans = [
            (h, bisect_left(self.cut_hashes, h), bisect_right(self.cut_hashes, h))
            for h in set(self.cut_hashes)
        ]
        return create_local_df(self.spark, spans, "_hash bigint, _first int, _last int")

    def _parsed(self, boundaries_json: Column) -> Column:
        return F.from_json(boundaries_json, f"array<{self.key_type}>")


def _to_json_array(boundaries: Sequence[str]) -> str:
    return f"[{','.join(boundaries)}]"


def _binary_search_step(df: DataFrame, pivot: Column) -> DataFrame:
    return df.withColumn(
        SLICE, 2 * F.col(SLICE) + F.when(pivot <= F.col("_key"), 1).otherwise(0)
    )


def _rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    partition_counts = [
        int(spark.conf.get(setting) or 0) for setting in PARTITION_SETTINGS
    ]
    n_partitions = max(*partition_counts, spark.sparkContext.defaultParallelism)
    n_slices = min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES)
    return max(
        math.ceil(n_rows / n_slices),
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
    )


def _sample_slice_boundaries(keys: DataFrame) -> list[tuple[int, str]]:
    """Sample evenly spaced keys of each large group as sorted (hash, key) pairs; about ``MAX_SLICES`` at most."""
    n_rows = keys.count()
    slice_rows = _rows_per_slice(keys.sparkSession, n_rows)
    if n_rows <= slice_rows:
        return []
    stride = min(SAMPLED_ROWS_PER_SLICE, slice_rows)
    row_number = F.row_number().over(Window.partitionBy("key.hash").orderBy("key"))
    sample = keys.sample(fraction=stride / slice_rows, seed=0).withColumn(
        "place", row_number
    )
    boundaries = sample.where(F.col("place") % stride == 0).select(
        "key.hash", "place", F.to_json("key")
    )
    return [
        (h, key)
        for h, _, key in sorted(
            collect_bounded(boundaries, "slice boundaries", 2 * MAX_SLICES)
        )
    ]
