"""Lookups of fitted values by category, with support for high cardinality and data skew."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from payrisk.operators import small

BYTES_PER_ENTRY = 64
MAX_CONSTANT_ENTRIES = 256


@dataclass(frozen=True)
class CategoryTable:
    """Lookup table of ``n_obs`` and ``value``, keyed by ``feature`` and ``category``.

    ``totals`` holds each feature's observation count and estimated size in bytes. Very small tables are collected
    into ``constants`` instead, which avoids a join per feature on every lookup.
    """

    entries: DataFrame
    totals: Mapping[str, tuple[int, int]]
    constants: Sequence[Row] | None = None

    @classmethod
    def measured(cls, entries: DataFrame) -> "CategoryTable":
        if (
            len(head_rows := entries.take(MAX_CONSTANT_ENTRIES + 1))
            <= MAX_CONSTANT_ENTRIES
        ):
            return cls(entries, {}, head_rows)
        totals = entries.groupBy("feature").agg(
            F.sum("n_obs"), F.sum(_estimate_entry_bytes())
        )
        return cls(
            entries,
            {
                name: (n_obs, n_bytes)
                for name, n_obs, n_bytes in small.collect_bounded(totals, "features")
            },
        )

    def attach(
        self, rows: DataFrame, feature: str, category: Column, name: str
    ) -> DataFrame:
        """Add the lookup value for each row's category as column ``name``, or null for null or unseen categories.

        If a feature's entries are too large to broadcast, a category is still broadcast when its share of the rows
        is at least its share of the byte limit. Only rare categories are resolved by a shuffle join, in which all
        other rows are salted to avoid skew.
        """
        if self.constants is not None:
            values = {
                entry.category: entry.value
                for entry in self.constants
                if entry.feature == feature
            }
            value_type = self.entries.schema["value"].dataType.simpleString()
            return rows.withColumn(
                name, small.constant(values, f"map<string, {value_type}>")[category]
            )
        n_obs, n_bytes = self.totals.get(feature, (0, 0))
        entries = self.entries.where(F.col("feature") == feature)
        join_key = F.col("category").alias("_category")
        keyed = rows.withColumn("_category", category)
        if n_bytes <= small.MAX_BROADCAST_BYTES:
            joined = keyed.join(
                F.broadcast(entries.select(join_key, F.col("value").alias(name))),
                "_category",
                "left",
            )
            return joined.select(*rows.columns, name)

        is_frequent = (
            F.col("n_obs") / n_obs * small.MAX_BROADCAST_BYTES
            >= _estimate_entry_bytes()
        )
        frequent = entries.where(is_frequent).select(
            join_key, F.col("value").alias("_frequent")
        )
        rare = entries.where(~is_frequent).select(
            _salted("category", F.lit(0)), F.col("value").alias("_rare")
        )
        needs_lookup = F.col("_frequent").isNull() & F.col("_category").isNotNull()
        salt = F.when(needs_lookup, 0).otherwise(F.hash(*rows.columns).bitwiseOR(1))
        joined = keyed.join(F.broadcast(frequent), "_category", "left").select(
            "*", _salted("_category", salt)
        )
        return joined.join(rare, "_salted", "left").select(
            *rows.columns, F.coalesce("_frequent", "_rare").alias(name)
        )


def _salted(category: str, salt: Column) -> Column:
    """Pack category and salt into one struct, as the optimizer would otherwise drop a constant salt from the join keys."""
    return F.struct(F.col(category).alias("category"), salt.alias("salt")).alias(
        "_salted"
    )


def _estimate_entry_bytes() -> Column:
    return F.octet_length("category") + BYTES_PER_ENTRY
