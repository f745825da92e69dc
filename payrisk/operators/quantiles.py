"""Exact quantiles by iterative histogram refinement instead of sorting.

Spark's ``percentile`` gathers all distinct values of a group in one task. Here one scan builds a histogram with a
bounded number of bins, and each further scan subdivides only the bins that contain a target rank. Only bin counts
are shuffled, and only the bins at the target ranks are collected. Two or three scans usually suffice.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from payrisk.operators.reshape import unpivot_numeric
from payrisk.operators.sequences import Sequences
from payrisk.operators.small import (
    collect_bounded,
    constant,
    join_small,
    create_local_df,
    extend_schema,
)
from payrisk.sources.scratch import materialize

# Histogram resolution of the first scan and of each refinement. These bound the rows per group or bin in one task.
CELLS_PER_DOUBLING = 32
PARTS_PER_CELL = 65_536
# Up to this many bins, a range filter on the value is cheaper than looking up its group in the join.
MAX_COMPARED_CELLS = 32
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


class HistogramBin(NamedTuple):
    """A bin of the group ``series``, with observed minimum ``lo`` and maximum ``hi``. Its ranks start at ``first``."""

    series: tuple
    lo: float
    hi: float
    first: int
    size: int


class Quantiles(NamedTuple):
    n_values: int
    values: list[float | None]


def compute_column_quantiles(
    df: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles of each numeric column, ignoring nulls. All are None for a column without values."""
    quantiles = collect_grouped_quantiles(
        unpivot_numeric(df, features), ["feature"], probabilities
    )
    return {
        name: quantiles.get((name,), Quantiles(0, [None] * len(probabilities)))
        for name in features
    }


def compute_grouped_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a column per named quantile of the non-null column ``value``.

    The number of groups is unbounded, so results stay distributed: each group's distinct values are ranked in slices.
    """
    _validate_probabilities(probabilities.values())
    counts = materialize(values.groupBy(*by, "value").count())
    ranked = (
        Sequences.of(counts, by, ["value"])
        .with_running_sums({"seen": F.col("count")})
        .to_frame()
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("seen") > rank, F.col("value")))

    def quantile(q: float) -> Column:
        position = F.lit(Decimal(str(q))).cast("decimal(18,17)") * (
            F.col("seen_total") - 1
        ).cast("decimal(19,0)")
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1).cast("double")
        )

    return ranked.groupBy(*by).agg(
        *[quantile(q).alias(name) for name, q in probabilities.items()]
    )


def collect_grouped_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> dict[tuple, Quantiles]:
    """Collect exact quantiles of the non-null column ``value`` to the driver, for a modest number of groups.

    Quantile q interpolates linearly at the zero-based position q(m - 1) among a group's m sorted values.
    """
    _validate_probabilities(probabilities)
    bins, sizes = _find_candidate_bins(values, by, probabilities)
    positions = {
        group: [Fraction(str(q)) * (size - 1) for q in probabilities]
        for group, size in sizes.items()
    }
    target_ranks = {
        (group, rank)
        for group in sizes
        for pos in positions[group]
        for rank in (math.floor(pos), math.ceil(pos))
    }
    rank_values = find_values_at_ranks(values, by, bins, target_ranks)

    def interpolate(group: tuple, pos: Fraction) -> float:
        lower = rank_values[group, math.floor(pos)]
        upper = rank_values[group, math.ceil(pos)]
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * float(pos - math.floor(pos))
        )

    return {
        group: Quantiles(
            sizes[group], [interpolate(group, pos) for pos in positions[group]]
        )
        for group in sizes
    }


def find_values_at_ranks(
    values: DataFrame,
    by: Sequence[str],
    bins: Iterable[HistogramBin],
    target_ranks: Iterable[tuple[tuple, int]],
) -> dict[tuple[tuple, int], float]:
    """Find the ``value`` at each (group, zero-based rank) pair, starting from bins that cover these ranks."""
    rank_values = {}
    while True:
        bins_by_group, unresolved = defaultdict(list), defaultdict(list)
        for bin_ in bins:
            bins_by_group[bin_.series].append(bin_)
        for group, rank in target_ranks:
            bin_ = next(
                bin_
                for bin_ in bins_by_group[group]
                if 0 <= rank - bin_.first < bin_.size
            )
            if rank == bin_.first or bin_.lo == bin_.hi:
                rank_values[group, rank] = bin_.lo
            elif rank == bin_.first + bin_.size - 1:
                rank_values[group, rank] = bin_.hi
            else:
                unresolved[bin_].append(rank)
        if not unresolved:
            return rank_values
        bins = _refine_bins(values, by, unresolved)
        target_ranks = [
            (bin_.series, rank) for bin_, ranks in unresolved.items() for rank in ranks
        ]


def _validate_probabilities(probabilities: Collection[float]) -> None:
    if not all(0 <= q <= 1 for q in probabilities):
        raise ValueError(f"Quantiles lie between 0 and 1, got {list(probabilities)}")


def _build_histogram(
    values: DataFrame, by: Sequence[str], *bin_keys: Column
) -> DataFrame:
    histogram = values.groupBy(*by, *bin_keys).agg(
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.count("*").alias("size"),
    )
    return histogram.withColumn(
        "first",
        F.sum("size").over(Window.partitionBy(*by).orderBy("lo")) - F.col("size"),
    )


def _find_candidate_bins(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> tuple[list[HistogramBin], dict[tuple, int]]:
    """Return initial candidate bins and group sizes. Log-scale bins need no known range and stay few for doubles."""
    magnitude = F.floor(F.log(F.abs("value")) * (CELLS_PER_DOUBLING / math.log(2)))
    bins = _build_histogram(values, by, F.signum("value"), magnitude)
    bins = bins.withColumn("total", F.sum("size").over(Window.partitionBy(*by)))
    is_candidate = F.exists(
        F.lit([float(q) for q in probabilities]),
        lambda q: (q * (F.col("total") - 1)).between(
            F.col("first") - 1, F.col("first") + F.col("size")
        ),
    )
    candidates = bins.where(is_candidate).select(
        F.struct(*by).alias("series"), "lo", "hi", "first", "size", "total"
    )
    rows = collect_bounded(candidates, "quantiles asked for at once")
    return (
        [
            HistogramBin(tuple(row.series), row.lo, row.hi, row.first, row.size)
            for row in rows
        ],
        {tuple(row.series): row.total for row in rows},
    )


def _refine_bins(
    values: DataFrame, by: Sequence[str], ranks_by_bin: Mapping[HistogramBin, list[int]]
) -> list[HistogramBin]:
    """Split bins into equal-width sub-bins, or distinct values if small, in one scan. Keep those with target ranks."""
    bins = list(ranks_by_bin)
    value = F.col("value")
    value_type = values.schema["value"].dataType
    schema = extend_schema(
        values.select(*by),
        _lo=value_type,
        _hi=value_type,
        _cell=IntegerType(),
        _big=BooleanType(),
    )
    bounds = [
        (*bin_.series, bin_.lo, bin_.hi, i, bin_.size > PARTS_PER_CELL)
        for i, bin_ in enumerate(bins)
    ]
    if len(bins) <= MAX_COMPARED_CELLS:
        values = values.where(
            reduce(or_, [value.between(bin_.lo, bin_.hi) for bin_ in bins])
        )
    binned = join_small(
        values, create_local_df(values.sparkSession, bounds, schema), by
    )
    binned = binned.where(value.between(F.col("_lo"), F.col("_hi")))
    sub_bin_index = F.when(
        F.col("_big"), F.width_bucket("value", "_lo", "_hi", PARTS_PER_CELL)
    )
    sub_bins = _build_histogram(binned, ["_cell"], F.coalesce(sub_bin_index, value))

    offsets = [
        [rank - bin_.first for rank in ranks] for bin_, ranks in ranks_by_bin.items()
    ]
    has_target_rank = F.exists(
        constant(offsets, "array<array<bigint>>")[F.col("_cell")],
        lambda offset: (offset - F.col("first")).between(0, F.col("size") - 1),
    )
    rows = collect_bounded(
        sub_bins.where(has_target_rank).select("_cell", "lo", "hi", "first", "size"),
        "wanted ranks",
    )
    return [
        HistogramBin(bins[i].series, lo, hi, bins[i].first + first, size)
        for i, lo, hi, first, size in rows
    ]
