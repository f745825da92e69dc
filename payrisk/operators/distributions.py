"""Statistics for summary tables, histograms, density curves, bar charts and correlation heatmaps."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.numbers import clip, count_edges_below, percent, round_half_even
from payrisk.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    compute_grouped_quantiles,
)
from payrisk.operators.reshape import (
    unpivot_numeric,
    summarise_categories,
    summarise_columns,
)
from payrisk.operators.sequences import Sequences, with_rank
from payrisk.operators.small import limit_sketch_partitions, join_small, create_local_df
from payrisk.sources.scratch import materialize

TAIL_QUANTILES = (0.01, 0.99)
SUMMARY_COLUMNS = [
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
]
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def describe(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feature, optionally by group."""
    if by:
        quartiles = compute_grouped_quantiles(
            unpivot_numeric(df, features, by), [*by, "feature"], QUARTILES
        )
    else:
        quartiles = _build_quantile_table(df, features, QUARTILES)
    join_key = F.struct(*by, "feature").alias("series")
    summary = (
        compute_moments(df, features, by)
        .select("*", join_key)
        .join(quartiles.select(join_key, *QUARTILES), "series", "left")
    )
    return summary.select(*by, "feature", *SUMMARY_COLUMNS)


def compute_moments(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all ``describe`` statistics except the quartiles in a single scan."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = F.when(~F.isnan(name), F.col(name).cast("double"))
        return {
            "n_values": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return summarise_columns(df, features, build_aggregates, by)


def exact_percentiles(
    df: DataFrame, features: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Return one row per feature and percentile, with a null value for features that have no values."""
    quantiles = compute_column_quantiles(df, features, [pct / 100 for pct in pcts])
    rows = [
        (name, pct, value, n)
        for name, (n, values) in quantiles.items()
        for pct, value in zip(pcts, values)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, pct int, quantile_value double, n_values bigint",
    )


def approx_percentiles(
    df: DataFrame, features: Sequence[str], pcts: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Estimate percentiles for any number of groups in one scan. Each is an observed value near the target rank."""
    sketch = F.percentile_approx("value", [pct / 100 for pct in pcts], SKETCH_ACCURACY)
    grouped = unpivot_numeric(limit_sketch_partitions(df), features, by).groupBy(
        "feature", *by
    )
    stats = grouped.agg(
        F.count("*").alias("n_values"),
        F.lit(list(pcts)).alias("pct"),
        sketch.alias("quantile_value"),
    )
    return stats.select(
        "feature", *by, "n_values", F.inline(F.arrays_zip("pct", "quantile_value"))
    )


def winsorize(
    df: DataFrame, features: Sequence[str], tails: tuple[float, float] = TAIL_QUANTILES
) -> DataFrame:
    """Add ``<feature>_clipped``: each feature clipped to its lower and upper tail quantiles."""
    bounds = compute_column_quantiles(df, features, tails)
    return df.withColumns(
        {
            f"{name}_clipped": clip(F.col(name), *bounds[name].values)
            for name in features
        }
    )


def compute_clip_bounds(
    df: DataFrame, features: Sequence[str], tails: tuple[float, float] = TAIL_QUANTILES
) -> DataFrame:
    """Return ``n_values`` and the ``lo`` and ``hi`` quantiles per non-empty ``feature``. (0, 1) disables clipping."""
    return _build_quantile_table(df, features, {"lo": tails[0], "hi": tails[1]})


def compute_histogram(
    df: DataFrame,
    features: Sequence[str],
    bins: int = 30,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins, including empty ones, after clipping to ``compute_clip_bounds``."""
    clipped, bounds = _clip_values(df, features, bounds)
    padding = F.when(F.col("lo") == F.col("hi"), 0.5).otherwise(0.0)
    start = F.col("lo") - padding
    width = (F.col("hi") + padding) - start
    bin_idx = F.least(
        F.floor(bins * (F.col("value") - start) / width), F.lit(bins - 1)
    ).cast("int")
    counts = clipped.groupBy("feature", bin_idx.alias("bin")).count()
    bin_count = F.coalesce("count", F.lit(0))
    return join_small(
        _explode_grid(bounds, "bin", bins), counts, ["feature", "bin"], "left"
    ).select(
        "feature",
        "bin",
        (start + F.col("bin") * width / bins).alias("bin_lo"),
        (start + (F.col("bin") + 1) * width / bins).alias("bin_hi"),
        bin_count.alias("n_values"),
        percent(bin_count, F.col("n_values")).alias("share_pct"),
    )


def density_curve(
    df: DataFrame,
    features: Sequence[str],
    points: int = 200,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the clipped values on a uniform grid, using Scott's bandwidth.

    Each distinct value contributes only to grid points within the kernel cutoff. The bandwidth shrinks as the data
    grows, so on a large table each value affects only a few points.
    """
    clipped, bounds = _clip_values(df, features, bounds)
    bounds = bounds.where(F.col("lo") < F.col("hi"))
    stddevs = clipped.groupBy("feature").agg(F.stddev_samp("value").alias("spread"))
    kernels = materialize(
        join_small(stddevs, bounds, ["feature"]).withColumn(
            "h", F.col("spread") * F.pow("n_values", -0.2)
        )
    )
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    # Express each value's position and kernel bandwidth in grid steps.
    scaled = join_small(
        clipped.groupBy("feature", "value").count(), kernels, ["feature"]
    ).select(
        "feature",
        "count",
        ((F.col("value") - F.col("lo")) / step).alias("centre"),
        (F.col("h") / step).alias("width"),
    )
    centre = F.col("centre")
    radius = KERNEL_CUTOFF * F.col("width")
    first = F.greatest(F.floor(centre - radius), F.lit(0))
    last = F.least(F.ceil(centre + radius), F.lit(points - 1))
    kernel_sums = (
        scaled.withColumn(
            "point_no", F.explode(F.sequence(first.cast("int"), last.cast("int")))
        )
        .withColumn("z", (F.col("point_no") - centre) / F.col("width"))
        .groupBy("feature", "point_no")
        .agg(
            F.sum(F.col("count") * F.exp(-0.5 * F.col("z") * F.col("z"))).alias("mass")
        )
    )
    x = F.col("lo") + F.col("point_no") * step
    density = F.coalesce("mass", F.lit(0.0)) / (
        F.col("n_values") * F.col("h") * math.sqrt(2 * math.pi)
    )
    curve = join_small(
        _explode_grid(kernels, "point_no", points),
        kernel_sums,
        ["feature", "point_no"],
        "left",
    )
    return curve.select("feature", "point_no", x.alias("x"), density.alias("density"))


def compute_quantile_edges(
    df: DataFrame, features: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return the distinct edges of up to ``bins`` equal-frequency bins per feature, from its minimum to its maximum."""
    if bins < 1:
        raise ValueError(f"At least one bin is needed, got {bins}")
    quantiles = compute_column_quantiles(
        df, features, [i / bins for i in range(bins + 1)]
    )
    return {
        name: sorted(set(values) - {None}) for name, (_, values) in quantiles.items()
    }


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index of a value. Bins are right-inclusive, and the first also includes its lower edge."""
    return count_edges_below(value, edges[1:-1])


def bin_bounds(bin_idx: Column, edges: Column) -> list[Column]:
    """Return a bin's ``bin_lo`` and ``bin_hi``. If there is only one edge, it is used for both."""
    upper = F.coalesce(F.get(edges, bin_idx + 1), F.get(edges, bin_idx))
    return [
        F.get(edges, bin_idx).cast("double").alias("bin_lo"),
        upper.cast("double").alias("bin_hi"),
    ]


def with_quantile_bin(df: DataFrame, feature: str, bins: int) -> DataFrame:
    """Add ``bin``, ``bin_lo`` and ``bin_hi``, which are null where the feature is null."""
    edges = compute_quantile_edges(df, [feature], bins)[feature]
    return df.withColumn("bin", bin_number(F.col(feature), edges)).select(
        "*", *bin_bounds(F.col("bin"), F.lit(edges))
    )


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows in each non-null category of each feature."""
    return summarise_categories(df, features, {"n_obs": F.count("*")})


def with_category_percentages(counts: DataFrame) -> DataFrame:
    """Add each category's percentage and frequency rank within its feature to the output of ``count_categories``."""
    ordered = Sequences.of(
        materialize(counts), ["feature"], [-F.col("n_obs"), "category"]
    )
    ranked = ordered.with_running_sums(
        {"place": F.lit(1), "seen": F.col("n_obs")}
    ).to_frame()
    share = percent(F.col("n_obs"), F.col("seen_total"))
    return ranked.select(
        *counts.columns, share.alias("share_pct"), F.col("place").cast("int")
    )


def compute_category_means(
    totals: DataFrame, features: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Compute a measure's mean per category, ranked ascending. Input rows must have ``total`` and ``n_values``."""
    mean = F.try_divide(F.sum("total"), F.sum("n_values"))
    means = summarise_categories(
        totals, features, {"n_values": F.sum("n_values"), "mean_value": mean}
    )
    ranked = with_rank(
        means, ["feature"], [F.col("mean_value").isNull(), "mean_value", "category"]
    )
    return ranked.withColumn(
        "mean_value", round_half_even(F.col("mean_value"), decimals)
    )


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r between each feature and every earlier one, using pairwise-complete rows.

    One aggregation computes the moments for each null pattern, and each pair merges the patterns where both are present.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[:i]]
    numeric_df = df.select(
        *[
            F.when(~F.isnan(name), F.col(name).cast("double")).alias(name)
            for name in features
        ]
    )
    agg_funcs = {"mean": F.avg, "variance": F.var_pop, "least": F.min, "most": F.max}

    def build_pair_stats(pair_id: int, a: str, b: str) -> Column:
        column_stats = [
            F.struct(*[agg(name).alias(label) for label, agg in agg_funcs.items()])
            for name in (a, b)
        ]
        joint_stats = [
            F.lit(pair_id).alias("pair"),
            F.count("*").alias("n"),
            F.covar_pop(a, b).alias("covariance"),
        ]
        return F.struct(
            *joint_stats, column_stats[0].alias("a"), column_stats[1].alias("b")
        )

    null_patterns = numeric_df.groupBy(*map(F.isnull, features))
    partials = null_patterns.agg(
        F.array(*[build_pair_stats(i, *pair) for i, pair in enumerate(pairs)]).alias(
            "parts"
        )
    )
    n, window = F.col("n"), Window.partitionBy("pair")
    deltas = {
        f"d{s}": F.col(s)["mean"]
        - F.sum(n * F.col(s)["mean"]).over(window) / F.sum(n).over(window)
        for s in "ab"
    }
    partials = (
        partials.select(F.inline("parts"))
        .where("covariance IS NOT NULL")
        .withColumns(deltas)
    )

    norm_a, norm_b = (
        F.sqrt(F.sum(n * (F.col(s)["variance"] + F.col(f"d{s}") ** 2))) for s in "ab"
    )
    r = F.try_divide(
        F.sum(n * (F.col("covariance") + F.col("da") * F.col("db"))), norm_a * norm_b
    )
    both_vary = (F.min("a.least") < F.max("a.most")) & (
        F.min("b.least") < F.max("b.most")
    )
    pearson_r = F.when(both_vary, clip(r, -1.0, 1.0))
    corr_df = partials.groupBy("pair").agg(
        F.sum(n).alias("n_pairs"), pearson_r.alias("pearson_r")
    )
    pair_rows = [(pair_id, a, b) for pair_id, (a, b) in enumerate(pairs)]
    pairs_df = create_local_df(
        df.sparkSession, pair_rows, "pair int, feature_a string, feature_b string"
    )
    return (
        join_small(pairs_df, corr_df, ["pair"], "left")
        .fillna({"n_pairs": 0})
        .drop("pair")
    )


def _build_quantile_table(
    df: DataFrame, features: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    quantiles = compute_column_quantiles(df, features, list(probabilities.values()))
    schema = ", ".join(
        [
            "feature string",
            "n_values bigint",
            *[f"{name} double" for name in probabilities],
        ]
    )
    return create_local_df(
        df.sparkSession,
        [(name, n, *values) for name, (n, values) in quantiles.items() if n],
        schema,
    )


def _clip_values(
    df: DataFrame, features: Sequence[str], bounds: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the unpivoted values clipped to ``lo`` and ``hi``, along with the bounds table."""
    values = unpivot_numeric(df, features)
    bounds = compute_clip_bounds(df, features) if bounds is None else bounds
    clipped = clip(F.col("value"), F.col("lo"), F.col("hi"))
    return join_small(values, bounds, ["feature"]).withColumn("value", clipped), bounds


def _explode_grid(features_df: DataFrame, name: str, size: int) -> DataFrame:
    return features_df.withColumn(
        name, F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    )
