"""Weight of evidence (WoE) and information value (IV).

Let g and b be a group's shares of the feature's good and bad rows. The group's WoE is ln(g / b), so positive values
mean lower risk, and it contributes (g - b) * WoE to the feature's IV. Null values are excluded per feature.

Intermediate DataFrames carry ``n_good`` and ``n_bad`` counts, so rows may be pre-aggregated at any grain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from payrisk.functions.numbers import format_category, count_edges_below, percent
from payrisk.operators.distributions import (
    SKETCH_ACCURACY,
    bin_bounds,
    bin_number,
    compute_quantile_edges,
)
from payrisk.operators.lookups import CategoryTable
from payrisk.operators.reshape import alias_columns, summarise_categories, union_all
from payrisk.operators.sequences import with_rank
from payrisk.operators.small import limit_sketch_partitions, join_small, create_local_df
from payrisk.sources.scratch import materialize

# Keeps shares and logarithms finite when a group or a feature has only one class.
EPSILON = 1e-9
DEFAULT_BINS = 8
MEASURES = [
    "obs_pct",
    "good_row_pct",
    "bad_row_pct",
    "good_col_pct",
    "bad_col_pct",
    "good_bad_ratio",
    "woe",
    "iv",
]


def build_woe_table(
    df: DataFrame,
    features: Sequence[str],
    target: str = "label",
    bad_value: int | str = 1,
    bins: int | None = None,
) -> DataFrame:
    """Compute WoE per feature and category. If ``bins`` is set, numeric features use equal-frequency bins."""
    outcomes = with_outcome(df, target, bad_value)
    binned = [
        name
        for name in features
        if bins and isinstance(df.schema[name].dataType, NumericType)
    ]
    categorical = [name for name in features if name not in binned]
    counts = [count_outcomes_by_bin(outcomes, binned, bins)] if binned else []
    counts += [count_outcomes_by_category(outcomes, categorical)] if categorical else []
    return with_woe_measures(union_all(counts))


def with_outcome(
    df: DataFrame, target: str = "label", bad_value: int | str = 1
) -> DataFrame:
    """Add 0/1 indicator columns ``n_good`` and ``n_bad``, dropping rows with a null target."""
    is_bad = F.col(target) == bad_value
    labelled = df.where(F.col(target).isNotNull())
    return labelled.withColumns(
        {"n_good": (~is_bad).cast("int"), "n_bad": is_bad.cast("int")}
    )


def sum_outcomes(outcomes: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    return outcomes.groupBy(*by).agg(*alias_columns(_outcome_sum_exprs()))


def count_outcomes_by_category(
    outcomes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count good and bad outcomes per ``feature`` and ``category``."""
    return summarise_categories(outcomes, features, _outcome_sum_exprs())


def count_outcomes_by_bin(
    outcomes: DataFrame, features: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count outcomes per ``feature`` and non-empty equal-frequency ``bin``. Requires one row per observation."""
    edges = compute_quantile_edges(outcomes, features, bins)
    bin_exprs = [bin_number(F.col(name), edges[name]).alias(name) for name in features]
    binned = outcomes.unpivot(["n_good", "n_bad"], bin_exprs, "feature", "bin").where(
        F.col("bin").isNotNull()
    )
    edge_table = create_local_df(
        outcomes.sparkSession, edges.items(), "feature string, edges array<double>"
    )
    counts = join_small(
        sum_outcomes(binned, ["feature", "bin"]), edge_table, ["feature"]
    )
    return counts.select(
        "feature", "bin", *bin_bounds(F.col("bin"), F.col("edges")), "n_good", "n_bad"
    )


def count_outcomes_by_approx_bin(
    outcomes: DataFrame, feature: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count outcomes exactly in approximate quantile bins. Upper edges are observed values from a single sketch."""
    non_null = outcomes.where(F.col(feature).isNotNull())
    sketch = F.percentile_approx(
        feature, [i / bins for i in range(1, bins)], SKETCH_ACCURACY
    )
    cut_points, max_value = (
        limit_sketch_partitions(non_null).agg(sketch, F.max(feature)).first()
    )
    upper_edges = sorted({*cut_points, max_value}) if cut_points else [max_value]
    counts = sum_outcomes(
        non_null, [count_edges_below(F.col(feature), upper_edges[:-1]).alias("bin")]
    )
    bin_hi = F.lit(upper_edges)[F.col("bin")].cast("double")
    return counts.select(
        F.lit(feature).alias("feature"),
        "bin",
        bin_hi.alias("bin_hi"),
        "n_good",
        "n_bad",
    )


def with_woe_measures(counts: DataFrame) -> DataFrame:
    """Add ``n_obs`` and the ``MEASURES`` columns to the outcome counts per feature and group."""
    counts = materialize(counts)
    totals = sum_outcomes(counts, ["feature"]).withColumnsRenamed(
        {"n_good": "_good", "n_bad": "_bad"}
    )
    n_obs = F.col("n_good") + F.col("n_bad")
    good_share = F.col("n_good") / (F.col("_good") + EPSILON)
    bad_share = F.col("n_bad") / (F.col("_bad") + EPSILON)
    woe = F.log((good_share + EPSILON) / (bad_share + EPSILON))
    measures = {
        "n_obs": n_obs,
        "obs_pct": percent(n_obs, F.col("_good") + F.col("_bad")),
        **_row_percent_exprs(),
        "good_col_pct": 100 * good_share,
        "bad_col_pct": 100 * bad_share,
        "good_bad_ratio": good_share / (bad_share + EPSILON),
        "woe": woe,
        "iv": (good_share - bad_share) * woe,
    }
    return join_small(counts, totals, ["feature"]).select(
        *counts.columns, *alias_columns(measures)
    )


def with_total_rows(woe_table: DataFrame) -> DataFrame:
    """Append a total row per feature, flagged by ``is_total``, with its overall rates and information value."""
    totals = woe_table.groupBy("feature").agg(
        *alias_columns(
            {**_outcome_sum_exprs(), "n_obs": F.sum("n_obs"), "iv": F.sum("iv")}
        )
    )
    total_pcts = dict.fromkeys(["obs_pct", "good_col_pct", "bad_col_pct"], F.lit(100.0))
    totals = totals.withColumns(
        {
            "is_total": F.lit(True),
            "category": F.lit("total"),
            **total_pcts,
            **_row_percent_exprs(),
        }
    )
    return union_all([woe_table.withColumn("is_total", F.lit(False)), totals])


def round_measures(woe_table: DataFrame, decimals: int = 2) -> DataFrame:
    """Round the measures for display, using half-even rounding."""
    return woe_table.withColumns({name: F.bround(name, decimals) for name in MEASURES})


def rank_by_default_rate(
    woe_table: DataFrame, group_col: str = "category"
) -> DataFrame:
    """Rank each feature's categories or bins by descending default rate."""
    return with_rank(
        woe_table, ["feature"], [-F.col("n_bad") / F.col("n_obs"), group_col]
    )


def rank_by_information_value(
    woe_table: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per feature, ranked by descending IV. Features with fewer than two groups get an IV of 0."""
    feature_stats = woe_table.groupBy("feature").agg(
        F.sum("n_obs").alias("n_obs"),
        F.count("*").cast("int").alias("n_groups"),
        F.when(F.count("*") > 1, F.sum("iv")).alias("iv"),
    )
    all_features = create_local_df(
        woe_table.sparkSession, [(name,) for name in features], "feature string"
    )
    return with_rank(
        join_small(all_features, feature_stats, ["feature"], "left").fillna(0),
        [],
        [-F.col("iv"), "feature"],
    )


def with_woe(df: DataFrame, woe_table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``<feature>_woe`` columns, using 0 for null or unseen categories. Lookup size is estimated per feature."""
    dtypes = dict(df.dtypes)
    lookup = CategoryTable.measured(
        woe_table.select("feature", "category", "n_obs", F.col("woe").alias("value"))
    )
    for name in features:
        df = lookup.attach(
            df, name, format_category(F.col(name), dtypes[name]), f"{name}_woe"
        )
    return df.fillna(0.0, get_woe_column_names(features))


def get_woe_column_names(features: Sequence[str]) -> list[str]:
    return [f"{name}_woe" for name in features]


def _outcome_sum_exprs() -> Mapping[str, Column]:
    return {"n_good": F.sum("n_good"), "n_bad": F.sum("n_bad")}


def _row_percent_exprs() -> Mapping[str, Column]:
    n_obs = F.col("n_good") + F.col("n_bad")
    return {
        "good_row_pct": percent(F.col("n_good"), n_obs),
        "bad_row_pct": percent(F.col("n_bad"), n_obs),
    }
