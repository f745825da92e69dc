"""Feature drift between a model's training data and later periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numbers import count_edges_below, to_canonical_string
from payrisk.operators.evidence import DEFAULT_BINS, EPSILON
from payrisk.operators.quantiles import compute_column_quantiles
from payrisk.operators.reshape import alias_columns
from payrisk.operators.small import join_small
from payrisk.sources.scratch import materialize

# Values within this relative tolerance of a bin edge count as equal to it, so rounding error can't change their bin.
BIN_EDGE_TOLERANCE = 1e-9


def compute_psi(
    train_df: DataFrame,
    later_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    period: str = "ref_month",
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute the population stability index ``psi`` and its underlying counts per feature and period of ``later_df``.

    Each category is its own bin, numeric values use equal-frequency bins from the training data, and nulls get a
    separate bin. A bin with share t in training and share s in the period contributes (s - t) * ln(s / t).
    ``n_unseen`` counts the period's rows in bins not seen in training. The result is empty if ``train_df`` is empty.
    """
    dtypes = dict(train_df.dtypes)
    bin_exprs = {
        name: to_canonical_string(F.col(name), dtypes[name]) for name in categorical
    }
    quantiles = (
        compute_column_quantiles(train_df, numeric, [i / bins for i in range(1, bins)])
        if numeric
        else {}
    )
    for name, (_, cuts) in quantiles.items():
        edges = [
            cut + BIN_EDGE_TOLERANCE * max(1, abs(cut))
            for cut in cuts
            if cut is not None
        ]
        bin_exprs[name] = count_edges_below(F.col(name), edges).cast("string")

    def count_by_bin(df: DataFrame, by: list[str], count_col: str) -> DataFrame:
        unpivoted = df.unpivot(by, alias_columns(bin_exprs), "feature", "value")
        counts = unpivoted.groupBy(*by, "feature", "value").agg(
            F.count("*").alias(count_col)
        )
        return materialize(
            counts.select(*by, "feature", F.struct("value").alias("group"), count_col)
        )

    def with_totals(
        counts: DataFrame, by: list[str], count_col: str, dataset: str
    ) -> DataFrame:
        n_null = F.sum(
            F.when(F.col("group.value").isNull(), F.col(count_col)).otherwise(0)
        )
        totals = counts.groupBy(*by).agg(
            F.sum(count_col).alias(f"n_{dataset}"), n_null.alias(f"n_{dataset}_null")
        )
        return join_small(counts, totals, by)

    train_counts = with_totals(
        count_by_bin(train_df, [], "n_before"), ["feature"], "n_before", "train"
    )
    later_counts = with_totals(
        count_by_bin(later_df, [period], "n_now"), [period, "feature"], "n_now", "later"
    )

    # Start from the PSI of a period with every bin empty, so that only the bins present in a period need a row.
    t = F.coalesce(F.col("n_before") / F.col("n_train"), F.lit(0.0))
    s = F.col("n_now") / F.col("n_later")
    empty_bin_term = _psi_term(F.lit(0.0), t)
    base_psi = train_counts.groupBy("feature", "n_train", "n_train_null").agg(
        F.sum(empty_bin_term).alias("start")
    )
    deltas = (
        later_counts.join(train_counts, ["feature", "group"], "left")
        .groupBy(period, "feature", "n_later", "n_later_null")
        .agg(
            F.sum(
                F.when(F.col("n_before").isNull(), F.col("n_now")).otherwise(0)
            ).alias("n_unseen"),
            F.sum(_psi_term(s, t) - empty_bin_term).alias("change"),
        )
    )
    count_cols = ["n_train", "n_later", "n_train_null", "n_later_null", "n_unseen"]
    psi = F.greatest(F.col("start") + F.col("change"), F.lit(0.0))
    return join_small(deltas, base_psi, ["feature"]).select(
        period, "feature", *count_cols, psi.alias("psi")
    )


def _psi_term(s: Column, t: Column) -> Column:
    return (s - t) * F.log((s + EPSILON) / (t + EPSILON))
