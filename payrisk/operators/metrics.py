"""Evaluation metrics for default prediction.

Inputs must have a non-null ``score``, a ``label`` (1 is bad) and any grouping columns listed in ``by``.
Ranking metrics are null for a group with only one class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.numbers import count_edges_below
from payrisk.functions.outcomes import DECISION_THRESHOLD, is_flagged, risk_band
from payrisk.operators.reshape import alias_columns
from payrisk.operators.sequences import Sequences, with_rank
from payrisk.operators.small import limit_sketch_partitions
from payrisk.sources.scratch import store

# Each class is approximated by this many evenly spaced quantiles from a sketch of this accuracy. The CDF error is
# then at most 1 / (2 * points) + 1 / accuracy, and the AUC and KS errors are at most twice that: 0.0012.
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 10_000


def build_threshold_table(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the table used for all exact metrics and curves, with one row per distinct score in each group.

    ``n_bad`` and ``n_good`` count the rows with that score, ``tp`` and ``fp`` those with at least that score, and
    ``tp_total`` and ``fp_total`` all rows of the group. ``point_no`` ranks scores in descending order. The table can
    be as large as its input, so the running sums are computed in slices.
    """
    counts = store(_count_classes_by_score(scored, by))
    increments = {"point_no": F.lit(1), "tp": F.col("n_bad"), "fp": F.col("n_good")}
    return (
        Sequences.of(counts, by, [-F.col("score")])
        .with_running_sums(increments)
        .to_frame()
    )


def summarise_thresholds(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact AUC, Kolmogorov-Smirnov statistic, Gini, average precision and, for probabilities, Brier score."""
    score = F.col("score")
    n_bad = F.col("n_bad")
    n_good = F.col("n_good")
    n_scored = F.sum(n_bad + n_good)
    brier = F.sum(n_bad * (1 - score) * (1 - score) + n_good * score * score) / n_scored
    metrics = {
        "n_scored": n_scored,
        "n_bad": F.sum(n_bad),
        "auc": _auc(),
        "ks": _ks(),
        "gini": 2 * _auc() - 1,
        "average_precision": F.when(
            F.sum(n_good) > 0, F.try_divide(F.sum(n_bad * _precision()), F.sum(n_bad))
        ),
        "brier": F.when(F.bool_and(score.between(0, 1)), brier),
    }
    return thresholds.groupBy(*by).agg(*alias_columns(metrics))


def compute_exact_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with all metrics from ``summarise_thresholds``."""
    return summarise_thresholds(build_threshold_table(scored, by), by)


def rank_by_auc(metrics: DataFrame, name_col: str) -> DataFrame:
    """Add ``place``, the rank by descending AUC, with nulls last and ties broken by ``name_col``."""
    return with_rank(metrics, [], [F.col("auc").isNull(), -F.col("auc"), name_col])


def compute_score_ecdf(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the empirical CDF of the scores for each class."""

    def class_cdf(count_col: str, cum_col: str) -> Column:
        return F.try_divide(
            F.col(f"{cum_col}_total") - F.col(cum_col) + F.col(count_col),
            F.col(f"{cum_col}_total"),
        )

    cdfs = {"cdf_bad": class_cdf("n_bad", "tp"), "cdf_good": class_cdf("n_good", "fp")}
    return thresholds.select(*by, "score", "n_bad", "n_good", *alias_columns(cdfs))


def roc_points(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all points of the ROC curve, including the origin."""
    rates = {
        "fpr": F.try_divide("fp", "fp_total"),
        "tpr": F.try_divide("tp", "tp_total"),
    }
    return _prepend_curve_origin(thresholds, by).select(
        *by, "point_no", "threshold", "tp", "fp", *alias_columns(rates)
    )


def precision_recall_points(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all points of the precision-recall curve, starting at precision 1 and recall 0."""
    is_origin = F.col("point_no") == 0
    rates = {
        "precision_value": F.when(is_origin, 1.0).otherwise(_precision()),
        "recall_value": F.when(is_origin, 0.0).otherwise(
            F.try_divide("tp", "tp_total")
        ),
    }
    return _prepend_curve_origin(thresholds, by).select(
        *by, "point_no", "threshold", *alias_columns(rates)
    )


def compute_approx_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate AUC and the Kolmogorov-Smirnov statistic from one quantile sketch per class, avoiding a full sort.

    The sketch bounds rank error, so the error bound also holds for clustered or tied scores.
    """
    midpoints = F.expr(
        f"array({', '.join(str((i + 0.5) / SKETCH_POINTS) for i in range(SKETCH_POINTS))})"
    )
    sketch = F.percentile_approx("score", midpoints, SKETCH_ACCURACY)
    sketches = (
        limit_sketch_partitions(scored)
        .groupBy(*by, "label")
        .agg(F.count("*").alias("size"), sketch.alias("points"))
    )
    points = sketches.withColumn("score", F.explode("points"))
    class_sizes = {
        "all_bad": F.max(F.col("size") * F.col("label")),
        "all_good": F.max(F.col("size") * (1 - F.col("label"))),
    }
    score_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    thresholds = _count_classes_by_score(points, by, **class_sizes).withColumns(
        {
            "tp": F.sum("n_bad").over(score_window),
            "fp": F.sum("n_good").over(score_window),
            "tp_total": F.sum("n_bad").over(Window.partitionBy(*by)),
            "fp_total": F.sum("n_good").over(Window.partitionBy(*by)),
        }
    )
    metrics = {
        "n_scored": F.max("all_bad") + F.max("all_good"),
        "n_bad": F.max("all_bad"),
        "approx_auc": _auc(),
        "approx_ks": _ks(),
    }
    return thresholds.groupBy(*by).agg(*alias_columns(metrics))


def compute_confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and false positive rate, flagging scores above ``threshold``."""
    flagged = is_flagged(F.col("score"), threshold)
    is_bad = F.col("label") == 1
    conditions = {
        "tp": flagged & is_bad,
        "fp": flagged & ~is_bad,
        "fn": ~flagged & is_bad,
        "tn": ~flagged & ~is_bad,
    }
    counts = scored.groupBy(*by).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    tp, fp, fn, tn = (F.col(name) for name in conditions)
    return counts.withColumns(
        {
            "precision_value": F.try_divide(tp, tp + fp),
            "recall_value": F.try_divide(tp, tp + fn),
            "false_positive_rate": F.try_divide(fp, fp + tn),
        }
    )


def compute_calibration(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed default rate per equal-width score bin (lower edge inclusive)."""
    bin_index = count_edges_below(
        F.col("score"), [i / bins for i in range(1, bins)], inclusive=True
    )
    return scored.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("n_scored"),
        F.sum("label").alias("n_bad"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("default_rate"),
    )


def summarise_risk_bands(
    scored_invoices: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute invoice, customer and default counts, total amount and default rate per collection risk band."""
    return scored_invoices.groupBy(
        *by, risk_band(F.col("score")).alias("risk_band")
    ).agg(
        F.count("*").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("label").alias("n_bad"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.avg("label").alias("default_rate"),
    )


def compute_default_rates(labelled: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute the invoice count, default count and default rate per group."""
    return labelled.groupBy(*by).agg(
        F.count("*").alias("n_invoices"),
        F.sum("label").alias("n_bad"),
        F.avg("label").alias("default_rate"),
    )


def _count_classes_by_score(
    scored: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    counts = {
        "n_bad": F.count_if(F.col("label") == 1),
        "n_good": F.count_if(F.col("label") != 1),
    }
    return scored.groupBy(*by, "score").agg(*alias_columns({**counts, **extra_aggs}))


def _precision() -> Column:
    return F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))


def _auc() -> Column:
    """Compute AUC as the fraction of (bad, good) pairs where the bad row scores higher, counting ties as half."""
    concordant_pairs = F.sum(F.col("n_good") * (F.col("tp") - F.col("n_bad") / 2))
    return F.try_divide(
        concordant_pairs, F.sum("n_bad").cast("double") * F.sum("n_good")
    )


def _ks() -> Column:
    return F.max(F.abs(F.try_divide("tp", "tp_total") - F.try_divide("fp", "fp_total")))


def _prepend_curve_origin(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepend point 0, where no rows are flagged, to each group's curve."""
    point = F.struct("point_no", F.col("score").alias("threshold"), "tp", "fp")
    origin = F.struct(
        *alias_columns(
            {
                "point_no": F.lit(0),
                "threshold": F.lit(None),
                "tp": F.lit(0),
                "fp": F.lit(0),
            }
        )
    )
    points = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return thresholds.select(*by, "tp_total", "fp_total", F.inline(points))
