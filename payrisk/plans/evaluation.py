"""Evaluation of external scorers' late-payment predictions."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import metrics
from payrisk.operators.history import with_label
from payrisk.sources.warehouse import Warehouse

SCORER = ["scorer"]


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact AUC, Kolmogorov-Smirnov statistic, Gini and Brier score."""
    metrics_df = metrics.compute_exact_metrics(
        _load_scored_invoices(spark, data_dir), SCORER
    )
    return metrics_df.select(
        "scorer", "n_scored", "n_bad", "auc", "ks", "gini", "brier"
    )


def approx_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each scorer's AUC and Kolmogorov-Smirnov statistic to within 0.0012, without ranking the scores."""
    return metrics.compute_approx_metrics(
        _load_scored_invoices(spark, data_dir), SCORER
    )


def scorer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scorers by AUC, evaluating each on the invoices it scored."""
    ranked_df = metrics.rank_by_auc(
        metrics.compute_exact_metrics(_load_scored_invoices(spark, data_dir), SCORER),
        "scorer",
    )
    return ranked_df.select(
        "scorer", "place", "n_scored", "auc", "gini", "average_precision", "brier"
    )


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's monthly AUC, Gini and Brier score in long format, to track stability."""
    group_cols = ["scorer", "ref_month"]
    metrics_df = metrics.compute_exact_metrics(
        _load_scored_invoices(spark, data_dir), group_cols
    )
    return metrics_df.unpivot(
        group_cols, ["auc", "gini", "brier"], "metric", "metric_value"
    )


def score_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's empirical score CDFs for defaulted and non-defaulted invoices."""
    return metrics.compute_score_ecdf(
        metrics.build_threshold_table(_load_scored_invoices(spark, data_dir), SCORER),
        SCORER,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each scorer's ROC curve."""
    return metrics.roc_points(
        metrics.build_threshold_table(_load_scored_invoices(spark, data_dir), SCORER),
        SCORER,
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each scorer's precision-recall curve."""
    return metrics.precision_recall_points(
        metrics.build_threshold_table(_load_scored_invoices(spark, data_dir), SCORER),
        SCORER,
    )


def hard_class_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix, treating scores above 0.5 as predicted defaults."""
    return metrics.compute_confusion_counts(
        _load_scored_invoices(spark, data_dir), SCORER
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates across ten score bins."""
    return metrics.compute_calibration(_load_scored_invoices(spark, data_dir), SCORER)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise invoice count, customer count, total amount and defaults for each of the four risk bands."""
    return metrics.summarise_risk_bands(_load_scored_invoices(spark, data_dir), SCORER)


def _load_scored_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the non-null bureau scores and inner join them to the labelled invoices."""
    warehouse = Warehouse(spark, data_dir)
    scores_df = (
        warehouse.read("bureau_scores")
        .dropna(subset="score")
        .repartition("invoice_id")
        .distinct()
    )
    return scores_df.join(with_label(warehouse.invoices), "invoice_id")
