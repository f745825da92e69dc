"""Modelling jobs: out-of-time comparison of model variants and monthly walk-forward backtesting."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.dates import date_literal
from payrisk.models.variants import (
    BOOSTED_ENGINEERED,
    VARIANTS,
    SingleClassError,
    ModelVariant,
    get_required_columns,
    save_model,
    with_score,
)
from payrisk.operators import metrics
from payrisk.operators.cleaning import Customers
from payrisk.operators.features import (
    BASELINE_COLUMNS,
    baseline_table,
    engineered_table,
)
from payrisk.operators.reshape import union_all, union_with_source
from payrisk.operators.small import collect_bounded, join_small, create_local_df
from payrisk.operators.splits import TEST_SHARE, is_training, split_by_group, time_split
from payrisk.session import run_concurrently, shuffles_sized_for
from payrisk.sources.schemas import INVOICE_KEYS, TIME_ORDER
from payrisk.sources.scratch import materialize, store
from payrisk.sources.warehouse import Warehouse


def build_train_test_table(
    invoices: DataFrame,
    customers: Customers,
    feature_cols: Sequence[str],
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Return the keys, time-based split, label and requested features for every historical invoice."""
    build_features = (
        baseline_table
        if set(feature_cols) <= set(BASELINE_COLUMNS)
        else engineered_table
    )
    table, split = run_concurrently(
        invoices.sparkSession,
        [
            partial(build_features, invoices, customers),
            partial(time_split, invoices, test_share),
        ],
    )
    return table.select(*INVOICE_KEYS, split.alias("split"), "label", *feature_cols)


def build_modelling_table(
    invoices: DataFrame,
    customers: Customers,
    feature_cols: Sequence[str],
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Materialise ``build_train_test_table`` so downstream steps read only the split and columns they need."""
    with shuffles_sized_for(invoices):
        return store(
            build_train_test_table(invoices, customers, feature_cols, test_share),
            ["split"],
            "zstd",
        )


def split_by_customer(table: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Re-split a modelling table to hold out the customers with the highest ids."""
    return split_by_group(table, "customer_id", TIME_ORDER, test_share)


class Experiment(NamedTuple):
    """A model variant and the modelling table that defines its train/test split."""

    variant: ModelVariant
    table: DataFrame


def compare_experiments(
    experiments: Sequence[Experiment], target: Warehouse
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit each variant on its training set, rank by test AUC, and return the leaderboard and fitted models.

    Writes ``test_probabilities``, ``roc_points``, ``precision_recall_points`` and ``leaderboard``.
    """
    names = [variant.name for variant, _ in experiments]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Each experiment needs a variant with a name of its own, got {names}"
        )

    def fit_and_score(
        variant: ModelVariant, table: DataFrame
    ) -> tuple[PipelineModel, int, DataFrame]:
        train_df = table.where(is_training())
        test_df = table.where(~is_training())
        model = variant.fit(train_df)
        return (
            model,
            train_df.count(),
            with_score(model, test_df).select("invoice_id", "label", "score"),
        )

    models, train_sizes, predictions = zip(
        *run_concurrently(
            target.spark, [partial(fit_and_score, *exp) for exp in experiments]
        )
    )
    scored = target.write(
        "test_probabilities",
        union_with_source(dict(zip(names, predictions)), "variant"),
    )
    thresholds = materialize(metrics.build_threshold_table(scored, ["variant"]))
    target.write("roc_points", metrics.roc_points(thresholds, ["variant"]))
    target.write(
        "precision_recall_points",
        metrics.precision_recall_points(thresholds, ["variant"]),
    )
    ranked = metrics.rank_by_auc(
        metrics.summarise_thresholds(thresholds, ["variant"]), "variant"
    )
    train_sizes = create_local_df(
        target.spark, zip(names, train_sizes), "variant string, n_train bigint"
    )
    leaderboard = join_small(ranked, train_sizes, ["variant"]).select(
        "variant",
        "place",
        "n_train",
        F.col("n_scored").alias("n_test"),
        F.col("n_bad").alias("n_test_bad"),
        "auc",
        "gini",
        "ks",
        "average_precision",
        "brier",
    )
    return target.write("leaderboard", leaderboard), dict(zip(names, models))


def compare_and_save(
    invoices: DataFrame,
    customers: Customers,
    target: Warehouse,
    variants: Sequence[ModelVariant] = VARIANTS,
    selected_name: str = BOOSTED_ENGINEERED.name,
    test_share: float = TEST_SHARE,
    by_customer: Collection[str] = (),
) -> DataFrame:
    """Compare the variants on the latest invoices and save the selected model.

    The variants named in ``by_customer`` are evaluated on held-out customers instead.
    """
    names = [variant.name for variant in variants]
    if unknown := [name for name in (selected_name, *by_customer) if name not in names]:
        raise ValueError(f"The model {unknown[0]!r} is not among the variants")
    table = build_modelling_table(
        invoices, customers, get_required_columns(variants), test_share
    )
    table_overrides = (
        dict.fromkeys(by_customer, split_by_customer(table, test_share))
        if by_customer
        else {}
    )
    leaderboard, models = compare_experiments(
        [Experiment(v, table_overrides.get(v.name, table)) for v in variants], target
    )
    save_model(target.spark, models[selected_name], target.processed)
    return leaderboard


def compare_holdouts(
    tables: Mapping[str, DataFrame], variant: ModelVariant
) -> DataFrame:
    """Fit and evaluate a variant under each holdout strategy. ``tables`` maps strategy names to split tables."""

    def score_holdout(table: DataFrame) -> DataFrame:
        model = variant.fit(table.where(is_training()))
        return with_score(model, table.where(~is_training())).select("label", "score")

    spark = next(iter(tables.values())).sparkSession
    scored = run_concurrently(
        spark, [partial(score_holdout, table) for table in tables.values()]
    )
    return metrics.compute_exact_metrics(
        union_with_source(dict(zip(tables, scored)), "holdout"), ["holdout"]
    )


def backtest(table: DataFrame, variant: ModelVariant) -> DataFrame:
    """For each month with a test invoice, refit on all earlier months and evaluate on that month.

    ``table`` comes from ``build_modelling_table``. Metrics are null if a month's training data is missing a class.
    """
    spark = table.sparkSession
    monthly_counts = table.groupBy("ref_month").agg(
        F.count("*"), F.sum("label"), F.bool_or(~is_training())
    )
    test_months, n_train = [], 0
    for month, n_invoices, n_bad, has_test_invoice in sorted(
        collect_bounded(monthly_counts, "months")
    ):
        if has_test_invoice:
            test_months.append((month, n_train, n_invoices, n_bad))
        n_train += n_invoices

    empty_scores = create_local_df(spark, [], "ref_month date, label int, score double")

    def backtest_month(month: date) -> DataFrame:
        try:
            model = variant.fit(table.where(F.col("ref_month") < date_literal(month)))
        except SingleClassError:
            return empty_scores
        month_invoices = table.where(F.col("ref_month") == date_literal(month))
        return store(with_score(model, month_invoices).select(empty_scores.columns))

    scored = union_all(
        [
            empty_scores,
            *run_concurrently(
                spark, [partial(backtest_month, month) for month, *_ in test_months]
            ),
        ]
    )
    monthly_metrics = metrics.compute_exact_metrics(scored, ["ref_month"]).select(
        "ref_month", "auc", "ks", "brier"
    )
    months_df = create_local_df(
        spark,
        test_months,
        "ref_month date, n_train bigint, n_scored bigint, n_bad bigint",
    )
    return join_small(months_df, monthly_metrics, ["ref_month"], "left")
