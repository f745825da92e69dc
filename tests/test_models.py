"""Model tests: exact solutions, brute-force references, save/load round trips and holdout accuracy."""

import multiprocessing
import threading
import time
from concurrent.futures import ProcessPoolExecutor
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Row
from pyspark.sql import functions as F

from payrisk import build_session
from payrisk.functions.dates import date_literal
from payrisk.jobs import training
from payrisk.models import classifiers, explain, shapley
from payrisk.models.classifiers import RidgeLogistic
from payrisk.models.encoding import FeatureEncoder
from payrisk.models.variants import (
    BOOSTED_ENGINEERED,
    LOGISTIC_BASELINE,
    LOGISTIC_ENGINEERED,
    VARIANTS,
    SingleClassError,
    ModelVariant,
    load_model,
    predict,
    save_model,
    with_score,
)
from payrisk.operators import small
from payrisk.operators.metrics import compute_exact_metrics
from payrisk.operators.small import create_local_df
from payrisk.operators.splits import is_training
from payrisk.plans import history_sql, models, splits_sql, tables
from payrisk.session import run_concurrently
from tests import brute_force
from tests.compare import assert_same_rows, sql_to_pandas
from tests.ledgers import make_invoice, write_tables
from tests.stand_ins import FAST_BASELINE_VARIANT, FAST_BOOSTED_VARIANT


def to_pandas_sorted_by_invoice(df):
    return df.toArrow().to_pandas().sort_values("invoice_id", ignore_index=True)


def get_feature_names(encoder, spark) -> list[str]:
    return [row.feature for row in sorted(encoder.catalog(spark).collect())]


def fit_exact_solution(pdf, is_train, variant) -> tuple[np.ndarray, np.ndarray]:
    """Fit the exact logistic regression solution and return its weights and probabilities for all rows."""
    inputs = brute_force.encode(pdf, is_train, variant.numeric, variant.categorical)
    weights = brute_force.fit_logistic_regression(
        inputs[is_train], pdf.label[is_train].to_numpy()
    )
    return weights, brute_force.logistic_probabilities(weights, inputs)


def test_encoder_handles_nulls_ties_constants_and_unseen_values(spark):
    schema = "x double, flat double, blank double, kind string, nothing string"
    train = [
        (x, 0.1, None, kind, None)
        for x, kind in zip([1.0, 2.0, 4.0, 5.0, None], ["b", "b", "a", "a", None])
    ]
    encoder = FeatureEncoder(["x", "flat", "blank"], ["kind", "nothing"]).fit(
        create_local_df(spark, train, schema)
    )
    test_df = create_local_df(
        spark,
        [(None, 1.1, 7.0, None, "new"), (3 + 2**0.5, None, None, "c", None)],
        schema,
    )
    assert get_feature_names(encoder, spark) == [
        "x",
        "flat",
        "blank",
        "kind=a",
        "kind=b",
    ]
    expected = [([0.0, 1.0, 0.0, 1.0, 0.0],), ([1.0, 0.0, 0.0, 0.0, 0.0],)]
    assert_same_rows(
        encoder.transform(test_df).select(vector_to_array(F.col("features"))), expected
    )


def test_high_cardinality_feature_is_encoded_fitted_and_saved(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(small, "MAX_BROADCAST_BYTES", 10_000)
    category_id = F.when(F.col("id") < 20_000, F.col("id")).otherwise(7)
    columns = {
        "invoice_id": F.col("id"),
        "number": category_id,
        "kind": F.format_string("k%05d", category_id),
    }
    df = spark.range(30_000).withColumns({**columns, "label": category_id % 2})
    save_model(
        spark,
        ModelVariant("wide", [], ["kind"], partial(RidgeLogistic, 1, 20)).fit(df),
        str(tmp_path),
    )
    scored = load_model(spark, str(tmp_path)).transform(df).collect()
    assert len(scored) == 30_000
    assert all(isinstance(row.features, SparseVector) for row in scored)
    assert all(
        row.features == SparseVector(20_000, [row.number], [1.0]) for row in scored
    )
    assert all(row.prediction == row.label for row in scored)


def test_logistic_fit_without_pca_matches_exact_solution(quick_fit, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_ROTATED_INPUTS", 0)
    variant = ModelVariant(
        "unrotated", ["amount"], ["rate", "company_size"], RidgeLogistic
    )
    pdf = to_pandas_sorted_by_invoice(
        predict(variant.fit(quick_fit[0].where(is_training())), quick_fit[0])
    )
    _, expected = fit_exact_solution(pdf, pdf.split == "train", variant)
    assert pdf.default_probability.to_numpy() == pytest.approx(expected, abs=1e-4)


def test_training_on_single_class_raises(quick_fit):
    with pytest.raises(SingleClassError, match="needs both classes"):
        LOGISTIC_BASELINE.fit(quick_fit[0].where("label = 0"))


def test_logistic_predictions_match_exact_solution(spark, awkward_dir, quick_fit):
    pdf = to_pandas_sorted_by_invoice(quick_fit[0])
    predicted = to_pandas_sorted_by_invoice(
        models.logistic_engineered(spark, awkward_dir)
    )
    _, expected = fit_exact_solution(pdf, pdf.split == "train", LOGISTIC_ENGINEERED)
    assert predicted[["invoice_id", "split", "label"]].equals(
        pdf[["invoice_id", "split", "label"]]
    )
    assert predicted.default_probability.to_numpy() == pytest.approx(expected, abs=1e-4)
    assert (predicted.prediction == (predicted.default_probability > 0.5)).all()


def test_logistic_coefficients_match_exact_solution(spark, awkward_dir, quick_fit):
    pdf = to_pandas_sorted_by_invoice(quick_fit[0])
    names = get_feature_names(quick_fit[1].stages[0], spark)
    rows = models.logistic_coefficients(spark, awkward_dir).collect()
    for variant in LOGISTIC_BASELINE, LOGISTIC_ENGINEERED:
        weights, _ = fit_exact_solution(pdf, pdf.split == "train", variant)
        variant_features = [
            name for name in names if name.partition("=")[0] in variant.inputs
        ]
        variant_rows = [row for row in rows if row.variant == variant.name]
        expected = dict(zip([*variant_features, "(intercept)"], weights, strict=True))
        assert {row.feature: row.coef for row in variant_rows} == pytest.approx(
            expected, abs=1e-4
        )
        by_magnitude = sorted(
            (row for row in variant_rows if row.place),
            key=lambda row: (-abs(row.coef), row.feature),
        )
        assert [row.place for row in by_magnitude] == list(
            range(1, len(variant_features) + 1)
        )


def test_concurrent_logistic_fits_wait_for_first_pca_fit(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_lapack_is_ready", threading.Event())
    original_fit, intervals = PCA.fit, []

    def timed_fit(estimator, dataset):
        start = time.monotonic()
        model = original_fit(estimator, dataset)
        intervals.append((start, time.monotonic()))
        return model

    monkeypatch.setattr(PCA, "fit", timed_fit)
    features = array_to_vector(F.array(F.rand(1), F.rand(2))).alias("features")
    train_df = spark.range(20).select(
        (F.col("id") < 5).cast("int").alias("label"), features
    )
    run_concurrently(spark, [partial(RidgeLogistic().fit, train_df) for _ in range(3)])
    assert len(intervals) == 3
    (_, first_end), *later_intervals = sorted(intervals)
    assert all(first_end <= start for start, _ in later_intervals)


def test_scorecard_predictions_match_exact_solution(spark, awkward_dir):
    pdf = sql_to_pandas(
        f"""FROM ({splits_sql.INVOICE_OUTCOMES}) JOIN ({splits_sql.THREE_WAY_SPLIT}) USING (invoice_id, ref_month)
            JOIN ({history_sql.DELAY_HISTORY}) USING (customer_id, ref_month)
            JOIN ({history_sql.DELAY_TREND}) USING (customer_id, ref_month)
            JOIN ({history_sql.MONTHLY_DEFAULT_HISTORY}) USING (customer_id, ref_month)
            LEFT JOIN registry USING (customer_id) ORDER BY invoice_id""",
        awkward_dir,
    )
    is_train = pdf.split == "train"
    for name in "segment", "company_size", "email_domain":
        labels = pdf[is_train].groupby(name).label
        good = labels.size() - labels.sum()
        bad = labels.sum()
        pdf[f"{name}_woe"] = (
            pdf[name]
            .map(np.log((good / good.sum() + 1e-9) / (bad / bad.sum() + 1e-9)))
            .fillna(0)
        )
    predicted = to_pandas_sorted_by_invoice(
        models.woe_history_model(spark, awkward_dir)
    )
    assert predicted.split.equals(pdf.split)
    _, expected = fit_exact_solution(pdf, is_train, models.SCORECARD)
    assert predicted.default_probability.to_numpy() == pytest.approx(expected, abs=1e-4)


def test_backtest_refits_on_strictly_earlier_months(quick_fit):
    months = sorted(
        month for (month,) in quick_fit[0].select("ref_month").distinct().collect()
    )
    is_test_month = F.col("ref_month").isin(
        date_literal(months[0]), date_literal(months[9])
    )
    split = F.when(is_test_month, "test").otherwise("train")
    first, second = sorted(
        training.backtest(
            quick_fit[0].withColumn("split", split), LOGISTIC_ENGINEERED
        ).collect()
    )
    assert (first.ref_month, first.n_train, first.auc, first.ks, first.brier) == (
        months[0],
        0,
        None,
        None,
        None,
    )

    pdf = to_pandas_sorted_by_invoice(quick_fit[0])
    is_train = pdf.ref_month < months[9]
    is_test = pdf.ref_month == months[9]
    labels = pdf.label[is_test].to_numpy()
    expected = brute_force.compute_metrics(
        labels, fit_exact_solution(pdf, is_train, LOGISTIC_ENGINEERED)[1][is_test]
    )
    assert second[:4] == (months[9], is_train.sum(), is_test.sum(), labels.sum())
    assert second[4:] == pytest.approx(
        [expected[name] for name in ("auc", "ks", "brier")], abs=1e-4
    )


@pytest.mark.parametrize(
    "query",
    [
        models.logistic_baseline,
        partial(models.predictions, variant=FAST_BASELINE_VARIANT),
    ],
    ids=["logistic", "boosted"],
)
def test_model_learns_synthetic_signal_without_label_leakage(
    spark, tmp_path_factory, query
):
    def predict_with_test_delays(test_delay_if_large: int, test_delay_if_small: int):
        invoices = []
        for i in range(300):
            amount = float(i * 37 % 100)
            month_no = 1 + i // 30
            delay_if_large, delay_if_small = (
                (9, 0) if i < 240 else (test_delay_if_large, test_delay_if_small)
            )
            invoices.append(
                make_invoice(
                    i,
                    i % 11,
                    month_no,
                    amount,
                    delay_if_large if amount > 70 else delay_if_small,
                )
            )
        return to_pandas_sorted_by_invoice(
            query(
                spark,
                write_tables(
                    tmp_path_factory.mktemp("planted"), {"invoices": invoices}
                ),
            )
        )

    original = predict_with_test_delays(9, 0)
    flipped = predict_with_test_delays(0, 9)
    test = original[original.split == "test"]
    assert (
        brute_force.compute_metrics(
            test.label.to_numpy(), test.default_probability.to_numpy()
        )["auc"]
        > 0.95
    )
    assert list(flipped.default_probability) == pytest.approx(
        list(original.default_probability), abs=1e-9
    )


def test_production_boosted_model_has_expected_hyperparameters(spark):
    gbt = BOOSTED_ENGINEERED.classifier()
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize(), gbt.getSeed()) == (
        300,
        4,
        0.05,
        42,
    )


def test_fit_is_independent_of_partitioning(quick_fit):
    df, model = quick_fit
    refitted = FAST_BOOSTED_VARIANT.fit(
        df.where(is_training()).repartition(3, "amount")
    )
    assert_same_rows(predict(refitted, df), predict(model, df))


def probabilities_with(n_cores: int, data_dir: str, checkpoints: str) -> list[float]:
    settings = {
        "spark.sql.shuffle.partitions": str(n_cores),
        "spark.checkpoint.dir": checkpoints,
    }
    with build_session(
        f"local[{n_cores}]", {**settings, "spark.ui.showConsoleProgress": "false"}
    ) as session:
        predicted = to_pandas_sorted_by_invoice(
            models.predictions(session, data_dir, FAST_BASELINE_VARIANT)
        )
    assert (predicted.split == "train").sum() > 30_000
    return list(predicted.default_probability)


def test_fit_is_independent_of_core_count(medium_dir, tmp_path):
    predict_in_new_session = partial(
        probabilities_with, data_dir=medium_dir, checkpoints=str(tmp_path)
    )
    with ProcessPoolExecutor(2, multiprocessing.get_context("spawn")) as pool:
        two_core_probs, four_core_probs = pool.map(predict_in_new_session, [2, 4])
    assert two_core_probs == pytest.approx(four_core_probs, abs=1e-9)


def test_downsampled_fit_is_deterministic_and_scores_and_explains_all_invoices(
    spark, quick_fit
):
    df, full_model = quick_fit
    train_df = df.where(is_training())
    variant = replace(FAST_BOOSTED_VARIANT, max_training_rows=150)
    model, refitted = run_concurrently(
        spark,
        [partial(variant.fit, train_df), partial(variant.fit, train_df.repartition(3))],
    )
    assert_same_rows(predict(refitted, df), predict(model, df))
    assert_same_rows(
        model.stages[0].catalog(spark), full_model.stages[0].catalog(spark)
    )
    trees_df = explain.build_tree_table(spark, model)
    assert 120 < trees_df.where("node_no = 0").first().training_weight < 180
    assert predict(model, df).where("default_probability > 0").count() == df.count()
    assert (
        len(explain.with_attributions(model, trees_df, train_df).collect())
        == train_df.count()
        == 482
    )


def test_model_round_trip_overwrites_existing_model_and_preserves_scores(
    spark, small_dir, quick_fit, tmp_path
):
    save_model(spark, quick_fit[1], str(tmp_path))
    rows = models.model_roundtrip(
        spark, small_dir, str(tmp_path), FAST_BOOSTED_VARIANT
    ).collect()
    assert len(rows) == len(
        sql_to_pandas(f"FROM ({splits_sql.TIME_SPLIT}) WHERE split = 'test'", small_dir)
    )
    assert all(0 < row.probability_before == row.probability_after < 1 for row in rows)


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved model"):
        load_model(spark, str(tmp_path))


def test_non_probabilistic_model_supports_auc_but_is_rejected_on_load(
    spark, quick_fit, tmp_path
):
    model = ModelVariant(
        "margins_only", ["amount"], [], partial(LinearSVC, maxIter=1)
    ).fit(quick_fit[0])
    scored_df = with_score(model, quick_fit[0]).select("label", "score")
    metrics = compute_exact_metrics(scored_df).first()
    assert metrics.auc == pytest.approx(
        brute_force.compute_metrics(*np.array(scored_df.collect()).T)["auc"]
    )
    assert metrics.brier is None
    save_model(spark, model, str(tmp_path))
    with pytest.raises(TypeError, match="gives no probabilities"):
        load_model(spark, str(tmp_path))


@pytest.fixture(scope="module")
def explained(spark, quick_fit):
    df, model = quick_fit
    return to_pandas_sorted_by_invoice(
        explain.with_attributions(
            model, explain.build_tree_table(spark, model), predict(model, df)
        )
    )


def test_attributions_sum_to_log_odds(explained):
    p = explained.default_probability.to_numpy()
    assert explained.log_odds.to_numpy() == pytest.approx(np.log(p / (1 - p)), abs=1e-9)
    total = np.stack(explained.attributions).sum(axis=1)
    assert total == pytest.approx(explained.log_odds - explained.base_value, abs=1e-9)
    assert explained.base_value.to_numpy() == pytest.approx(
        explained.log_odds[explained.split == "train"].mean()
    )


def test_attributions_match_shapley_values_of_exported_trees(
    spark, awkward_dir, explained, tmp_path
):
    result = to_pandas_sorted_by_invoice(
        models.tree_attributions(
            spark, awkward_dir, str(tmp_path), FAST_BOOSTED_VARIANT
        )
    )
    training_rows = explained[explained.split == "train"]
    assert list(result.invoice_id) == list(training_rows.invoice_id)
    trees = {}
    for node in spark.read.parquet(
        str(tmp_path / "boosted_engineered_trees.parquet")
    ).collect():
        trees.setdefault(node.tree_no, {})[node.node_no] = node
    for inputs, attributions in list(zip(training_rows.inputs, result.attributions))[
        ::160
    ]:
        assert list(attributions) == pytest.approx(
            brute_force.shapley_values(list(trees.values()), inputs), abs=1e-9
        )


def test_shapley_values_support_tree_path_with_twelve_features(spark):
    make_node = Row(
        *"tree_no node_no left_child right_child feature_no threshold leaf_value training_weight".split()
    )
    splits = [
        make_node(0, 2 * i, 2 * i + 1, 2 * i + 2, i, 0.5, None, 13 - i)
        for i in range(12)
    ]
    leaves = [
        make_node(0, node_no, *[None] * 4, node_no**2 / 7, 1)
        for node_no in [*range(1, 24, 2), 24]
    ]
    df = create_local_df(
        spark, [([1.0] * 12,), ([1.0] * 8 + [0.0, 1.0] * 2,)], "inputs array<double>"
    )
    result_df = df.select(
        "inputs",
        shapley.shapley_values(
            F.col("inputs"), shapley.extract_leaves(splits + leaves), 12
        ),
    )
    tree = {node.node_no: node for node in splits + leaves}
    for inputs, attributions in result_df.collect():
        assert attributions == pytest.approx(
            brute_force.shapley_values([tree], inputs), abs=1e-9
        )


def test_attribution_summary_matches_row_level_attributions(
    spark, awkward_dir, quick_fit, explained
):
    summary = models.attribution_summary(
        spark, awkward_dir, variants=[FAST_BASELINE_VARIANT, FAST_BOOSTED_VARIANT]
    ).collect()
    train = explained[explained.split == "train"]
    names = get_feature_names(quick_fit[1].stages[0], spark)
    expected = [
        (
            name,
            len(train),
            np.abs(values).mean(),
            np.corrcoef(inputs, values)[0, 1] if np.ptp(values) else None,
        )
        for name, inputs, values in zip(
            names, np.stack(train.inputs).T, np.stack(train.attributions).T
        )
    ]
    expected.sort(key=lambda row: (-row[2], row[0]))
    engineered = [row[1:] for row in summary if row.variant == "boosted_engineered"]
    assert_same_rows(
        engineered, [(*row, rank) for rank, row in enumerate(expected, start=1)]
    )
    assert len(summary) == 2 * len(names) - 7


@pytest.mark.slow
def test_full_size_models_generalise_to_holdout_and_open_invoices(spark, medium_dir):
    df, fitted_models = models.fit_on_earlier_invoices(spark, medium_dir, VARIANTS)
    losses, aucs = {}, {}
    for name, model in fitted_models.items():
        scored = to_pandas_sorted_by_invoice(
            predict(model, df, "p").select("invoice_id", "split", "label", "p")
        )
        train = scored[scored.split == "train"]
        test = scored[scored.split == "test"]
        assert train.p.mean() == pytest.approx(train.label.mean(), abs=0.01)
        losses[name] = brute_force.log_loss(train.label, train.p)
        aucs[name] = brute_force.compute_metrics(
            test.label.to_numpy(), test.p.to_numpy()
        )["auc"]
    assert losses["boosted_baseline"] < losses["logistic_baseline"]
    assert losses["boosted_engineered"] < losses["logistic_engineered"]
    assert aucs["boosted_baseline"] >= 0.70
    assert aucs["boosted_engineered"] >= 0.75

    settled = sql_to_pandas(
        """SELECT invoice_id, (arg_max_null(paid_date, (sent_at, notice_id)) - due_date >= 5)::INT AS label
           FROM open_invoices JOIN payment_notices USING (invoice_id) GROUP BY invoice_id, due_date""",
        medium_dir,
    ).dropna()
    for build_features, min_auc in (tables.scoring_table, 0.65), (
        tables.scoring_table_with_history,
        0.70,
    ):
        scored = to_pandas_sorted_by_invoice(
            predict(
                fitted_models["boosted_engineered"],
                build_features(spark, medium_dir),
                "p",
            )
        ).merge(settled)
        assert (
            brute_force.compute_metrics(scored.label.to_numpy(), scored.p.to_numpy())[
                "auc"
            ]
            >= min_auc
        )
