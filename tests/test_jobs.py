"""Test the batch jobs end to end, covering outputs, reruns and recovery after interruption."""

import csv
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk import Warehouse, cli
from payrisk.jobs import scoring, training
from payrisk.jobs.refresh import FeatureStore, ProfileStore
from payrisk.models.variants import (
    LOGISTIC_BASELINE,
    LOGISTIC_ENGINEERED,
    load_model,
    predict,
)
from payrisk.operators import features, lookups, small
from payrisk.plans import (
    distributions_sql,
    evidence,
    evidence_sql,
    models,
    staging,
    staging_sql,
    tables,
    tables_sql,
)
from payrisk.plans.splits_sql import (
    CUSTOMER_ORDER_SPLIT,
    INVOICE_OUTCOMES,
    TIME_SPLIT,
    TRAINING_INVOICES,
)
from payrisk.session import run_concurrently
from payrisk.sources.delimited import write_delimited
from payrisk.sources.schemas import INVOICE_KEYS
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.ledgers import make_invoice, month_start, write_tables
from tests.stand_ins import (
    FAST_BASELINE_VARIANT,
    FAST_BOOSTED_VARIANT,
    SimulatedJobKill,
)


@pytest.fixture(scope="module")
def raw_dir(awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("raw"))
    for name in scoring.RAW_TABLES:
        write_delimited(awkward.read(name), output_dir, name, sep=";")
    return output_dir


def collect_labels_and_scores(scored_df) -> np.ndarray:
    return np.array(scored_df.select("label", "score").collect()).T


def read_score_file(output_dir) -> list[tuple]:
    rows = []
    for part_file in (output_dir / "scores.csv").glob("*.csv"):
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert header == ["customer_id", "ref_month", "default_probability"]
        rows += [
            (int(customer_id), ref_month, float(probability))
            for customer_id, ref_month, probability in records
        ]
    return rows


def test_restaging_overwrites_tables_and_quarantine(
    spark, small_dir, awkward_dir, tmp_path
):
    staging.stage_raw_files(spark, small_dir, str(tmp_path))
    staged_df = staging.stage_raw_files(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(staged_df, staging_sql.STAGE_RAW_FILES, awkward_dir)
    quarantine_df = Warehouse(spark, str(tmp_path)).read("quarantine")
    assert_matches_sql(quarantine_df, staging_sql.QUARANTINE_BAD_LINES, awkward_dir)


def test_staged_and_source_tables_produce_same_training_table(
    spark, raw_dir, awkward_dir, tmp_path, capsys
):
    cli.main(["stage", "--multi-line", "--raw", raw_dir, "--processed", str(tmp_path)])
    assert "orphan_customers" in capsys.readouterr().out
    assert_matches_sql(
        tables.training_table(spark, str(tmp_path)),
        tables_sql.TRAINING_TABLE,
        awkward_dir,
    )


@pytest.mark.parametrize("spelling", ["{}", "file:{}/", "{}/other/.."])
def test_staging_rejects_overwriting_source_tables(spark, awkward_dir, spelling):
    with pytest.raises(ValueError, match="would replace the source tables"):
        staging.clean_and_stage_tables(spark, awkward_dir, spelling.format(awkward_dir))


def test_exploration_uses_only_training_invoices(spark, awkward_dir, tmp_path):
    cli.main(["explore", "--processed", awkward_dir, "--output", str(tmp_path)])
    output = Warehouse(spark, str(tmp_path))
    assert_matches_sql(
        output.read("analysis_table"), tables_sql.ANALYSIS_TABLE, awkward_dir
    )
    assert_matches_sql(
        output.read("univariate_report"),
        distributions_sql.UNIVARIATE_REPORT,
        awkward_dir,
    )
    assert_matches_sql(
        output.read("correlations"), distributions_sql.CORRELATION_MATRIX, awkward_dir
    )
    assert_matches_sql(
        output.read("category_shares"), distributions_sql.CATEGORY_SHARES, awkward_dir
    )
    assert_matches_sql(
        output.read("evidence"),
        evidence_sql.RISK_DRIVER_REPORT,
        awkward_dir,
        abs_tol=0.00501,
    )
    assert all(row.iv == round(row.iv, 2) for row in output.read("evidence").collect())
    sql = f"SELECT count(*), count(amount), median(amount) FROM ({TRAINING_INVOICES})"
    _, [(n_rows, n_amounts, median)] = run_sql(sql, awkward_dir)
    summary_df = output.read("numeric_summary")
    outliers_df = output.read("outlier_counts")
    assert_same_rows(
        summary_df.where("feature = 'amount'").select("n_values", "q50"),
        [(n_amounts, median)],
    )
    assert_same_rows(
        outliers_df.select("feature", "n_rows"),
        [("amount", n_rows), ("days_late", n_rows)],
    )


def test_exploration_matches_worked_example_and_ignores_test_split(
    spark, tmp_path_factory
):
    def run_exploration(test_invoices: list[tuple]) -> dict[str, list]:
        amounts = [
            (1, 10.0),
            (1, 20.0),
            (1, 30.0),
            (1, 40.0),
            (1, 500.0),
            (1, None),
            (2, None),
            (2, None),
        ]
        profile_rows = [
            (1, month_start(i), income, float(i))
            for i, income in enumerate([1.0, 2.0, 3.0, 4.0, 90.0, None])
        ]
        input_tables = {
            "invoices": [
                make_invoice(i, customer_id, 1, amount)
                for i, (customer_id, amount) in enumerate(amounts)
            ]
            + test_invoices,
            "registry": [(customer_id, *[None] * 7) for customer_id in (1, 3)],
            "monthly_profile": [
                *profile_rows,
                (2, month_start(1), 7.0, 7.0),
                (3, month_start(1), 8.0, 8.0),
            ],
        }
        data_dir = write_tables(tmp_path_factory.mktemp("ledger"), input_tables)
        output_dir = tmp_path_factory.mktemp("explored")
        cli.main(["explore", "--processed", data_dir, "--output", str(output_dir)])
        return {
            path.stem: spark.read.parquet(str(path)).collect()
            for path in output_dir.iterdir()
        }

    inliers = [make_invoice(i, 1, 2) for i in (8, 9)]
    outliers = [make_invoice(i, 3, 5, 1e9, delay=99, rate=1.0) for i in (8, 9)]
    results, outlier_results = run_concurrently(
        spark, [partial(run_exploration, inliers), partial(run_exploration, outliers)]
    )
    assert results.keys() == outlier_results.keys()
    for name, rows in results.items():
        assert_same_rows(outlier_results[name], rows)

    report = {(row.feature, row.cohort): row for row in results["univariate_report"]}
    amount_stats = report["amount", "all"]
    assert amount_stats[2:5] + amount_stats[6:17] == pytest.approx(
        (1, 5, 120, 10, 20, 30, 40, 500, 10, 40, 0, 1, 10.4, 481.6)
    )
    assert (
        amount_stats.bin_counts == [2, 2, *[0] * 27, 1]
        and report["days_late", "all"].densities is None
    )
    assert (
        report["headcount", "outlier"].mean_value,
        report["headcount", "other"].q50,
    ) == (4, 2)
    assert [row.amount for row in results["outlying_invoices"]] == [500]
    assert [row.prev_income for row in results["outlying_reports"]] == [90]
    assert_same_rows(
        results["rows_per_customer"],
        [("invoices", 2, 4.0, 2, 6), ("monthly_profile", 1, 6.0, 6, 6)],
    )
    assert {row.feature: row.mean_null_count for row in results["missing_by_customer"]}[
        "amount"
    ] == 1.5


def test_comparison_metrics_match_written_probabilities_and_selected_model_is_saved(
    spark, awkward, tmp_path
):
    output = Warehouse(spark, str(tmp_path))
    variants = [LOGISTIC_BASELINE, FAST_BOOSTED_VARIANT]
    leaderboard = training.compare_and_save(
        awkward.invoices, tables.load_customers(awkward), output, variants
    ).collect()
    assert [row.place for row in sorted(leaderboard, key=lambda row: -row.auc)] == [
        1,
        2,
    ]
    for row in leaderboard:
        variant_filter = F.col("variant") == row.variant
        labels, scores = collect_labels_and_scores(
            output.read("test_probabilities").where(variant_filter)
        )
        expected = brute_force.compute_metrics(labels, scores)
        assert (row.n_train, row.n_test, row.n_test_bad) == (482, 121, labels.sum())
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        for curve in "roc_points", "precision_recall_points":
            assert (
                output.read(curve).where(variant_filter).count() == len(set(scores)) + 1
            )

    test_df = tables.engineered_training_table(spark, awkward.processed).where(
        "split = 'test'"
    )
    assert_same_rows(
        predict(load_model(spark, str(tmp_path)), test_df).select(
            "invoice_id", "label", "default_probability"
        ),
        output.read("test_probabilities")
        .where("variant = 'boosted_engineered'")
        .drop("variant"),
    )


def test_comparison_validates_selected_variant_before_fitting(awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="not among the variants"):
        cli.main(
            [
                "train",
                "--processed",
                awkward_dir,
                "--output",
                str(tmp_path),
                "--variants",
                "logistic_baseline",
            ]
        )


@pytest.fixture(scope="module")
def held_out_customers(awkward_dir, quick_fit):
    """Score the test invoices of the customer-ordered split with a model fitted on the remaining invoices."""
    _, test_id_rows = run_sql(
        f"SELECT invoice_id FROM ({CUSTOMER_ORDER_SPLIT}) WHERE split = 'test'",
        awkward_dir,
    )
    df = quick_fit[0]
    is_test = F.col("invoice_id").isin([invoice_id for (invoice_id,) in test_id_rows])
    model = FAST_BOOSTED_VARIANT.fit(df.where(~is_test))
    return predict(model, df.where(is_test), "score").select(
        "invoice_id", "label", "score"
    )


def test_each_holdout_is_evaluated_on_its_own_test_set(
    spark, awkward_dir, quick_fit, held_out_customers
):
    holdout_metrics = {
        row.holdout: row
        for row in models.holdout_comparison(
            spark, awkward_dir, FAST_BOOSTED_VARIANT
        ).collect()
    }
    df, model = quick_fit
    labels, scores = collect_labels_and_scores(
        predict(model, df.where("split = 'test'"), "score")
    )
    assert holdout_metrics["time"].auc == pytest.approx(
        brute_force.compute_metrics(labels, scores)["auc"]
    )
    split_outcomes = f"({INVOICE_OUTCOMES}) NATURAL JOIN ({CUSTOMER_ORDER_SPLIT})"
    sql = f"SELECT count(*), sum(label) FROM {split_outcomes} WHERE split = 'test'"
    assert [
        (holdout_metrics["customer"].n_scored, holdout_metrics["customer"].n_bad)
    ] == run_sql(sql, awkward_dir)[1]
    expected = brute_force.compute_metrics(
        *collect_labels_and_scores(held_out_customers)
    )
    assert {
        name: holdout_metrics["customer"][name] for name in expected
    } == pytest.approx(expected)


def test_each_experiment_is_fitted_and_evaluated_on_its_own_split(
    spark, awkward_dir, held_out_customers, tmp_path
):
    variants = [FAST_BASELINE_VARIANT, LOGISTIC_ENGINEERED, FAST_BOOSTED_VARIANT]
    leaderboard = (
        models.experiment_leaderboard(spark, awkward_dir, str(tmp_path), variants)
        .orderBy("place")
        .collect()
    )
    assert [row.auc for row in leaderboard] == sorted(
        (row.auc for row in leaderboard), reverse=True
    )
    probabilities_df = Warehouse(spark, str(tmp_path)).read("test_probabilities")
    for row in leaderboard:
        variant_df = probabilities_df.where(F.col("variant") == row.variant)
        holdout, split_sql = (
            ("time", TIME_SPLIT)
            if "baseline" in row.variant
            else ("customer", CUSTOMER_ORDER_SPLIT)
        )
        assert (row.holdout, row.n_train, row.n_test) == (holdout, 482, 121)
        test_ids_sql = f"SELECT invoice_id FROM ({split_sql}) WHERE split = 'test'"
        assert_matches_sql(variant_df.select("invoice_id"), test_ids_sql, awkward_dir)
        expected = brute_force.compute_metrics(*collect_labels_and_scores(variant_df))
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert_same_rows(
        probabilities_df.where("variant = 'boosted_engineered'").drop("variant"),
        held_out_customers,
    )


def test_scoring_raw_files_writes_score_file_and_rerun_overwrites_it(
    spark, raw_dir, awkward_dir, quick_fit, model_folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "processed"), raw_dir, multi_line=True)
    for use_history, build_table in (False, tables.scoring_table), (
        True,
        tables.scoring_table_with_history,
    ):
        expected = scoring.score_invoices(
            quick_fit[1], build_table(spark, awkward_dir)
        ).collect()
        assert_same_rows(
            scoring.score_raw_files(
                warehouse, model_folder, str(tmp_path), use_history
            ),
            expected,
        )
        assert_same_rows(
            read_score_file(tmp_path),
            [(customer_id, str(month), p) for _, customer_id, month, p in expected],
        )
    assert dict(warehouse.registry.dtypes)["is_individual"] == "int"


def test_scoring_accepts_name_mapping_and_missing_invoice_ids(
    awkward, model_folder, tmp_path
):
    for name in scoring.RAW_TABLES:
        df = (
            awkward.read(name)
            .drop("invoice_id")
            .withColumnRenamed("customer_id", "CLIENT")
        )
        write_delimited(
            df, str(tmp_path), name.replace("open_invoices", "unpaid"), sep="|"
        )
    (tmp_path / "names.json").write_text(
        '{"customer_id": "CLIENT", "open_invoices": "unpaid"}'
    )
    path_args = [
        "--raw",
        str(tmp_path),
        "--processed",
        str(tmp_path),
        "--output",
        str(tmp_path),
        "--model",
        model_folder,
    ]
    cli.main(
        [
            "score",
            *path_args,
            "--sep",
            "|",
            "--multi-line",
            "--raw-names",
            str(tmp_path / "names.json"),
        ]
    )
    expected_df = awkward.open_invoices.select(
        "customer_id", F.col("ref_month").cast("string")
    )
    assert_same_rows([row[:2] for row in read_score_file(tmp_path)], expected_df)


def test_scoring_writes_nothing_if_raw_file_is_missing(
    spark, raw_dir, model_folder, tmp_path
):
    warehouse = replace(
        Warehouse(spark, str(tmp_path), raw_dir), raw_names={"open_invoices": "absent"}
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        scoring.score_raw_files(warehouse, model_folder, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_saved_model_is_explained_without_refitting(
    spark, awkward_dir, model_folder, tmp_path
):
    cli.main(
        [
            "explain",
            "--processed",
            awkward_dir,
            "--model",
            model_folder,
            "--output",
            str(tmp_path),
        ]
    )
    output = Warehouse(spark, str(tmp_path))
    importance_df = output.read("importance")
    assert output.read("attributions").count() == 482
    assert_same_rows(
        importance_df.select("feature"),
        output.read("feature_catalog").select("feature"),
    )
    split_features_df = output.read("trees").select("feature").dropna().distinct()
    assert_same_rows(
        importance_df.where("mean_abs_attribution > 0").select("feature"),
        split_features_df,
    )


def test_worklist_ranks_invoices_by_risk_within_each_month(
    spark, awkward_dir, quick_fit, model_folder, tmp_path
):
    scores = scoring.score_invoices(
        quick_fit[1], tables.scoring_table_with_history(spark, awkward_dir)
    ).collect()
    expected, seen_months = [], []
    for row in sorted(
        scores, key=lambda row: (-row.default_probability, row.invoice_id)
    ):
        p = row.default_probability
        seen_months.append(row.ref_month)
        band = (
            "low"
            if p < 0.2
            else "moderate" if p < 0.45 else "high" if p <= 0.7 else "critical"
        )
        expected.append((*row, band, seen_months.count(row.ref_month)))
    assert_same_rows(
        models.collection_worklist(spark, awkward_dir, FAST_BOOSTED_VARIANT), expected
    )
    cli.main(
        [
            "worklist",
            "--processed",
            awkward_dir,
            "--model",
            model_folder,
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(Warehouse(spark, str(tmp_path)).read("worklist"), expected)


def test_profile_upserts_are_idempotent_and_order_independent(spark, awkward, tmp_path):
    updates_df = awkward.read("profile_updates")
    for batch_filter in (
        "update_id >= 100",
        "update_id < 60",
        "update_id BETWEEN 40 AND 120",
    ):
        store = ProfileStore(spark, str(tmp_path))
        store.create(awkward.profile, awkward.registry)
        store.merge(updates_df.where(batch_filter), awkward.registry)
    assert_matches_sql(store.read(), staging_sql.PROFILE_UPSERT, awkward.processed)
    assert_same_rows(
        store.read().collect(),
        staging.profile_upsert(spark, awkward.processed, str(tmp_path)),
    )


def test_feature_store_handles_late_replayed_and_interrupted_batches(
    spark, awkward, tmp_path, stop_after_commit
):
    customers = tables.load_customers(awkward)
    store = FeatureStore(spark, str(tmp_path))
    first_batch_df = awkward.invoices.where("day(issue_date) < 10")
    second_batch_df = awkward.invoices.where("day(issue_date) > 18")

    def assert_store_has_features_for(invoices_df):
        expected_df = features.engineered_table(invoices_df, customers).select(
            *INVOICE_KEYS, *features.BEHAVIOUR_COLUMNS
        )
        assert_same_rows(store.read(), expected_df)

    store.apply("first", first_batch_df, customers)
    stop_after_commit("features", 2)
    with pytest.raises(SimulatedJobKill):
        store.apply("everything", awkward.invoices, customers)
    assert store.is_done("first") and not store.is_done("everything")
    assert_store_has_features_for(first_batch_df)

    store.apply("first", first_batch_df, customers)
    store.apply("second", second_batch_df, customers)
    assert store.deliveries.last_version() == 2
    assert_store_has_features_for(first_batch_df.union(second_batch_df))
    store.apply("everything", awkward.invoices, customers)
    assert_store_has_features_for(awkward.invoices)


def test_feature_store_rewrites_only_late_arriving_and_subsequent_invoices(
    spark, awkward, tmp_path
):
    customers = tables.load_customers(awkward)
    store = FeatureStore(spark, str(tmp_path))
    latest_invoices = (
        awkward.invoices.where("customer_id = 1")
        .orderBy(F.desc("ref_month"), F.desc("invoice_id"))
        .take(3)
    )
    is_late_arriving = F.col("invoice_id") == latest_invoices[-1].invoice_id
    store.apply("bulk", awkward.invoices.where(~is_late_arriving), customers)
    store.apply("late", awkward.invoices.where(is_late_arriving), customers)
    rewritten_df = spark.read.parquet(
        str(tmp_path / "features" / "changes" / "version=2")
    )
    assert_same_rows(
        rewritten_df.select("invoice_id"),
        [(row.invoice_id,) for row in latest_invoices],
    )
    assert_matches_sql(store.read(), tables_sql.BEHAVIOUR_FEATURES, awkward.processed)


def test_results_are_unchanged_when_keys_and_categories_exceed_broadcast_limit(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(small, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "MAX_CONSTANT_ENTRIES", 0)
    assert small.try_broadcast_keys(awkward.invoices, ["customer_id"]) is None
    data_dir = awkward.processed
    store = FeatureStore(spark, str(tmp_path))
    for batch_filter in "customer_id > 9 OR invoice_id < 0", "customer_id <= 9":
        store.apply(
            batch_filter,
            awkward.invoices.where(batch_filter),
            tables.load_customers(awkward),
        )
    assert_matches_sql(store.read(), tables_sql.BEHAVIOUR_FEATURES, data_dir)
    assert_matches_sql(
        staging.profile_upsert(spark, data_dir), staging_sql.PROFILE_UPSERT, data_dir
    )
    assert_matches_sql(
        evidence.woe_encode(spark, data_dir), evidence_sql.WOE_ENCODE, data_dir
    )


@pytest.mark.parametrize(
    "name, delivered, store_type, sql",
    [
        ("features", "invoices", FeatureStore, tables_sql.BEHAVIOUR_FEATURES),
        ("profile", "profile_updates", ProfileStore, staging_sql.PROFILE_UPSERT),
    ],
    ids=["features", "profile"],
)
def test_cli_refresh_applies_batch(
    spark, awkward, tmp_path, name, delivered, store_type, sql
):
    path_args = ["--processed", awkward.processed, "--output", str(tmp_path)]
    cli.main(["refresh", name, "--delivery", awkward.path(delivered), *path_args])
    assert_matches_sql(store_type(spark, str(tmp_path)).read(), sql, awkward.processed)


def test_cli_query_writes_result_and_rejects_unknown_query(
    spark, awkward_dir, tmp_path
):
    cli.main(
        [
            "query",
            "tables.clean_registry",
            "--processed",
            awkward_dir,
            "--write-to",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        Warehouse(spark, str(tmp_path)).read("clean_registry"),
        tables_sql.CLEAN_REGISTRY,
        awkward_dir,
    )
    with pytest.raises(SystemExit, match="No query"):
        cli.main(["query", "tables.nothing", "--processed", awkward_dir])
