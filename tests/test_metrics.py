"""Test exact and approximate evaluation metrics against reference calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators import metrics
from payrisk.operators.reshape import union_with_source
from payrisk.operators.small import create_local_df
from payrisk.plans.evaluation import approx_rank_metrics
from payrisk.plans.evaluation_sql import GLOBAL_METRICS
from tests import brute_force
from tests.compare import assert_same_rows, run_sql

SKETCH_ERROR_TOLERANCE = 0.0012


def test_exact_metrics_match_worked_example_with_tied_scores(spark):
    rows = [(0, 0.1), (0, 0.2), (1, 0.35), (0, 0.4), (1, 0.4), (1, 0.8)]
    scored_df = create_local_df(spark, rows, "label int, score double")
    expected = {
        "auc": 5 / 6,
        "ks": 2 / 3,
        "gini": 2 / 3,
        "average_precision": 0.805556,
        "brier": 0.172083,
    }
    actual = metrics.compute_exact_metrics(scored_df).first().asDict()
    assert actual == pytest.approx({"n_scored": 6, "n_bad": 3, **expected}, abs=1e-6)


def test_rank_metrics_match_reference_under_strictly_increasing_transform(spark):
    rng = np.random.default_rng(3)
    scores = rng.random(400).round(2)
    labels = (rng.random(400) < scores).astype(int)
    scored_df = create_local_df(
        spark, zip(labels.tolist(), scores.tolist()), "label int, score double"
    )
    combined_df = union_with_source(
        {"plain": scored_df, "cubed": scored_df.withColumn("score", F.pow("score", 3))},
        "scale",
    )
    expected = brute_force.compute_metrics(labels, scores)
    for row in metrics.compute_exact_metrics(combined_df, ["scale"]).collect():
        for name in "auc", "ks", "average_precision":
            assert row[name] == pytest.approx(expected[name], abs=1e-12)


def test_approx_metrics_are_within_tolerance_across_score_distributions(spark):
    df = spark.range(120_000, numPartitions=8).select(
        F.rand(1).alias("risk"), F.rand(2).alias("luck")
    )
    label = (F.col("luck") < 0.3 * F.col("risk")).cast("int").alias("label")
    risk = F.col("risk")
    score_exprs = {
        "spread": risk,
        "crowded": 0.5 + risk * 1e-10,
        "graded": F.round(risk, 1),
        "half tied": F.greatest(risk, F.lit(0.5)),
    }
    scored_df = union_with_source(
        {
            name: df.select(label, score.alias("score"))
            for name, score in score_exprs.items()
        },
        "shape",
    )
    exact_df = metrics.compute_exact_metrics(scored_df, ["shape"]).select(
        "shape", "n_scored", "n_bad", "auc", "ks"
    )
    assert_same_rows(
        metrics.compute_approx_metrics(scored_df, ["shape"]),
        exact_df,
        abs_tol=SKETCH_ERROR_TOLERANCE,
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
def test_approx_metrics_handle_small_and_single_class_groups(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact_rows = run_sql(
        f"SELECT scorer, n_scored, n_bad, auc, ks FROM ({GLOBAL_METRICS})", data_dir
    )
    assert_same_rows(
        approx_rank_metrics(spark, data_dir), exact_rows, abs_tol=SKETCH_ERROR_TOLERANCE
    )
