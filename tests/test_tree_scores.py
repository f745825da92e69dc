"""Compare vectorized scoring of gradient-boosted trees with MLlib's transformer."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from payrisk.models.classifiers import boosted_trees
from payrisk.models.variants import ModelVariant, load_model, predict, save_model
from tests.planted import CATEGORICAL, NUMERIC, make_synthetic_df


@pytest.fixture(scope="module")
def model(spark):
    return ModelVariant(
        "batches", NUMERIC, CATEGORICAL, partial(boosted_trees, 5, 0.3)
    ).fit(make_synthetic_df(spark, 2_000))


@pytest.fixture
def rows(spark, model, monkeypatch):
    """Return rows with nulls, NaN, infinity and an unseen category, along with MLlib's predicted probabilities."""
    remainder = F.col("invoice_id") % 10
    x = (
        F.when(remainder == 0, float("nan"))
        .when(remainder == 1, float("inf"))
        .otherwise(F.col("x"))
    )
    edge_case_df = make_synthetic_df(spark, 3_000).withColumns(
        {"x": x, "kind": F.when(remainder == 2, "new").otherwise(F.col("kind"))}
    )
    expected_df = model.transform(edge_case_df).select(
        *edge_case_df.columns, vector_to_array("probability")[1].alias("expected")
    )
    monkeypatch.setattr(
        GBTClassificationModel,
        "_transform",
        lambda *_: pytest.fail("Rows are scored one by one"),
    )
    return expected_df


def assert_scores_match_mllib(model, df):
    scored = predict(model, df, "found").toArrow()
    assert scored.column_names == [*df.columns, "found"] and len(scored) == 3_000
    assert np.asarray(scored["found"]) == pytest.approx(
        np.asarray(scored["expected"]), abs=1e-14
    )


def test_vectorized_scoring_matches_mllib(model, rows):
    assert_scores_match_mllib(model, rows)


def test_reloaded_model_uses_vectorized_scoring(spark, model, rows, tmp_path):
    save_model(spark, model, str(tmp_path))
    assert_scores_match_mllib(load_model(spark, str(tmp_path)), rows)
