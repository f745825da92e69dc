"""Compare histogram-based gradient boosting with MLlib's GBTClassifier."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier

from payrisk.models import histograms, variants
from payrisk.models.classifiers import boosted_trees
from payrisk.models.encoding import repartition_for_training
from payrisk.sources.scratch import materialize
from tests.planted import CATEGORICAL, NUMERIC, make_synthetic_df, refuse_to_store


@pytest.mark.parametrize(
    "n_rows", [3_000, 25_000], ids=["thresholds from all rows", "sampled thresholds"]
)
def test_model_matches_mllib_without_materializing_vectors(spark, monkeypatch, n_rows):
    monkeypatch.setattr(variants, "materialize", refuse_to_store)
    monkeypatch.setattr(histograms, "MIN_TASK_ROWS", 1_000)
    monkeypatch.setattr(histograms, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(histograms, "TREES_PER_CHECKPOINT", 4)
    df = make_synthetic_df(spark, n_rows)
    model = variants.ModelVariant(
        "binned", NUMERIC, CATEGORICAL, partial(boosted_trees, 7, 0.3)
    ).fit(df)
    encoder, gbt_model = model.stages
    vectors_df = materialize(
        repartition_for_training(
            encoder.transform(df).select("invoice_id", "label", "features"), n_rows
        )
    )
    mllib_model = GBTClassifier(maxIter=7, stepSize=0.3, maxDepth=4, seed=42).fit(
        vectors_df
    )
    predictions = variants.predict(
        PipelineModel([encoder, mllib_model]),
        variants.predict(model, df, "found"),
        "expected",
    )
    predictions = predictions.select("found", "expected").toArrow()
    assert np.asarray(predictions["found"]) == pytest.approx(
        np.asarray(predictions["expected"]), abs=1e-9
    )
    assert gbt_model.treeWeights == mllib_model.treeWeights
