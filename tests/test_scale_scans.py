"""Check that fitting medians, means and standard deviations has a low per-value cost."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.models.encoding import FeatureEncoder
from payrisk.operators import quantiles
from payrisk.operators.small import join_small


def test_encoder_joins_only_values_near_median_and_computes_exact_stats(
    spark, monkeypatch
):
    join_inputs = []
    monkeypatch.setattr(
        quantiles,
        "join_small",
        lambda left_df, *args: join_inputs.append(left_df)
        or join_small(left_df, *args),
    )
    df = spark.range(2_000).select(
        [(F.col("id") * F.col("id") * 10.0**i).alias(f"x{i}") for i in range(10)]
    )
    scales = FeatureEncoder(df.columns).fit(df).scales
    values = df.toArrow()
    assert [scale.column for scale in scales] == df.columns
    for name, *stats in scales:
        assert stats == pytest.approx(
            [agg(np.asarray(values[name])) for agg in (np.median, np.mean, np.std)],
            1e-12,
        )
    assert join_inputs and all(input_df.count() < 1_000 for input_df in join_inputs)
