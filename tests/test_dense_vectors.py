from pyspark.ml.linalg import DenseVector

from payrisk.models import encoding
from tests.planted import CATEGORICAL, NUMERIC, make_synthetic_df


def test_short_vectors_are_dense_and_match_sparse_encoding(spark, monkeypatch):
    df = make_synthetic_df(spark, 300)
    encoder = encoding.FeatureEncoder(NUMERIC, CATEGORICAL).fit(df.where("kind != '3'"))
    dense_vectors = dict(
        encoder.transform(df).select("invoice_id", "features").collect()
    )
    assert all(isinstance(vector, DenseVector) for vector in dense_vectors.values())
    monkeypatch.setattr(encoding, "MAX_DENSE_INPUTS", 0)
    assert (
        dict(encoder.transform(df).select("invoice_id", "features").collect())
        == dense_vectors
    )
