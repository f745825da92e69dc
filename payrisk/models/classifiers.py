"""Boosted-tree and logistic regression classifiers, as MLlib estimators that predict ``label`` from ``features``."""

import threading
from abc import abstractmethod

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import PCA, PCAModel, VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize
from pyspark.sql import DataFrame

from payrisk.models.boosting import fit_trees
from payrisk.models.encoding import EncodedRows
from payrisk.models.newton import logistic_weights

# Principal components below this explained variance ratio are rounding noise.
NEGLIGIBLE_VARIANCE = 1e-10

# The PCA rotation is a dense square matrix. Wider inputs stay sparse and use a tighter solver tolerance instead.
MAX_ROTATED_INPUTS = 256
UNROTATED_TOLERANCE = 1e-12

# PCA ends in a LAPACK call. The JVM's fallback LAPACK initialises its machine constants on the first call, without
# locking, so a concurrent call can corrupt them for the lifetime of the JVM.
_first_lapack_call_lock = threading.Lock()
_lapack_is_ready = threading.Event()


class ColumnClassifier(Estimator):
    """An estimator that can also fit on plain columns, which avoids materializing a feature vector per row."""

    def can_fit(self, encoded: EncodedRows) -> bool:
        return True

    @abstractmethod
    def fit_columns(self, encoded: EncodedRows) -> Model:
        """Fit on encoded columns, returning the same model as ``fit`` would on the assembled vectors."""


class BoostedTrees(ColumnClassifier, HasMaxIter, HasStepSize, HasSeed):
    """Equivalent to MLlib's ``GBTClassifier``, with histogram-based training when fitted on columns."""

    maxDepth = Param(
        Params._dummy(), "maxDepth", "the most splits between a tree's root and a leaf"
    )

    def __init__(self, n_trees: int, learning_rate: float, max_depth: int, seed: int):
        super().__init__()
        self._set(
            maxIter=n_trees, stepSize=learning_rate, maxDepth=max_depth, seed=seed
        )

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def fit_columns(self, encoded: EncodedRows) -> GBTClassificationModel:
        return fit_trees(encoded, self._on_vectors())

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        return self._on_vectors().fit(dataset)

    def _on_vectors(self) -> GBTClassifier:
        return GBTClassifier(
            **{param.name: value for param, value in self.extractParamMap().items()}
        )


def boosted_trees(
    n_trees: int = 300, learning_rate: float = 0.05, max_depth: int = 4, seed: int = 42
) -> BoostedTrees:
    """Create a gradient-boosted tree classifier with log loss."""
    return BoostedTrees(n_trees, learning_rate, max_depth, seed)


class RidgeLogistic(ColumnClassifier):
    """L2-regularised logistic regression: summed log loss plus ``penalty * ||w||^2 / 2``, intercept unpenalised.

    Full one-hot encodings are collinear. Along directions constrained only by the penalty, MLlib's solver needs
    hundreds of passes or stops early, which shifts the predictions for unseen categories. The features are therefore
    rotated onto their principal components, which preserves both the loss and the penalty, and zero-variance
    components, whose optimal coefficient is 0, are dropped. The solver then reaches the same minimum in about 30
    passes. The coefficients are rotated back, so the result is a standard model of the original features.

    MLlib's solver caches all vectors. Fitting on columns uses Newton's method, which needs neither that cache nor PCA.
    """

    numRows = Param(
        Params._dummy(), "numRows", "the number of training rows, if it is known"
    )

    def __init__(self, penalty: float = 1.0, max_iterations: int = 500):
        super().__init__()
        self._setDefault(numRows=None)
        self.penalty = penalty
        self.max_iterations = max_iterations

    def can_fit(self, encoded: EncodedRows) -> bool:
        """Check the feature count against the PCA limit, since the Hessian is as large as the rotation matrix."""
        return encoded.n_inputs <= MAX_ROTATED_INPUTS

    def fit_columns(self, encoded: EncodedRows) -> LogisticRegressionModel:
        weights = logistic_weights(encoded, self.penalty, self.max_iterations)
        return _build_logistic_model(self.uid, weights[:-1], float(weights[-1]))

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        n_features = len(dataset.first()["features"])
        regression = LogisticRegression(
            family="binomial",
            regParam=self.penalty
            / (self.getOrDefault(self.numRows) or dataset.count()),
            standardization=False,
            maxIter=self.max_iterations,
        )
        if n_features > MAX_ROTATED_INPUTS:
            return regression.setTol(UNROTATED_TOLERANCE).fit(dataset)
        pca_model = _fit_pca(dataset, n_features)
        n_components = max(
            int(np.sum(pca_model.explainedVariance.toArray() > NEGLIGIBLE_VARIANCE)), 1
        )
        slicer = VectorSlicer(
            inputCol="rotated", outputCol="axes", indices=list(range(n_components))
        )
        lr_model = regression.setFeaturesCol("axes").fit(
            slicer.transform(pca_model.transform(dataset))
        )
        weights = (
            pca_model.pc.toArray()[:, :n_components] @ lr_model.coefficients.toArray()
        )
        return _build_logistic_model(lr_model.uid, weights, lr_model.intercept)


def _build_logistic_model(
    uid: str, weights: np.ndarray, intercept: float
) -> LogisticRegressionModel:
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    model = LogisticRegressionModel._create_from_java_class(
        java_class, uid, Vectors.dense(weights), intercept
    )
    return model.setFeaturesCol("features")


def _fit_pca(dataset: DataFrame, n_features: int) -> PCAModel:
    pca = PCA(k=n_features, inputCol="features", outputCol="rotated")
    with _first_lapack_call_lock:
        if not _lapack_is_ready.is_set():
            model = pca.fit(dataset)
            _lapack_is_ready.set()
            return model
    return pca.fit(dataset)
