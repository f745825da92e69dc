"""Model variants and helpers to fit, apply, save and load them. A fitted model is a ``PipelineModel``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasProbabilityCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.models.classifiers import ColumnClassifier, RidgeLogistic, boosted_trees
from payrisk.models.encoding import FeatureEncoder, repartition_for_training
from payrisk.models.tree_scores import has_shallow_trees, with_tree_probability
from payrisk.session import run_concurrently
from payrisk.sources import files
from payrisk.sources.scratch import materialize

# Model inputs, in feature vector order.
BASELINE_NUMERIC = (
    "amount",
    "prev_income",
    "headcount",
    "due_day",
    "due_month",
    "ref_day",
    "ref_month_no",
    "tenure_months",
)
ENGINEERED_NUMERIC = (
    *BASELINE_NUMERIC,
    "prior_default_months",
    "recent_default_rate",
    "payment_shock",
    "debt_to_income",
    "amount_per_employee",
    "trailing_mean_amount",
    "prior_invoice_count",
)
CATEGORICAL = (
    "is_individual",
    "rate",
    "segment",
    "company_size",
    "area_region",
    "postal_region",
)

# Boosting scans the training rows up to once per level of every tree, at most 1,200 times.
MAX_BOOSTING_ROWS = 10_000_000


class SingleClassError(ValueError):
    """Raised when the training data does not contain both late and on-time invoices."""


@dataclass(frozen=True)
class ModelVariant:
    """A feature set and a classifier factory. Any MLlib classifier is supported.

    Training data larger than ``max_training_rows`` is downsampled to about that size for the classifier, using a hash
    of ``invoice_id``. Preprocessing is always fitted on all rows.
    """

    name: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    classifier: Callable[[], Estimator]
    max_training_rows: int | None = None

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit preprocessing and the classifier. ``train_df`` is read several times; materialize it if expensive."""
        sample_df = train_df
        n_rows = self._count_both_classes(train_df)
        if self.max_training_rows is not None and n_rows > self.max_training_rows:
            sample_df = train_df.where(
                F.pmod(F.xxhash64("invoice_id"), F.lit(n_rows)) < self.max_training_rows
            )
            n_rows = self._count_both_classes(sample_df)
        encoder = FeatureEncoder(self.numeric, self.categorical).fit(train_df)
        classifier = self.classifier()
        encoded = encoder.encode(sample_df, n_rows)
        if isinstance(classifier, ColumnClassifier) and classifier.can_fit(encoded):
            return PipelineModel([encoder, classifier.fit_columns(encoded)])
        vectors = encoder.transform(sample_df).select("invoice_id", "label", "features")
        if classifier.hasParam("numRows"):
            classifier.set(classifier.numRows, n_rows)
        return PipelineModel(
            [
                encoder,
                classifier.fit(materialize(repartition_for_training(vectors, n_rows))),
            ]
        )

    def _count_both_classes(self, rows: DataFrame) -> int:
        n_rows, n_bad = rows.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        if not 0 < n_bad < n_rows:
            raise SingleClassError(
                f"{self.name} needs both classes to train on: {n_bad} of {n_rows} invoices are bad"
            )
        return n_rows


LOGISTIC_BASELINE = ModelVariant(
    "logistic_baseline", BASELINE_NUMERIC, CATEGORICAL, RidgeLogistic
)
LOGISTIC_ENGINEERED = ModelVariant(
    "logistic_engineered", ENGINEERED_NUMERIC, CATEGORICAL, RidgeLogistic
)
BOOSTED_BASELINE = ModelVariant(
    "boosted_baseline", BASELINE_NUMERIC, CATEGORICAL, boosted_trees, MAX_BOOSTING_ROWS
)
BOOSTED_ENGINEERED = ModelVariant(
    "boosted_engineered",
    ENGINEERED_NUMERIC,
    CATEGORICAL,
    boosted_trees,
    MAX_BOOSTING_ROWS,
)
VARIANTS = (
    LOGISTIC_BASELINE,
    LOGISTIC_ENGINEERED,
    BOOSTED_BASELINE,
    BOOSTED_ENGINEERED,
)


def get_required_columns(variants: Sequence[ModelVariant]) -> list[str]:
    """Return the distinct input columns across all variants."""
    return list(dict.fromkeys(name for variant in variants for name in variant.inputs))


def fit_variants(
    variants: Sequence[ModelVariant], train_df: DataFrame
) -> dict[str, PipelineModel]:
    """Fit the variants concurrently on the same training data."""
    models = run_concurrently(
        train_df.sparkSession, [partial(variant.fit, train_df) for variant in variants]
    )
    return {variant.name: model for variant, model in zip(variants, models)}


def predict(
    model: PipelineModel, rows: DataFrame, name: str = "default_probability"
) -> DataFrame:
    """Add the predicted probability that each invoice is paid late."""
    if has_shallow_trees(model):
        return with_tree_probability(model, rows, name)
    probability = vector_to_array(F.col(_probability_column(model)))[1]
    return model.transform(rows).select(*rows.columns, probability.alias(name))


def with_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a ``score`` for evaluation: the probability if the classifier outputs one, otherwise the raw margin."""
    classifier = model.stages[-1]
    if isinstance(classifier, HasProbabilityCol):
        return predict(model, rows, "score")
    margin = vector_to_array(F.col(classifier.getRawPredictionCol()))[1]
    return model.transform(rows).select(*rows.columns, margin.alias("score"))


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save preprocessing and the classifier as one pipeline at ``<folder>/model``, overwriting any existing model."""
    files.check_safe_to_overwrite(
        spark, f"{folder}/model", own_entries="{metadata,stages}"
    )
    model.write().overwrite().save(f"{folder}/model")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the model saved in a folder; one that gives no probabilities is refused."""
    if not files.exists(spark, f"{folder}/model/metadata"):
        raise FileNotFoundError(f"No saved model in {folder}")
    model = PipelineModel.load(f"{folder}/model")
    _probability_column(model)
    return model


def _probability_column(model: PipelineModel) -> str:
    classifier = model.stages[-1]
    if not isinstance(classifier, HasProbabilityCol):
        raise TypeError(
            f"The model ends in {type(classifier).__name__}, which gives no probabilities"
        )
    return classifier.getProbabilityCol()
