"""Feature preprocessing, fitted on the training invoices only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.training import build_modelling_table
from payrisk.models.encoding import FeatureEncoder, FeatureEncoderModel
from payrisk.models.variants import BASELINE_NUMERIC, CATEGORICAL, ENGINEERED_NUMERIC
from payrisk.operators.drift import compute_psi
from payrisk.operators.splits import is_training
from payrisk.plans.tables import load_customers, scoring_table
from payrisk.sources.warehouse import Warehouse


def standardized_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the baseline numeric features with medians and scale them to zero mean and unit variance."""
    modelling_df, encoder = _fit_feature_encoder(
        Warehouse(spark, data_dir), numeric=BASELINE_NUMERIC
    )
    scaled_cols = [
        scale.standardized().alias(f"{scale.column}_z") for scale in encoder.scales
    ]
    return modelling_df.select("invoice_id", "split", *scaled_cols)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the categorical features with modes and one-hot encode them using the training categories."""
    modelling_df, encoder = _fit_feature_encoder(
        Warehouse(spark, data_dir), categorical=CATEGORICAL
    )
    one_hot_cols = [
        vocabulary.indicators().alias(f"{vocabulary.column}_hot")
        for vocabulary in encoder.vocabularies
    ]
    return encoder.with_category_numbers(modelling_df).select(
        "invoice_id", "split", *one_hot_cols
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and encoded feature vector for each historical invoice."""
    modelling_df, encoder = _fit_feature_encoder(
        Warehouse(spark, data_dir), ENGINEERED_NUMERIC, CATEGORICAL
    )
    numeric_features = F.array(*[scale.standardized() for scale in encoder.scales])
    features = F.concat(
        numeric_features,
        *[vocabulary.indicators() for vocabulary in encoder.vocabularies],
    )
    return encoder.with_category_numbers(modelling_df).select(
        "invoice_id", "split", "label", features.alias("features")
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name and training statistics for each index of the feature vector."""
    _, encoder = _fit_feature_encoder(
        Warehouse(spark, data_dir), ENGINEERED_NUMERIC, CATEGORICAL
    )
    return encoder.catalog(spark)


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift (PSI) between the training invoices and each month of open invoices.

    Month features are excluded because a single month always differs from their training distribution.
    """
    warehouse = Warehouse(spark, data_dir)
    numeric = [
        name for name in ENGINEERED_NUMERIC if name not in ("due_month", "ref_month_no")
    ]
    train_df = build_modelling_table(
        warehouse.invoices, load_customers(warehouse), [*numeric, *CATEGORICAL]
    ).where(is_training())
    psi_df = compute_psi(train_df, scoring_table(spark, data_dir), numeric, CATEGORICAL)
    return psi_df.withColumnsRenamed(
        {"n_later": "n_open", "n_later_null": "n_open_null"}
    )


def _fit_feature_encoder(
    warehouse: Warehouse, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
) -> tuple[DataFrame, FeatureEncoderModel]:
    modelling_df = build_modelling_table(
        warehouse.invoices, load_customers(warehouse), [*numeric, *categorical]
    )
    return modelling_df, FeatureEncoder(numeric, categorical).fit(
        modelling_df.where(is_training())
    )
