"""Model explanation job: compute feature importance for a fitted model."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame

from payrisk.jobs.training import build_modelling_table
from payrisk.models import explain
from payrisk.operators.cleaning import Customers
from payrisk.operators.splits import TEST_SHARE, is_training
from payrisk.sources.warehouse import Warehouse


def compute_shap_attributions(
    model: PipelineModel, df: DataFrame, target: Warehouse, trees_table: str = "trees"
) -> DataFrame:
    """Write a boosted model's trees to a table, and return ``df`` with Shapley values computed from that table."""
    trees = target.write(trees_table, explain.build_tree_table(target.spark, model))
    return explain.with_attributions(model, trees, df)


def explain_model(
    model: PipelineModel,
    invoices: DataFrame,
    customers: Customers,
    target: Warehouse,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Write the model's ``feature_catalog`` and ``importance`` tables, and return the feature importance.

    Logistic regression models use their coefficients. Boosted models use aggregated Shapley values of the training
    invoices, and also write the ``attributions`` and ``trees`` tables.
    """
    encoder = model.stages[0]
    classifier = model.stages[-1]
    if isinstance(classifier, LogisticRegressionModel):
        importance = explain.build_coefficient_table(target.spark, model)
    elif isinstance(classifier, GBTClassificationModel):
        train_df = build_modelling_table(
            invoices, customers, encoder.input_columns(), test_share
        ).where(is_training())
        columns = ["invoice_id", "inputs", "base_value", "log_odds", "attributions"]
        attributions = target.write(
            "attributions",
            compute_shap_attributions(model, train_df, target).select(columns),
        )
        importance = explain.summarise_attributions(model, attributions)
    else:
        raise TypeError(
            f"Only logistic and boosted models can be explained, not {type(classifier).__name__}"
        )
    target.write("feature_catalog", encoder.catalog(target.spark))
    return target.write("importance", importance)
