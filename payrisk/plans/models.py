"""Training, validation, explanation and scoring for the default risk models.

Models and tables are written to ``output_dir``, or to a new directory under the shared checkpoint directory.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.outcomes import is_flagged
from payrisk.jobs import scoring, training
from payrisk.jobs.explanation import compute_shap_attributions
from payrisk.models import explain
from payrisk.models.classifiers import RidgeLogistic
from payrisk.models.variants import (
    BOOSTED_BASELINE,
    BOOSTED_ENGINEERED,
    LOGISTIC_BASELINE,
    LOGISTIC_ENGINEERED,
    VARIANTS,
    ModelVariant,
    fit_variants,
    get_required_columns,
    load_model,
    predict,
    save_model,
)
from payrisk.operators import risk_factors
from payrisk.operators.reshape import union_with_source
from payrisk.operators.splits import is_training, three_way_split
from payrisk.plans.tables import load_customers, scoring_table_with_history
from payrisk.session import shuffles_sized_for
from payrisk.sources.scratch import new_scratch_path, store
from payrisk.sources.warehouse import Warehouse

SCORECARD = ModelVariant(
    "woe_history_model", risk_factors.SCORECARD_INPUTS, (), RidgeLogistic
)


def fit_on_earlier_invoices(
    spark: SparkSession, data_dir: str, variants: Sequence[ModelVariant]
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit each variant on the training split and return the modelling table and the fitted models."""
    warehouse = Warehouse(spark, data_dir)
    modelling_df = training.build_modelling_table(
        warehouse.invoices, load_customers(warehouse), get_required_columns(variants)
    )
    return modelling_df, fit_variants(variants, modelling_df.where(is_training()))


def predictions(spark: SparkSession, data_dir: str, variant: ModelVariant) -> DataFrame:
    """Fit a variant on the training split and predict defaults for both training and out-of-time invoices."""
    modelling_df, models = fit_on_earlier_invoices(spark, data_dir, [variant])
    scored_df = predict(models[variant.name], modelling_df).select(
        "invoice_id", "split", "label", "default_probability"
    )
    return scored_df.withColumn(
        "prediction", is_flagged(F.col("default_probability")).cast("int")
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions using invoice, customer and calendar features."""
    return predictions(spark, data_dir, LOGISTIC_BASELINE)


def logistic_engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions with added capacity and payment history features."""
    return predictions(spark, data_dir, LOGISTIC_ENGINEERED)


def boosted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted tree predictions using invoice, customer and calendar features."""
    return predictions(spark, data_dir, BOOSTED_BASELINE)


def boosted_engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production model predictions: boosted trees with added capacity and payment history features."""
    return predictions(spark, data_dir, BOOSTED_ENGINEERED)


def woe_history_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic scorecard predictions from WoE and delay history features, using the three-way split."""
    warehouse = Warehouse(spark, data_dir)
    split = three_way_split(warehouse.invoices)
    with shuffles_sized_for(warehouse.invoices):
        scorecard_df = store(
            risk_factors.build_scorecard_table(
                warehouse.invoices, warehouse.registry, split
            ),
            ["split"],
        )
    model = SCORECARD.fit(scorecard_df.where(is_training()))
    return predict(model, scorecard_df).select(
        "invoice_id", "split", "label", "default_probability"
    )


def train_compare_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the four variants, rank them on the out-of-time holdout, and save the production model."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir or new_scratch_path(spark, "training"))
    return training.compare_and_save(source.invoices, load_customers(source), target)


def experiment_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: Sequence[ModelVariant] = VARIANTS,
) -> DataFrame:
    """Rank the variants, using an out-of-time holdout for baselines and a customer holdout for engineered models."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir or new_scratch_path(spark, "experiments"))
    customer_holdout_variants = [LOGISTIC_ENGINEERED.name, BOOSTED_ENGINEERED.name]
    ranked_df = training.compare_and_save(
        source.invoices,
        load_customers(source),
        target,
        variants,
        by_customer=customer_holdout_variants,
    )
    holdout = F.when(
        F.col("variant").isin(customer_holdout_variants), "customer"
    ).otherwise("time")
    return ranked_df.select("variant", holdout.alias("holdout"), *ranked_df.columns[1:])


def monthly_backtest(
    spark: SparkSession, data_dir: str, variant: ModelVariant = LOGISTIC_ENGINEERED
) -> DataFrame:
    """Run a walk-forward backtest, refitting the model before each test month."""
    warehouse = Warehouse(spark, data_dir)
    return training.backtest(
        training.build_modelling_table(
            warehouse.invoices, load_customers(warehouse), variant.inputs
        ),
        variant,
    )


def holdout_comparison(
    spark: SparkSession, data_dir: str, variant: ModelVariant = LOGISTIC_ENGINEERED
) -> DataFrame:
    """Compare model performance on the out-of-time holdout and the customer holdout."""
    warehouse = Warehouse(spark, data_dir)
    modelling_df = training.build_modelling_table(
        warehouse.invoices, load_customers(warehouse), variant.inputs
    )
    return training.compare_holdouts(
        {"time": modelling_df, "customer": training.split_by_customer(modelling_df)},
        variant,
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variant: ModelVariant = BOOSTED_ENGINEERED,
) -> DataFrame:
    """Return the test invoices' predicted probabilities before and after saving and reloading the model."""
    model_dir = output_dir or new_scratch_path(spark, "roundtrip")
    modelling_df, models = fit_on_earlier_invoices(spark, data_dir, [variant])
    save_model(spark, models[variant.name], model_dir)
    before_df = predict(
        models[variant.name], modelling_df.where(~is_training()), "probability_before"
    )
    after_df = predict(load_model(spark, model_dir), before_df, "probability_after")
    return after_df.select("invoice_id", "probability_before", "probability_after")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of both logistic models by coefficient magnitude."""
    _, models = fit_on_earlier_invoices(
        spark, data_dir, [LOGISTIC_BASELINE, LOGISTIC_ENGINEERED]
    )
    return union_with_source(
        {
            name: explain.build_coefficient_table(spark, model)
            for name, model in models.items()
        },
        "variant",
    )


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variant: ModelVariant = BOOSTED_ENGINEERED,
) -> DataFrame:
    """Decompose each training invoice's log-odds into a base value and one SHAP value per feature."""
    target = Warehouse(spark, output_dir or new_scratch_path(spark, "explanation"))
    modelling_df, models = fit_on_earlier_invoices(spark, data_dir, [variant])
    shap_df = compute_shap_attributions(
        models[variant.name],
        modelling_df.where(is_training()),
        target,
        f"{variant.name}_trees",
    )
    return shap_df.select("invoice_id", "base_value", "log_odds", "attributions")


def attribution_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: Sequence[ModelVariant] = (BOOSTED_BASELINE, BOOSTED_ENGINEERED),
) -> DataFrame:
    """Rank each boosted model's features by mean absolute SHAP value and report their direction of effect."""
    target = Warehouse(spark, output_dir or new_scratch_path(spark, "explanation"))
    modelling_df, models = fit_on_earlier_invoices(spark, data_dir, variants)
    train_df = modelling_df.where(is_training())
    summaries = {
        name: explain.summarise_attributions(
            model, compute_shap_attributions(model, train_df, target, f"{name}_trees")
        )
        for name, model in models.items()
    }
    return union_with_source(summaries, "variant")


def collection_worklist(
    spark: SparkSession, data_dir: str, variant: ModelVariant = BOOSTED_ENGINEERED
) -> DataFrame:
    """Score open invoices using customer history, then assign risk bands and a monthly collection priority."""
    _, models = fit_on_earlier_invoices(spark, data_dir, [variant])
    with shuffles_sized_for(Warehouse(spark, data_dir).invoices):
        features_df = scoring_table_with_history(spark, data_dir)
        return scoring.worklist(
            scoring.score_invoices(models[variant.name], features_df)
        )
