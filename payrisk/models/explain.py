"""Model explainability: coefficients for logistic models and Shapley values for boosted trees."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.numbers import pearson_corr
from payrisk.models import shapley
from payrisk.operators.reshape import alias_columns, union_all
from payrisk.operators.sequences import with_rank
from payrisk.operators.small import collect_bounded, constant, create_local_df
from payrisk.sources.scratch import new_scratch_path

# The raw margin of MLlib's boosted trees is half the log-odds.
MARGIN_TO_LOG_ODDS = 2.0


def build_coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic model's coefficients on the scaled features, ranked by magnitude, and its intercept."""
    encoder, lr_model = model.stages
    coef_df = create_local_df(
        spark,
        enumerate(lr_model.coefficients.toArray().tolist()),
        "feature_no int, coef double",
    )
    named_df = (
        encoder.catalog(spark).join(coef_df, "feature_no").select("feature", "coef")
    )
    ranked_df = with_rank(named_df, [], [-F.abs("coef"), "feature"])
    intercept_df = create_local_df(
        spark, [("(intercept)", lr_model.intercept)], "feature string, coef double"
    )
    return union_all([ranked_df, intercept_df]).select(
        "feature", "coef", F.abs("coef").alias("abs_coef"), "place"
    )


def build_tree_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per node of a boosted model. Node 0 is a tree's root; values at or below the threshold go left.

    A row's log-odds is the sum of ``leaf_value`` over the leaves it reaches.
    """
    encoder, ensemble = model.stages
    model_path = new_scratch_path(spark, "trees")
    ensemble.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes_df = nodes_df.join(
        encoder.catalog(spark),
        F.col("split.featureIndex") == F.col("feature_no"),
        "left",
    )
    is_split = F.col("leftChild") >= 0
    split_cols = {
        "left_child": F.col("leftChild"),
        "right_child": F.col("rightChild"),
        "feature_no": F.col("split.featureIndex"),
        "feature": F.col("feature"),
        "threshold": F.col("split.leftCategoriesOrThreshold")[0],
    }
    tree_weight = constant(ensemble.treeWeights, "array<double>")[F.col("treeID")]
    leaf_value = MARGIN_TO_LOG_ODDS * tree_weight * F.col("prediction")
    return nodes_df.select(
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        *alias_columns(
            {name: F.when(is_split, value) for name, value in split_cols.items()}
        ),
        F.when(~is_split, leaf_value).alias("leaf_value"),
        F.col("rawCount").alias("training_weight"),
    )


def with_attributions(
    model: PipelineModel, trees_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Add the encoded ``inputs``, their Shapley ``attributions``, ``base_value`` and ``log_odds``.

    The base value and attributions sum to the log-odds. ``trees_df`` is the model's ``build_tree_table`` output.
    """
    ensemble = model.stages[-1]
    leaves = shapley.extract_leaves(collect_bounded(trees_df, "tree nodes"))
    features = vector_to_array(F.col("features"))
    return model.transform(df).select(
        *df.columns,
        features.alias("inputs"),
        F.lit(shapley.base_value(leaves)).alias("base_value"),
        (
            MARGIN_TO_LOG_ODDS
            * vector_to_array(F.col(ensemble.getRawPredictionCol()))[1]
        ).alias("log_odds"),
        shapley.shapley_values(features, leaves, ensemble.numFeatures).alias(
            "attributions"
        ),
    )


def summarise_attributions(
    model: PipelineModel, attributions_df: DataFrame
) -> DataFrame:
    """Rank features by mean absolute attribution; ``direction`` is positive if higher values raise the risk."""
    summary_df = (
        attributions_df.select(
            F.posexplode(F.arrays_zip("inputs", "attributions")).alias(
                "feature_no", "pair"
            )
        )
        .select("feature_no", "pair.*")
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("n_invoices"),
            F.avg(F.abs("attributions")).alias("mean_abs_attribution"),
            pearson_corr("inputs", "attributions").alias("direction"),
        )
    )
    catalog_df = model.stages[0].catalog(attributions_df.sparkSession)
    named_df = summary_df.join(catalog_df, "feature_no").select(
        "feature", *summary_df.columns[1:]
    )
    return with_rank(named_df, [], [-F.col("mean_abs_attribution"), "feature"])
