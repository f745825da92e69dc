"""Weight of evidence (WoE) analysis of the customer and invoice attributes associated with late payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.dates import calendar_features
from payrisk.jobs import exploration
from payrisk.jobs.training import build_modelling_table
from payrisk.models.variants import CATEGORICAL, ENGINEERED_NUMERIC
from payrisk.operators import evidence, risk_factors, splits
from payrisk.operators.cleaning import clean_registry
from payrisk.operators.history import with_label
from payrisk.operators.reshape import union_all
from payrisk.plans.tables import analysis_table, load_customers
from payrisk.sources.schemas import PROFILE_MEASURES
from payrisk.sources.scratch import new_scratch_path
from payrisk.sources.warehouse import Warehouse

BIN_COLUMNS = ["feature", "bin", "bin_lo", "bin_hi"]


def risk_driver_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exploration job and return default rates, WoE and information value for seven risk factors."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir or new_scratch_path(spark, "exploration"))
    return exploration.explore(source.invoices, load_customers(source), target)


def default_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories of each risk factor by training default rate, highest first."""
    warehouse = Warehouse(spark, data_dir)
    train_df = splits.get_training_invoices(warehouse.invoices)
    woe_df = risk_factors.compute_risk_factor_woe(
        train_df, clean_registry(warehouse.registry)
    )
    return evidence.rank_by_default_rate(woe_df).select(
        "feature",
        "category",
        "place",
        "n_obs",
        F.col("bad_row_pct").alias("bad_pct"),
        F.col("good_row_pct").alias("good_pct"),
        "woe",
    )


def woe_binned_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE for equal-frequency bins of amount, income and headcount in the analysis table."""
    woe_df = evidence.build_woe_table(
        analysis_table(spark, data_dir),
        ["amount", *PROFILE_MEASURES],
        bins=evidence.DEFAULT_BINS,
    )
    return woe_df.select(*BIN_COLUMNS, "n_good", "n_bad", "woe", "iv")


def calendar_default_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bins of due day, due month and payment term by training default rate, highest first."""
    feature_cols = ["due_day", "due_month", "payment_term"]
    train_df = with_label(
        splits.get_training_invoices(Warehouse(spark, data_dir).invoices)
    )
    features_df = train_df.withColumns(
        {
            name: expr
            for name, expr in calendar_features().items()
            if name in feature_cols
        }
    )
    ranked_df = evidence.rank_by_default_rate(
        evidence.build_woe_table(features_df, feature_cols, bins=evidence.DEFAULT_BINS),
        "bin",
    )
    return ranked_df.select(
        *BIN_COLUMNS, "place", "n_obs", F.col("bad_row_pct").alias("bad_pct"), "woe"
    )


def approx_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE for approximately equal-frequency amount bins, with edges from a quantile sketch."""
    outcomes_df = evidence.with_outcome(with_label(Warehouse(spark, data_dir).invoices))
    counts_df = evidence.count_outcomes_by_approx_bin(outcomes_df, "amount")
    return evidence.with_woe_measures(counts_df).select(
        "bin", "bin_hi", "n_good", "n_bad", "woe", "iv"
    )


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all model features by information value on the training invoices."""
    warehouse = Warehouse(spark, data_dir)
    feature_cols = [*ENGINEERED_NUMERIC, *CATEGORICAL]
    modelling_df = build_modelling_table(
        warehouse.invoices, load_customers(warehouse), feature_cols
    )
    outcomes_df = evidence.with_outcome(modelling_df.where(splits.is_training()))
    count_dfs = [
        evidence.count_outcomes_by_bin(outcomes_df, ENGINEERED_NUMERIC),
        evidence.count_outcomes_by_category(outcomes_df, CATEGORICAL),
    ]
    ranked_df = evidence.rank_by_information_value(
        evidence.with_woe_measures(union_all(count_dfs)), feature_cols
    )
    return ranked_df.select("feature", "place", "n_obs", "n_groups", "iv")


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each invoice's segment, company size and email domain with WoE values fitted on the training split."""
    warehouse = Warehouse(spark, data_dir)
    encoded_df = risk_factors.encode_invoices_woe(
        warehouse.invoices, warehouse.registry, splits.time_split(warehouse.invoices)
    )
    return encoded_df.select(
        "invoice_id", "split", *evidence.get_woe_column_names(risk_factors.WOE_ENCODED)
    )
