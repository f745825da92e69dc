"""Exploratory data analysis job: profile the training invoices and analyse late-payment risk factors."""

from pyspark.sql import DataFrame

from payrisk.functions.outcomes import days_late
from payrisk.operators import distributions, evidence, features, history, outliers
from payrisk.operators.cleaning import Customers
from payrisk.operators.risk_factors import RISK_FACTORS
from payrisk.operators.splits import TEST_SHARE, get_training_invoices
from payrisk.session import run_concurrently
from payrisk.sources.warehouse import Warehouse

INVOICE_MEASURES = ["amount", "rate", "days_late", "label"]
CORRELATION_COLUMNS = [*INVOICE_MEASURES, "prev_income", "headcount"]
REPORT_COLUMNS = [
    "feature",
    "is_total",
    "category",
    "n_obs",
    "n_good",
    "n_bad",
    *evidence.MEASURES,
]


def compute_portfolio_distribution(
    invoices: DataFrame, clean_registry: DataFrame
) -> DataFrame:
    """Compute the percentage of invoices per interest rate and of invoiced customers per category."""
    customers = features.filter_invoiced_customers(
        features.select_customer_categories(clean_registry), invoices
    )
    customer_counts = distributions.count_categories(
        customers, features.CUSTOMER_CATEGORIES
    )
    return distributions.with_category_percentages(
        distributions.count_categories(invoices, ["rate"]).unionByName(customer_counts)
    )


def explore(
    invoices: DataFrame,
    customers: Customers,
    target: Warehouse,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Write the exploration tables, and return the unrounded weight-of-evidence (WoE) report for the risk factors.

    The latest invoices are held out and excluded from all statistics. Writes ``numeric_summary``,
    ``outlier_counts``, ``category_shares``, ``analysis_table``, ``correlations`` and ``evidence``.
    """
    train_df = get_training_invoices(invoices, test_share)
    labelled_df = history.with_label(train_df).withColumn("days_late", days_late())

    def analyse_risk_factors() -> DataFrame:
        analysis_df = target.write(
            "analysis_table", features.analysis_table(train_df, customers)
        )
        target.write(
            "correlations", distributions.correlations(analysis_df, CORRELATION_COLUMNS)
        )
        report = evidence.with_total_rows(
            evidence.build_woe_table(analysis_df, RISK_FACTORS)
        ).select(REPORT_COLUMNS)
        target.write("evidence", evidence.round_measures(report))
        return report

    steps = [
        analyse_risk_factors,
        lambda: target.write(
            "numeric_summary", distributions.describe(labelled_df, INVOICE_MEASURES)
        ),
        lambda: target.write(
            "outlier_counts",
            outliers.outlier_share(labelled_df, ["amount", "days_late"]),
        ),
        lambda: target.write(
            "category_shares",
            compute_portfolio_distribution(train_df, customers.registry),
        ),
    ]
    return run_concurrently(target.spark, steps)[0]
