"""Labels, hold-out splits, and checks that the training and test sets are comparable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.outcomes import days_late, default_label
from payrisk.operators import metrics, splits
from payrisk.operators.history import with_label
from payrisk.sources.schemas import INVOICE_KEYS, TIME_ORDER
from payrisk.sources.warehouse import Warehouse


def default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each invoice for late-payment default. Unpaid invoices are 0 in ``label`` and 1 in ``strict_label``."""
    return Warehouse(spark, data_dir).invoices.select(
        *INVOICE_KEYS,
        days_late().alias("days_late"),
        default_label().alias("label"),
        default_label(unpaid=1).alias("strict_label"),
    )


def time_split(
    spark: SparkSession, data_dir: str, test_share: float = splits.TEST_SHARE
) -> DataFrame:
    """Number invoices chronologically and hold out the latest for out-of-time testing."""
    invoices = Warehouse(spark, data_dir).invoices.select("invoice_id", "ref_month")
    return splits.ordered_split(invoices, TIME_ORDER, test_share)


def customer_order_split(
    spark: SparkSession, data_dir: str, test_share: float = splits.TEST_SHARE
) -> DataFrame:
    """Number invoices in customer order and hold out the last rows to test on unseen customers."""
    invoices = Warehouse(spark, data_dir).invoices.select(INVOICE_KEYS)
    return splits.ordered_split(invoices, ["customer_id", *TIME_ORDER], test_share)


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split invoices chronologically into 60% training, 20% validation and 20% out-of-time sets."""
    invoices = Warehouse(spark, data_dir).invoices
    return invoices.select(
        "invoice_id", "ref_month", splits.three_way_split(invoices).alias("split")
    )


def volume_by_month_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by month and split, to verify that the test period follows the training period."""
    invoices = Warehouse(spark, data_dir).invoices
    split = splits.time_split(invoices).alias("split")
    return invoices.groupBy("ref_month", split).agg(F.count("*").alias("n_invoices"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution of the training and test sets."""
    invoices = with_label(Warehouse(spark, data_dir).invoices)
    counts = invoices.groupBy(splits.time_split(invoices).alias("split"), "label").agg(
        F.count("*").alias("n_invoices")
    )
    return counts.withColumn(
        "label_share",
        F.col("n_invoices") / F.sum("n_invoices").over(Window.partitionBy("split")),
    )


def default_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each month of the training period."""
    train_df = splits.get_training_invoices(Warehouse(spark, data_dir).invoices)
    return metrics.compute_default_rates(with_label(train_df), ["ref_month"])
