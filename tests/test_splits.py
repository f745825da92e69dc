"""Check that holdout sets are split at exact row positions."""

import pytest
from pyspark.sql import functions as F

from payrisk.functions.dates import date_literal
from payrisk.operators import splits
from payrisk.plans.splits import time_split
from payrisk.sources.schemas import TIME_ORDER
from tests.compare import assert_same_rows
from tests.ledgers import MISTYPED_MONTH, month_start


def make_invoices(spark, n_rows: int, n_months: int, first_month: int = 1):
    ref_month = F.add_months(
        date_literal(month_start(first_month)), (F.col("id") % n_months).cast("int")
    )
    return spark.range(n_rows).select(
        F.xxhash64("id").alias("invoice_id"), ref_month.alias("ref_month")
    )


@pytest.mark.parametrize(
    "n_rows, n_months, test_share, n_train",
    [
        (77_414, 35, 0.2, 61_931),
        (200_000, 1, 0.2, 160_000),
        (10, 5, 0.2, 8),
        (10, 3, 0.9, 1),
        (1, 1, 0.2, 0),
    ],
)
def test_training_set_size_is_exact(spark, n_rows, n_months, test_share, n_train):
    assert (
        splits.get_training_invoices(
            make_invoices(spark, n_rows, n_months), test_share
        ).count()
        == n_train
    )


@pytest.mark.parametrize("first_month", [1, MISTYPED_MONTH])
def test_time_split_matches_row_number_split(spark, first_month):
    invoices_df = make_invoices(spark, 1_003, 7, first_month)
    ordered_split_df = splits.ordered_split(invoices_df, TIME_ORDER, 0.3).drop("row_no")
    assert_same_rows(
        ordered_split_df,
        invoices_df.withColumn("split", splits.time_split(invoices_df, 0.3)),
    )


@pytest.mark.parametrize("share", [0, 1, -0.2, 1.5, float("nan")])
def test_time_split_rejects_out_of_range_test_share(spark, awkward_dir, share):
    with pytest.raises(ValueError, match="strictly between 0 and 1"):
        time_split(spark, awkward_dir, share)


def test_three_way_split_rejects_shares_that_leave_no_training_rows(awkward):
    with pytest.raises(ValueError, match="strictly between 0 and 1"):
        splits.three_way_split(awkward.invoices, 0.5, 0.5)
