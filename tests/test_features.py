"""Test history features for expected values, data leakage and determinism."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators import cleaning, features, history, profiling
from payrisk.operators.cleaning import Customers
from payrisk.operators.small import create_local_df
from payrisk.plans.tables import load_customers
from payrisk.sources import schemas
from tests.compare import assert_same_rows
from tests.ledgers import make_invoice, month_start, unpaid

# One customer with two invoices in month 1, a null amount in month 2, and no invoices in month 3.
EXAMPLE = [
    make_invoice(1, month_no=1, amount=100.0),
    make_invoice(2, month_no=1, amount=200.0, delay=5),
    make_invoice(3, month_no=2, amount=None),
    make_invoice(4, month_no=4, amount=400.0, delay=9),
    make_invoice(5, month_no=5, amount=600.0, delay=30),
    make_invoice(6, month_no=6, amount=300.0),
    make_invoice(7, month_no=7, amount=100.0),
]
HISTORY_COLUMNS = "amount trailing_mean_amount prior_default_months recent_default_rate prior_invoice_count".split()


@pytest.fixture
def example(spark):
    return create_local_df(spark, EXAMPLE, schemas.INVOICES)


@pytest.fixture
def nobody(spark):
    return Customers.of(
        create_local_df(spark, [], schemas.REGISTRY),
        create_local_df(spark, [], schemas.MONTHLY_PROFILE),
    )


@pytest.fixture(scope="module")
def awkward_features(awkward):
    return (
        features.engineered_table(awkward.invoices, load_customers(awkward))
        .drop("label")
        .collect()
    )


def test_history_features_match_worked_example(example, nobody):
    assert_same_rows(
        features.engineered_table(example, nobody).select(
            "invoice_id", *HISTORY_COLUMNS, "payment_shock"
        ),
        [
            (1, 100.0, 0.0, 0, 0.0, 0, 0.0),
            (2, 200.0, 0.0, 0, 0.0, 1, 0.0),
            (3, 200.0, 0.0, 1, 0.0, 2, 0.0),
            (4, 400.0, 500 / 3, 1, 0.0, 3, 2.4),
            (5, 600.0, 800 / 3, 2, 2 / 3, 4, 2.25),
            (6, 300.0, 400.0, 3, 2 / 3, 5, 0.75),
            (7, 100.0, 1300 / 3, 3, 2 / 3, 6, 3 / 13),
        ],
    )


def test_default_recency_excludes_previous_invoice(example):
    rows = (
        history.with_default_recency(history.with_label(example))
        .orderBy("invoice_id")
        .collect()
    )
    assert [row.recency for row in rows] == [None, None, None, 1, 2, 1, 1]
    assert [row.invoices_since_default for row in rows] == [None, None, 1, 2, 1, 1, 2]


def test_months_with_only_open_invoices_are_excluded_from_default_rate(
    spark, example, nobody
):
    new_invoices = [
        make_invoice(0, month_no=7, amount=None),
        make_invoice(9, month_no=9),
        make_invoice(10, month_no=12),
    ]
    open_invoices_df = create_local_df(
        spark, map(unpaid, new_invoices), schemas.OPEN_INVOICES
    )
    assert_same_rows(
        features.build_scoring_table(open_invoices_df, nobody, example).select(
            "invoice_id", *HISTORY_COLUMNS
        ),
        [
            (0, 100.0, 1000 / 3, 3, 2 / 3, 7),
            (9, 100.0, 500 / 3, 3, 1 / 3, 8),
            (10, 100.0, 100.0, 3, 1 / 3, 9),
        ],
    )


def test_features_do_not_leak_same_month_outcomes_or_future_invoices(
    awkward, awkward_features
):
    late_paid_date = F.when(
        F.col("ref_month") == month_start(8), F.date_add("due_date", 90)
    ).otherwise(F.col("paid_date"))
    modified_df = awkward.invoices.where(
        F.col("ref_month") <= month_start(8)
    ).withColumn("paid_date", late_paid_date)
    expected = [row for row in awkward_features if row.ref_month <= month_start(8)]
    assert_same_rows(
        features.engineered_table(modified_df, load_customers(awkward)).drop("label"),
        expected,
    )


def test_features_are_independent_of_partitioning_and_join_strategy(
    awkward, awkward_features, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "19",
        }
    )
    repartitioned_df = awkward.invoices.repartition(5, "due_date")
    assert_same_rows(
        features.engineered_table(repartitioned_df, load_customers(awkward)).drop(
            "label"
        ),
        awkward_features,
    )


def test_registry_cleaning_is_idempotent(awkward):
    staged_df = cleaning.clean_codes(awkward.registry)
    assert_same_rows(
        cleaning.clean_registry(staged_df), cleaning.clean_registry(awkward.registry)
    )


def test_generated_invoice_ids_follow_issue_order_and_preserve_duplicates(example):
    without_ids_df = example.union(example).drop("invoice_id").repartition(3)
    with_ids_df = cleaning.with_invoice_ids(without_ids_df)
    assert_same_rows(
        with_ids_df,
        [(2 * row[0] - offset, *row[1:]) for row in EXAMPLE for offset in (0, 1)],
    )


@pytest.mark.parametrize(
    "names, message",
    [(["amount", "price"], "Not a column: price"), ("amount", "list of column")],
)
def test_null_report_rejects_invalid_column_list(example, names, message):
    with pytest.raises(ValueError, match=message):
        profiling.summarise_nulls_per_key(example, names)
