"""Streaming results match batch results despite out-of-order input, a crash and a restart."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from payrisk import cli
from payrisk.jobs.scoring import score_invoices
from payrisk.operators import features, history, metrics
from payrisk.operators.cleaning import Customers
from payrisk.operators.small import create_local_df
from payrisk.plans.tables import load_customers
from payrisk.sources import lines
from payrisk.streaming.history import CustomerHistoryStream, DefaultRateStream
from payrisk.streaming.open_invoices import (
    EnrichmentStream,
    ScoringStream,
    SettlementStream,
)
from payrisk.streaming.staging import InvoiceStagingStream
from tests.compare import assert_same_rows


@pytest.fixture
def run_roughly(spark, tmp_path, stop_after_commit):
    """Stream rows in random order over three micro-batches, crashing and restarting after the second is written."""

    def run(make_job, input_df):
        rows = input_df.collect()
        inbox = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "job")
        random.Random(5).shuffle(rows)
        for batch_index in range(3):
            create_local_df(spark, rows[batch_index::3], input_df.schema).coalesce(
                1
            ).write.mode("append").parquet(inbox)
        stop_after_commit("table", 2)
        job = make_job(spark, output_dir)
        with pytest.raises(StreamingQueryException, match="stopped after a commit"):
            job.catch_up(job.read_inbox(inbox, files_per_batch=1))
        job = make_job(spark, output_dir)
        job.catch_up(job.read_inbox(inbox, files_per_batch=1))
        assert job.table.last_version() == 3
        return job

    return run


def test_each_line_is_staged_or_quarantined_exactly_once(run_roughly, awkward):
    export_df = awkward.read("export_lines")
    job = run_roughly(InvoiceStagingStream, export_df.union(export_df))
    validated_df = lines.validate_lines(export_df, ["invoices"])
    assert_same_rows(job.read(), lines.parse_valid_lines(validated_df, "invoices"))
    assert_same_rows(job.quarantine.read(), lines.get_invalid_lines(validated_df))


def test_late_arriving_invoices_update_their_reference_month(run_roughly, awkward):
    job = run_roughly(DefaultRateStream, awkward.invoices)
    assert_same_rows(
        job.read(),
        metrics.compute_default_rates(
            history.with_label(awkward.invoices), ["ref_month"]
        ),
    )


def test_customer_history_matches_in_order_replay(run_roughly, awkward):
    amounts_by_customer, labels_by_customer = {}, {}
    for row in (
        history.with_label(awkward.invoices)
        .orderBy("ref_month", "invoice_id")
        .collect()
    ):
        amounts = amounts_by_customer.setdefault(row.customer_id, [None] * 3)
        amounts.append(amounts[-1] if row.amount is None else row.amount)
        labels_by_month = labels_by_customer.setdefault(row.customer_id, {})
        labels_by_month[row.ref_month] = max(
            labels_by_month.get(row.ref_month, 0), row.label
        )
    expected = []
    for customer_id, amounts in amounts_by_customer.items():
        labels = list(labels_by_customer[customer_id].values())
        trailing_avg = 0.0 if None in amounts[-3:] else sum(amounts[-3:]) / 3
        recent_default_rate = sum(labels[-3:]) / 3 if len(labels) >= 3 else 0.0
        last_month = max(labels_by_customer[customer_id])
        expected.append(
            (
                customer_id,
                len(amounts) - 3,
                last_month,
                amounts[-1],
                trailing_avg,
                len(labels),
                sum(labels),
                recent_default_rate,
            )
        )
    assert_same_rows(
        run_roughly(CustomerHistoryStream, awkward.invoices).read(), expected
    )


def test_enrichment_matches_scoring_table_but_preserves_original_amounts(
    run_roughly, awkward
):
    customers = load_customers(awkward)
    enriched_df = run_roughly(
        partial(EnrichmentStream, customers=customers), awkward.open_invoices
    ).read()
    expected_df = features.build_scoring_table(awkward.open_invoices, customers).drop(
        "amount"
    )
    expected_df = expected_df.join(
        awkward.open_invoices.select("invoice_id", "amount"), "invoice_id"
    )
    assert_same_rows(enriched_df, expected_df.select(enriched_df.columns))


def test_open_invoices_are_scored_independently(
    run_roughly, awkward, quick_fit, model_folder
):
    # Duplicate the customer's data for each open invoice so that every synthetic customer has exactly one.
    id_mapping_df = awkward.open_invoices.select(
        "customer_id", F.col("invoice_id").alias("twin")
    )
    registry_df, profile_df, history_df = (
        df.join(id_mapping_df, "customer_id")
        .withColumn("customer_id", F.col("twin"))
        .drop("twin")
        for df in (awkward.registry, awkward.profile, awkward.invoices)
    )
    isolated_invoices_df = awkward.open_invoices.withColumn(
        "customer_id", F.col("invoice_id")
    )
    expected_df = features.build_scoring_table(
        isolated_invoices_df, Customers.of(registry_df, profile_df), history_df
    )

    customers = load_customers(awkward)
    make_job = partial(
        ScoringStream,
        model_folder=model_folder,
        settled=awkward.invoices,
        customers=customers,
    )
    job = run_roughly(make_job, awkward.open_invoices)
    features_df = features.build_next_invoice_table(
        awkward.open_invoices, job.month_ends.read(), customers
    )
    assert_same_rows(features_df.drop("customer_id"), expected_df.drop("customer_id"))
    assert_same_rows(
        job.read().drop("customer_id"),
        score_invoices(quick_fit[1], expected_df).drop("customer_id"),
    )


def test_settlement_uses_latest_notice_by_sent_at(run_roughly, awkward):
    notices_df = awkward.read("payment_notices")
    paid_dates = {
        row.invoice_id: row.paid_date
        for row in notices_df.orderBy("sent_at", "notice_id").collect()
    }
    expected = []
    for row in awkward.open_invoices.select(
        "invoice_id", "customer_id", "ref_month", "due_date"
    ).collect():
        if paid_date := paid_dates.get(row.invoice_id):
            expected.append(
                (
                    *row,
                    "paid",
                    paid_date,
                    (paid_date - row.due_date).days,
                    int((paid_date - row.due_date).days >= 5),
                )
            )
        else:
            expected.append(
                (
                    *row,
                    "reversed" if row.invoice_id in paid_dates else "open",
                    None,
                    None,
                    None,
                )
            )
    job = run_roughly(
        partial(SettlementStream, open_invoices=awkward.open_invoices), notices_df
    )
    assert_same_rows(job.read(), expected)
    assert job.settled_invoices().dtypes == awkward.invoices.dtypes
    assert job.settled_invoices().count() == sum(row[4] == "paid" for row in expected)


def test_stream_runs_from_cli(spark, awkward, tmp_path):
    inbox = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "job")
    awkward.open_invoices.write.parquet(inbox)
    for _ in range(2):
        cli.main(
            [
                "stream",
                "enrich",
                "--inbox",
                inbox,
                "--processed",
                awkward.processed,
                "--output",
                output_dir,
            ]
        )
    assert (
        spark.read.parquet(f"{output_dir}/table/changes").count()
        == awkward.open_invoices.count()
    )
