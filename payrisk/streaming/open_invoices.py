"""Streaming jobs that enrich, score and settle open invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.outcomes import days_late, default_label
from payrisk.models.variants import load_model, predict
from payrisk.operators import features, history
from payrisk.operators.cleaning import Customers
from payrisk.operators.merging import filter_newer_than_stored
from payrisk.operators.small import try_broadcast_keys
from payrisk.session import shuffles_sized_for
from payrisk.sources import schemas
from payrisk.sources.buckets import SEQUENTIAL_ID_RUN_LENGTH, LookupTable
from payrisk.streaming.base import TableStream


class EnrichmentStream(TableStream):
    """Adds customer attributes, the monthly profile and calendar features to each incoming invoice."""

    input_schema = schemas.OPEN_INVOICES
    table_schema = (
        "invoice_id bigint, customer_id bigint, ref_month date, amount double, rate double, is_individual int, "
        "segment string, company_size string, area_region string, postal_region string, prev_income double, "
        "headcount double, due_day int, due_month int, payment_term int, ref_day int, ref_month_no int, "
        "tenure_months int"
    )
    bucket_by, bucket_run = "invoice_id", SEQUENTIAL_ID_RUN_LENGTH

    def __init__(self, spark: SparkSession, folder: str, customers: Customers):
        super().__init__(spark, folder)
        self.customers = customers.materialized()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        customers = self.customers.narrowed(
            try_broadcast_keys(batch_df, ["customer_id"])
        )
        self.table.commit(
            version,
            features.join_customers(
                history.by_customer(batch_df), customers
            ).to_frame(),
        )


class ScoringStream(TableStream):
    """Scores each incoming invoice with a saved model, as if it were its customer's only open invoice.

    Settled invoices are pre-aggregated into a lookup table with one row per customer and month, so batches never
    rescan them.
    """

    input_schema = schemas.OPEN_INVOICES
    table_schema = "invoice_id bigint, customer_id bigint, ref_month date, default_probability double"
    bucket_by, bucket_run = "invoice_id", SEQUENTIAL_ID_RUN_LENGTH

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        settled: DataFrame,
        customers: Customers,
    ):
        super().__init__(spark, folder)
        self.model = load_model(spark, model_folder)
        with shuffles_sized_for(settled):
            invoice_history = history.with_amount_history(
                history.by_customer(history.with_label(settled))
            )
            self.month_ends = LookupTable(
                history.compute_month_end_states(invoice_history), "customer_id"
            )
            self.customers = customers.materialized()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        features_df = features.build_next_invoice_table(
            batch_df, self.month_ends.read(near=batch_df), self.customers
        )
        self.table.commit(version, predict(self.model, features_df))


class SettlementStream(TableStream):
    """Merges payment notices into the stored open invoices.

    Each invoice records the last notice applied to it and is only updated by a more recently sent one. The table
    is initialized from ``open_invoices`` on the first run.
    """

    input_schema = schemas.PAYMENT_NOTICES
    table_schema = (
        "invoice_id bigint, customer_id bigint, ref_month date, issue_date date, due_date date, paid_date date, "
        "amount double, rate double, sent_at timestamp, notice_id bigint"
    )
    keys = ["invoice_id"]
    bucket_by, bucket_run = "invoice_id", SEQUENTIAL_ID_RUN_LENGTH

    def __init__(self, spark: SparkSession, folder: str, open_invoices: DataFrame):
        super().__init__(spark, folder)
        self.table.create(open_invoices)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        updates_df = filter_newer_than_stored(
            batch_df, self.table, version, ["sent_at", "notice_id"], insert=False
        )
        unchanged_cols = [
            f"stored.{name}"
            for name in schemas.OPEN_INVOICES.names
            if name not in self.keys
        ]
        self.table.commit(
            version, updates_df.select(*batch_df.columns, *unchanged_cols)
        )

    def read(self) -> DataFrame:
        """Return all invoices as 'open', 'reversed' or 'paid'. ``days_late`` and ``label`` are null unless paid."""
        state = F.when(F.col("notice_id").isNull(), "open").when(
            F.col("paid_date").isNull(), "reversed"
        )
        return self.table.read().select(
            *schemas.INVOICE_KEYS,
            "due_date",
            state.otherwise("paid").alias("payment_state"),
            "paid_date",
            days_late().alias("days_late"),
            default_label(unpaid=None).alias("label"),
        )

    def settled_invoices(self) -> DataFrame:
        """Return the paid invoices in the ``INVOICES`` schema, ready to append to the history."""
        return (
            self.table.read()
            .where(F.col("paid_date").isNotNull())
            .select(schemas.INVOICES.names)
        )
