"""Incremental batch refresh of the profile and feature stores. Each batch writes only the rows it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.dates import date_literal
from payrisk.operators import features, history
from payrisk.operators.cleaning import Customers, filter_registered
from payrisk.operators.merging import filter_newer_than_stored
from payrisk.operators.small import (
    try_broadcast_keys,
    create_local_df,
    with_bloom_filter_flag,
)
from payrisk.session import shuffles_sized_for
from payrisk.sources.schemas import CUSTOMER_MONTH_KEYS, PROFILE_MEASURES, TIME_ORDER
from payrisk.sources.scratch import materialize
from payrisk.sources.stored import VersionedTable


class ProfileStore:
    """Monthly profiles of registered customers, maintained by upserting new reports and restatements.

    Each row tracks the update that wrote it, so merges are idempotent and batches may arrive out of order.
    """

    SCHEMA = (
        "customer_id bigint, ref_month date, prev_income double, headcount double, outcome string, "
        "sent_at timestamp, update_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, self.SCHEMA, CUSTOMER_MONTH_KEYS, "customer_id"
        )

    def create(self, profile: DataFrame, registry: DataFrame) -> None:
        """Write the initial profile snapshot, unless the table already exists."""
        self.table.create(
            filter_registered(profile, registry).withColumn("outcome", F.lit("kept"))
        )

    def merge(self, updates: DataFrame, registry: DataFrame) -> None:
        """Upsert the latest update per key by ``sent_at``, overwriting both measures even with nulls."""
        version = self.table.next_version()
        latest_updates = filter_newer_than_stored(
            updates, self.table, version, ["sent_at", "update_id"], insert=True
        )
        outcome = F.when(F.col("stored.outcome") != "inserted", "updated").otherwise(
            "inserted"
        )
        self.table.commit(
            version,
            filter_registered(latest_updates, registry).withColumn("outcome", outcome),
        )

    def read(self) -> DataFrame:
        """Return the profiles. ``outcome`` is 'kept', 'updated' or 'inserted', relative to the initial snapshot."""
        return self.table.read().select(
            *CUSTOMER_MONTH_KEYS, *PROFILE_MEASURES, "outcome"
        )


class FeatureStore:
    """Behavioural features for all ingested invoices.

    A batch can contain late-arriving invoices, which change the history features of a customer's later invoices. The
    store snapshots each customer's month-end state and replays invoices only from the month of their earliest new
    invoice. The batch id is committed last, so retrying an interrupted batch rewrites the same version.
    """

    FEATURE_SCHEMA = (
        "invoice_id bigint, customer_id bigint, ref_month date, debt_to_income double, amount_per_employee double, "
        "trailing_mean_amount double, payment_shock double, prior_default_months bigint, "
        "recent_default_rate double, prior_invoice_count bigint"
    )
    INVOICE_SCHEMA = "invoice_id bigint, customer_id bigint, ref_month date, amount double, label int"
    MONTH_END_SCHEMA = "customer_id bigint, ref_month date, is_bad int, state struct<n: bigint, tail: array<double>>"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.features = VersionedTable(
            spark,
            f"{folder}/features",
            self.FEATURE_SCHEMA,
            ["invoice_id"],
            "customer_id",
        )
        self.invoices = VersionedTable(
            spark, f"{folder}/invoices", self.INVOICE_SCHEMA, bucket_by="customer_id"
        )
        self.month_ends = VersionedTable(
            spark,
            f"{folder}/month_ends",
            self.MONTH_END_SCHEMA,
            CUSTOMER_MONTH_KEYS,
            "customer_id",
        )
        self.deliveries = VersionedTable(
            spark, f"{folder}/deliveries", "delivery string"
        )

    def is_done(self, batch_id: str) -> bool:
        return not self.deliveries.read().where(F.col("delivery") == batch_id).isEmpty()

    def apply(self, batch_id: str, invoices: DataFrame, customers: Customers) -> None:
        """Ingest a batch unless it is already committed. Previously ingested invoices are ignored."""
        if not self.is_done(batch_id):
            with shuffles_sized_for(invoices):
                self._take_in(batch_id, invoices, customers)

    def _take_in(
        self, batch_id: str, invoices: DataFrame, customers: Customers
    ) -> None:
        version = self.deliveries.next_version()
        earliest_month, *id_range = invoices.agg(
            F.min("ref_month"), F.min("invoice_id"), F.max("invoice_id")
        ).first()
        customer_keys = try_broadcast_keys(invoices, ["customer_id"])
        existing_df = self.invoices.read(before=version, matching=customer_keys)
        recent_df = existing_df.where(
            F.col("ref_month") >= date_literal(earliest_month)
        )
        # Deduplication needs a shuffle, so only run it if existing ids fall within the batch's id range.
        if not (
            overlap_df := recent_df.where(F.col("invoice_id").between(*id_range))
        ).isEmpty():
            invoices = invoices.join(overlap_df, "invoice_id", "left_anti")
        new_df = self.invoices.commit(version, history.with_label(invoices))

        starts = materialize(
            _find_replay_starts(
                new_df, self.month_ends.read(before=version, matching=customer_keys)
            )
        )
        replay_months = starts.select(
            "customer_id", F.explode("reopened").alias("ref_month")
        )
        affected_df = (
            with_bloom_filter_flag(recent_df, replay_months, "_affected")
            .where("_affected")
            .drop("_affected")
        )
        ordered = history.by_customer(affected_df.unionByName(new_df)).join(
            starts.drop("reopened"), "inner"
        )
        replayed = ordered.where(F.col("ref_month") >= F.col("first_new.ref_month"))
        replayed = history.with_amount_history(
            replayed, start=F.col("state")
        ).materialized()
        updated_states = self.month_ends.commit(
            version, history.compute_month_end_states(replayed)
        )
        (latest_month,) = updated_states.agg(F.max("ref_month")).first()
        in_replay_range = F.col("ref_month").between(
            date_literal(earliest_month), date_literal(latest_month)
        )
        profile = customers.narrowed(customer_keys).profile.where(in_replay_range)

        states = self.month_ends.read(matching=customer_keys)
        updates = features.join_default_history(
            replayed.where(F.struct(*TIME_ORDER) >= F.col("first_new")), states
        )
        updates = updates.join_monthly(profile).with_columns(features.capacity_ratios())
        self.features.commit(version, updates.to_frame())
        self.deliveries.commit(
            version, create_local_df(self.spark, [(batch_id,)], self.deliveries.schema)
        )

    def read(self) -> DataFrame:
        """Return the features as of the last committed batch."""
        return self.features.read(before=self.deliveries.next_version())


def _find_replay_starts(new_invoices: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Return each customer's earliest new invoice (``first_new``) and the last month-end ``state`` before its month.

    ``reopened`` lists the customer's stored months to replay, from that invoice's month onwards.
    """
    first_new = new_invoices.groupBy("customer_id").agg(
        F.min(F.struct(*TIME_ORDER)).alias("first_new")
    )
    prior_month = F.when(
        F.col("ref_month") < F.col("first_new.ref_month"), F.col("ref_month")
    )
    replay_month = F.when(
        F.col("ref_month") >= F.col("first_new.ref_month"), F.col("ref_month")
    )
    grouped = first_new.join(month_ends, "customer_id", "left").groupBy(
        "customer_id", "first_new"
    )
    return grouped.agg(
        F.max_by("state", prior_month).alias("state"),
        F.collect_list(replay_month).alias("reopened"),
    )
