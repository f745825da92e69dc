"""Incrementally update portfolio and customer history as settled invoices arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.numbers import mean_or_zero
from payrisk.operators.history import RECENT_MONTHS, TRAILING_INVOICES, with_label
from payrisk.operators.metrics import compute_default_rates
from payrisk.operators.small import try_broadcast_keys
from payrisk.sources import schemas
from payrisk.streaming.base import TableStream


class DefaultRateStream(TableStream):
    """Maintains the invoice count, default count and default rate per month.

    Each batch's counts are added to the stored totals. There is no watermark, so late invoices are never dropped.
    """

    input_schema = schemas.INVOICES
    table_schema = (
        "ref_month date, n_invoices bigint, n_bad bigint, default_rate double"
    )
    keys = ["ref_month"]

    def apply(self, batch_df: DataFrame, version: int) -> None:
        counts = compute_default_rates(with_label(batch_df), ["ref_month"]).unionByName(
            self.table.read(before=version)
        )
        totals = counts.groupBy("ref_month").agg(
            *[F.sum(name).alias(name) for name in ("n_invoices", "n_bad")]
        )
        self.table.commit(
            version,
            totals.withColumn("default_rate", F.col("n_bad") / F.col("n_invoices")),
        )


class CustomerHistoryStream(TableStream):
    """Maintains one row per customer with the history features for their next invoice.

    Features are derived from a summary that can be merged in any order and doesn't grow with the invoice count.
    It holds a count, the active and default months, and the three latest invoices each for null and non-null
    amounts. These cover the customer's last three invoices and any invoice needed to forward-fill their amounts.
    """

    input_schema = schemas.INVOICES
    table_schema = (
        "customer_id bigint, n_invoices bigint, last_month date, last_amount double, trailing_mean_amount double, "
        "months_active bigint, default_months bigint, recent_default_rate double, months array<date>, "
        "bad_months array<date>, latest array<struct<ref_month: date, invoice_id: bigint, amount: double>>"
    )
    keys = ["customer_id"]
    bucket_by = "customer_id"

    def apply(self, batch_df: DataFrame, version: int) -> None:
        state = self.table.read(
            before=version,
            matching=try_broadcast_keys(batch_df, self.keys),
            near=batch_df,
        )

        def merge_arrays(name: str) -> Column:
            return F.sort_array(
                F.array_union(name, F.coalesce(F.col("stored")[name], F.array())),
                asc=False,
            )

        joined = _summarise(batch_df).join(
            state.select(*self.keys, F.struct("*").alias("stored")), self.keys, "left"
        )
        summaries = joined.select(
            "customer_id",
            (F.col("n_invoices") + F.coalesce("stored.n_invoices", F.lit(0))).alias(
                "n_invoices"
            ),
            merge_arrays("months").alias("months"),
            merge_arrays("bad_months").alias("bad_months"),
            _prune_recent_invoices(merge_arrays("latest")).alias("latest"),
        )
        self.table.commit(version, summaries.withColumns(_derive_history_features()))

    def read(self) -> DataFrame:
        return self.table.read().drop("months", "bad_months", "latest")


def _summarise(invoices: DataFrame) -> DataFrame:
    activity = (
        with_label(invoices)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_invoices"),
            F.collect_set("ref_month").alias("months"),
            F.collect_set(F.when(F.col("label") == 1, F.col("ref_month"))).alias(
                "bad_months"
            ),
        )
    )
    # Spark also applies the row_number limit before the shuffle, so even a skewed customer shuffles few rows.
    window = Window.partitionBy("customer_id", F.col("amount").isNull()).orderBy(
        *map(F.desc, schemas.TIME_ORDER)
    )
    recent_invoices = (
        invoices.withColumn("age", F.row_number().over(window))
        .where(F.col("age") <= TRAILING_INVOICES)
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct(*schemas.TIME_ORDER, "amount")).alias("latest"))
    )
    return activity.join(recent_invoices, "customer_id")


def _prune_recent_invoices(invoices_desc: Column) -> Column:
    with_amount = F.slice(
        F.filter(invoices_desc, lambda invoice: invoice["amount"].isNotNull()),
        1,
        TRAILING_INVOICES,
    )
    without_amount = F.slice(
        F.filter(invoices_desc, lambda invoice: invoice["amount"].isNull()),
        1,
        TRAILING_INVOICES,
    )
    return F.sort_array(F.concat(with_amount, without_amount), asc=False)


def _derive_history_features() -> dict[str, Column]:
    """Return the feature expressions for a summary whose arrays are sorted newest first."""
    amounts = F.col("latest.amount")
    filled = [
        F.get(F.array_compact(F.slice(amounts, i + 1, F.size(amounts))), 0)
        for i in range(TRAILING_INVOICES)
    ]
    default_flags = [
        F.array_contains("bad_months", F.get("months", i)).cast("int")
        for i in range(RECENT_MONTHS)
    ]
    return {
        "last_month": F.get("months", 0),
        "last_amount": filled[0],
        "trailing_mean_amount": mean_or_zero(filled),
        "months_active": F.size("months"),
        "default_months": F.size("bad_months"),
        "recent_default_rate": mean_or_zero(default_flags),
    }
