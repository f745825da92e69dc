"""Train, validation and test splits at exact row positions in a sort order."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.dates import date_literal
from payrisk.operators.quantiles import HistogramBin, find_values_at_ranks
from payrisk.operators.sequences import Sequences, with_row_number
from payrisk.operators.small import collect_bounded
from payrisk.sources.scratch import materialize, store

TEST_SHARE = 0.2


def is_training() -> Column:
    return F.col("split") == "train"


def ordered_split(
    df: DataFrame, order: Sequence[str], test_share: float = TEST_SHARE
) -> DataFrame:
    """Add ``row_no`` by the unique sort key ``order``, and a ``split`` that holds out the last rows as 'test'."""
    n_train = math.floor(_exact_train_fraction(test_share) * df.count())
    numbered = with_row_number(df, [], order, "row_no")
    return numbered.withColumn(
        "split", F.when(F.col("row_no") <= n_train, "train").otherwise("test")
    )


def split_by_group(
    df: DataFrame, group: str, order: Sequence[str], test_share: float = TEST_SHARE
) -> DataFrame:
    """Add the same ``split`` as ``ordered_split`` by ``group`` then ``order``, without sorting or copying the table.

    Counts locate the group with the first test row. Only its rows are numbered; all others are compared with its key.
    """
    n_train = math.floor(_exact_train_fraction(test_share) * df.count())
    key = F.col(group)
    group_sizes = materialize(df.groupBy(group).agg(F.count("*").alias("_size")))
    running_counts = (
        Sequences.of(group_sizes, [], [group])
        .with_running_sums({"_seen": F.col("_size")})
        .to_frame()
    )
    n_remaining = n_train - F.col("_seen") + F.col("_size")
    cutoff = (
        running_counts.where((n_remaining >= 0) & (n_remaining < F.col("_size")))
        .select(key, n_remaining)
        .first()
    )
    cutoff_key, cutoff_row_no = cutoff or (None, 0)
    in_cutoff_group = key.eqNullSafe(cutoff_key)
    is_before_cutoff = key.isNull() | (key < cutoff_key)
    numbered = with_row_number(df.where(in_cutoff_group), [], order, "_row_no")
    cutoff_group = numbered.withColumn(
        "split", F.when(F.col("_row_no") <= cutoff_row_no, "train").otherwise("test")
    )
    other_groups = df.where(~in_cutoff_group).withColumn(
        "split", F.when(is_before_cutoff, "train").otherwise("test")
    )
    return other_groups.unionByName(store(cutoff_group.drop("_row_no")))


def get_training_invoices(
    invoices: DataFrame, test_share: float = TEST_SHARE
) -> DataFrame:
    """Return the training invoices, holding out the latest ``test_share``."""
    (is_train,) = build_time_cutoff_filters(
        invoices, [_exact_train_fraction(test_share)]
    )
    return invoices.where(is_train)


def time_split(invoices: DataFrame, test_share: float = TEST_SHARE) -> Column:
    """Label the latest invoices 'test' and the rest 'train'. The column works on any table with their month and id."""
    (is_train,) = build_time_cutoff_filters(
        invoices, [_exact_train_fraction(test_share)]
    )
    return F.when(is_train, "train").otherwise("test")


def three_way_split(
    invoices: DataFrame, validation_share: float = 0.2, test_share: float = TEST_SHARE
) -> Column:
    """Label invoices 'train', 'validation' and 'oot' (out of time), in chronological order."""
    shares = [
        _exact_train_fraction(validation_share, test_share),
        _exact_train_fraction(test_share),
    ]
    is_train, is_in_time = build_time_cutoff_filters(invoices, shares)
    return F.when(is_train, "train").when(is_in_time, "validation").otherwise("oot")


def build_time_cutoff_filters(
    invoices: DataFrame, shares: Sequence[Fraction]
) -> list[Column]:
    """For each share, build a predicate that selects the first floor(share * n) invoices by month, then id.

    The last invoice before each cutoff is found from histogram counts, which avoids a sort. The predicate only
    compares with literals, so it can be pushed down to the scan.
    """
    ids = invoices.select("ref_month", F.col("invoice_id").alias("value"))
    months = sorted(
        collect_bounded(
            ids.groupBy("ref_month").agg(F.min("value"), F.max("value"), F.count("*")),
            "months",
        )
    )
    offsets = [0, *accumulate(size for *_, size in months)]
    ranks = [math.floor(share * offsets[-1]) - 1 for share in shares]
    bins = [
        HistogramBin((month,), lo, hi, offset, size)
        for (month, lo, hi, size), offset in zip(months, offsets)
    ]
    bin_by_rank = {
        rank: bin_
        for rank in ranks
        for bin_ in bins
        if 0 <= rank - bin_.first < bin_.size
    }
    cutoff_ids = find_values_at_ranks(
        ids.where(
            F.col("ref_month").isin(
                [date_literal(*bin_.series) for bin_ in bin_by_rank.values()]
            )
        ),
        ["ref_month"],
        bin_by_rank.values(),
        [(bin_.series, rank) for rank, bin_ in bin_by_rank.items()],
    )

    def build_cutoff_filter(rank: int) -> Column:
        if rank < 0:
            return F.lit(False)
        group = bin_by_rank[rank].series
        month = date_literal(*group)
        in_last_month = (F.col("ref_month") == month) & (
            F.col("invoice_id") <= cutoff_ids[group, rank]
        )
        return (F.col("ref_month") < month) | in_last_month

    return [build_cutoff_filter(rank) for rank in ranks]


def _exact_train_fraction(*holdout_shares: float) -> Fraction:
    """Return the training share as an exact fraction. In floating point, 1 - 0.9 of 10 rows would floor to 0."""
    if all(0 < share < 1 for share in holdout_shares):
        train_share = 1 - sum(Fraction(str(share)) for share in holdout_shares)
        if train_share > 0:
            return train_share
    raise ValueError(
        f"Held-out shares and their sum must lie strictly between 0 and 1, got {list(holdout_shares)}"
    )
