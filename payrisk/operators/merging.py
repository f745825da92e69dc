"""Deduplication of messages by key, keeping the latest regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.small import try_broadcast_keys
from payrisk.sources.stored import VersionedTable


def get_latest_per_key(
    messages: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest message per key by ``order_by``. Duplicates are combined map-side, before the shuffle."""
    payload_cols = [name for name in messages.columns if name not in (*keys, *order_by)]
    return (
        messages.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *payload_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def filter_newer_than_stored(
    messages: DataFrame,
    table: VersionedTable,
    version: int,
    order_by: Sequence[str],
    insert: bool,
) -> DataFrame:
    """Return the latest message per key if it is newer than the row stored before ``version``.

    That row is added as the ``stored`` column. It holds the ``order_by`` values of the message that last updated it,
    or nulls, which sort first. Messages for new keys are kept only if ``insert`` is true; their ``stored`` is null.
    """
    keys = list(table.keys)
    current = table.read(version, try_broadcast_keys(messages, keys), messages).select(
        *keys, F.struct("*").alias("stored")
    )
    joined = get_latest_per_key(messages, keys, order_by).join(
        current, keys, "left" if insert else "inner"
    )
    return joined.where(
        F.struct(*order_by)
        > F.struct(*[F.col("stored")[name].alias(name) for name in order_by])
    )
