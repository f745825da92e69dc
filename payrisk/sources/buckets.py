"""Hash bucketing of tables by key, so that a batch reads only the buckets containing its keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.scratch import store

BUCKET = "bucket"

# Sequential IDs tend to arrive together, so each range of this many consecutive IDs shares a bucket.
SEQUENTIAL_ID_RUN_LENGTH = 2**16


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketSpec:
    """Hashes an integer column into ``count`` buckets, co-locating each range of ``run`` consecutive values."""

    column: str | None
    count: int
    run: int = 1

    def arrange(self, rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Add the ``BUCKET`` column, then rebalance and sort for writing. Large buckets are split across tasks."""
        return (
            rows.withColumn(BUCKET, self._number)
            .hint("rebalance", BUCKET)
            .sortWithinPartitions(BUCKET, *sort_columns)
        )

    def touched_by(self, rows: DataFrame) -> set[int]:
        return {
            bucket_id for (bucket_id,) in rows.select(self._number).distinct().collect()
        }

    @property
    def _number(self) -> Column:
        range_id = F.expr(f"CAST({self.column or 0} AS BIGINT) DIV {self.run}")
        return F.pmod(F.hash(range_id), F.lit(self.count))


class LookupTable:
    """A bucketed table that is materialised once and reused for lookups across batches."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.buckets = BucketSpec(key, default_bucket_count(rows.sparkSession))
        self._stored = store(self.buckets.arrange(rows, [key]), [BUCKET])

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, pruning to the buckets that contain the keys in ``near`` if it is given."""
        bucket_filter = (
            F.lit(True)
            if near is None
            else F.col(BUCKET).isin(self.buckets.touched_by(near))
        )
        return self._stored.where(bucket_filter).drop(BUCKET)
