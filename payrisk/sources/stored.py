"""A versioned Parquet table with idempotent commits."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.operators.small import (
    create_local_df,
    prefilter_by_keys,
    with_bloom_filter_flag,
)
from payrisk.sources import files
from payrisk.sources.buckets import BUCKET, BucketSpec, default_bucket_count

SNAPSHOTS, CHANGES = "snapshots", "changes"
BUCKET_COUNT = "_buckets"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a snapshot per bucket plus one change set per subsequent version.

    Commits are atomic: each writes only its own rows and becomes visible once Spark writes the ``_SUCCESS`` marker,
    so a failure never exposes a partial version. With ``keys``, rows are upserted; otherwise the table is
    append-only. Every ``max_changes`` versions, the changed buckets are compacted into a new snapshot. Their older
    directories are no longer read, and the table owner is responsible for expiring them.

    Rows are bucketed on ``bucket_by`` (see ``BucketSpec``), whose value must never change for a row. The bucket
    count is fixed on the first write.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    bucket_by: str | None = None
    bucket_run: int = 1
    max_changes: int = 16

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless the table already exists."""
        if self.last_version() is None:
            self._write(SNAPSHOTS, 0, df)

    def commit(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, or overwrite the latest one on retry, and return the written rows."""
        latest_version = self.last_version() or 0
        if version < 1 or version not in (latest_version, latest_version + 1):
            raise ValueError(
                f"Cannot write version {version}: {self.path} is at version {latest_version}"
            )
        _, change_versions = self._live_versions(before=version)
        if len(change_versions) >= self.max_changes:
            changed_buckets = {
                bucket
                for v in change_versions
                for bucket in self._buckets_in(CHANGES, v)
            }
            self._write(
                SNAPSHOTS,
                change_versions[-1],
                self._read(version, changed_buckets, None),
            )
        self._write(CHANGES, version, df)
        return self._scan(
            CHANGES,
            [(version, bucket) for bucket in self._buckets_in(CHANGES, version)],
        ).drop("version")

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._complete(SNAPSHOTS) + self._complete(CHANGES), default=None)

    def next_version(self) -> int:
        return (self.last_version() or 0) + 1

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``matching`` filters rows before versions are merged, so it must contain only immutable columns.
        The scan is pruned to the buckets of the rows in ``matching``, or in ``near`` if ``matching`` is not given.
        """
        near = near if matching is None else matching
        return self._read(
            before, None if near is None else self._buckets.touched_by(near), matching
        )

    def _read(
        self,
        before: int | None,
        buckets: Collection[int] | None,
        matching: DataFrame | None,
    ) -> DataFrame:
        pending_buckets = set(
            range(self._buckets.count) if buckets is None else buckets
        )
        snapshot_versions, change_versions = self._live_versions(before)
        change_partitions = [
            (v, b)
            for v in change_versions
            for b in self._buckets_in(CHANGES, v) & pending_buckets
        ]
        snapshot_partitions = []
        while pending_buckets and snapshot_versions:
            version = snapshot_versions.pop()
            found_buckets = self._buckets_in(SNAPSHOTS, version) & pending_buckets
            snapshot_partitions += [(version, bucket) for bucket in found_buckets]
            pending_buckets -= found_buckets

        snapshot_df = prefilter_by_keys(
            self._scan(SNAPSHOTS, snapshot_partitions), matching
        )
        changes_df = prefilter_by_keys(self._scan(CHANGES, change_partitions), matching)
        if self.keys:
            snapshot_df = snapshot_df.join(changes_df, list(self.keys), "left_anti")
            if len(change_versions) > 1:
                changes_df = (
                    self._newest_of_many(changes_df)
                    if buckets is None
                    else self._newest(changes_df)
                )
        return changes_df.drop("version").unionByName(snapshot_df.drop("version"))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return (
            changes_df.withColumn("_age", row_number)
            .where(F.col("_age") == 1)
            .drop("_age")
        )

    def _newest_of_many(self, changes_df: DataFrame) -> DataFrame:
        """Keep the latest row per key in a full scan. Most rows are written once, so only their keys are shuffled."""
        duplicate_keys = (
            changes_df.groupBy(*self.keys)
            .agg(F.count("*").alias("_n"))
            .where("_n > 1")
            .drop("_n")
        )
        df = with_bloom_filter_flag(changes_df, duplicate_keys, "_contested")
        needs_dedup = F.col("_contested")
        return (
            df.where(~needs_dedup)
            .unionByName(self._newest(df.where(needs_dedup)))
            .drop("_contested")
        )

    @cached_property
    def _buckets(self) -> BucketSpec:
        stored_counts = self._numbers(self.path, BUCKET_COUNT)
        if not stored_counts and self.last_version() is not None:
            raise ValueError(
                f"{self.path} was written without buckets; build it again in a new folder"
            )
        default_count = default_bucket_count(self.spark) if self.bucket_by else 1
        return BucketSpec(
            self.bucket_by,
            stored_counts[0] if stored_counts else default_count,
            self.bucket_run,
        )

    def _live_versions(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the snapshot versions and the change set versions after the latest snapshot."""
        snapshot_versions, change_versions = (
            [
                version
                for version in self._complete(kind)
                if before is None or version < before
            ]
            for kind in (SNAPSHOTS, CHANGES)
        )
        return snapshot_versions, [
            v
            for v in change_versions
            if not snapshot_versions or v > snapshot_versions[-1]
        ]

    def _complete(self, kind: str) -> list[int]:
        versions = self._numbers(f"{self.path}/{kind}", "version")
        # A version starts only after the previous one is committed, so only the latest can be incomplete.
        is_committed = versions and files.exists(
            self.spark, f"{self._folder(kind, versions[-1])}/_SUCCESS"
        )
        return versions if is_committed else versions[:-1]

    def _buckets_in(self, kind: str, version: int) -> set[int]:
        return set(self._numbers(self._folder(kind, version), BUCKET))

    def _numbers(self, folder: str, key: str) -> list[int]:
        """Return the sorted integer values of the ``<key>=<value>`` entries in ``folder``."""
        entries = (
            name.partition("=") for name in files.list_folder(self.spark, folder)
        )
        return sorted(int(value) for name, _, value in entries if name == key)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _scan(self, kind: str, partitions: list[tuple[int, int]]) -> DataFrame:
        if not partitions:
            return create_local_df(self.spark, [], f"{self.schema}, version int")
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(
            *[f"{self._folder(kind, v)}/{BUCKET}={b}" for v, b in partitions]
        ).drop(BUCKET)

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        files.make_folder(
            self.spark, f"{self.path}/{BUCKET_COUNT}={self._buckets.count}"
        )
        sort_cols = dict.fromkeys(name for name in (self.bucket_by, *self.keys) if name)
        writer = self._buckets.arrange(
            df.to(StructType.fromDDL(self.schema)), list(sort_cols)
        ).write.partitionBy(BUCKET)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).option("compression", "zstd")
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(kind, version), mode="overwrite"
        )
