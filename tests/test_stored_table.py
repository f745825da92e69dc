"""VersionedTable exposes only committed versions and supports idempotent commit retries."""

from dataclasses import replace

import pytest

from payrisk.operators.small import create_local_df
from payrisk.sources.buckets import LookupTable
from payrisk.sources.stored import VersionedTable
from tests.compare import assert_same_rows

SCHEMA = "id bigint, text string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ["id"], max_changes=2)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, SCHEMA)


def test_commit_upserts_rows_across_snapshots(table, rows):
    assert table.read().collect() == []
    expected = {0: "start", 1: "start"}
    table.create(rows(*expected.items()))
    table.create(rows((99, "ignored")))
    for version in range(1, 6):
        previous_state = dict(expected)
        changes = {1: f"v{version}", version + 1: None}
        table.commit(version, rows(*changes.items()))
        expected.update(changes)
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(before=5), previous_state.items())
    assert_same_rows(
        table.read(matching=rows((0, ""), (1, ""), (77, "")).select("id")),
        [(0, "start"), (1, "v5")],
    )
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "version=4",
        "version=5",
    }


def get_input_partition_dirs(df) -> set[tuple[str, ...]]:
    return {tuple(path.split("/")[-4:-1]) for path in df.inputFiles()}


def test_single_key_batch_reads_and_compacts_only_its_bucket(
    table, rows, settings, tmp_path
):
    replace(table, bucket_by="id").create(rows(*[(i, "start") for i in range(100)]))
    settings({"spark.sql.shuffle.partitions": "3"})
    table = replace(table, bucket_by="id")
    key_df = rows((7, "")).select("id")
    for version in range(1, 4):
        table.commit(version, rows((7, f"v{version}")))
    [bucket] = [
        bucket_dir.name
        for bucket_dir in (tmp_path / "snapshots" / "version=2").glob("bucket=*")
    ]
    for pruned_df in table.read(matching=key_df), table.read(near=key_df):
        assert get_input_partition_dirs(pruned_df) == {
            ("snapshots", "version=2", bucket),
            ("changes", "version=3", bucket),
        }
    assert len(get_input_partition_dirs(table.read())) == 8 + 1
    assert_same_rows(
        table.read(), [(i, "v3" if i == 7 else "start") for i in range(100)]
    )


def test_append_only_table_is_compacted(table, rows):
    append_only_table = replace(table, keys=(), bucket_by="id", bucket_run=100)
    for version in 1, 2, 3, 3, 4, 5:
        append_only_table.commit(version, rows((version, "line")))
    assert [
        partition_dir[:2]
        for partition_dir in sorted(get_input_partition_dirs(append_only_table.read()))
    ] == [
        ("changes", "version=5"),
        ("snapshots", "version=4"),
    ]
    assert_same_rows(
        append_only_table.read(), [(version, "line") for version in range(1, 6)]
    )


def test_lookup_table_prunes_buckets_by_batch_keys(spark):
    lookup = LookupTable(spark.range(800), "id")
    ids_in_bucket = [
        row_id for (row_id,) in lookup.read(near=spark.range(5, 6)).collect()
    ]
    assert (
        5 in ids_in_bucket and len(ids_in_bucket) < 200 and lookup.read().count() == 800
    )


def test_uncommitted_version_is_ignored_and_can_be_overwritten(table, rows, tmp_path):
    table.commit(1, rows((1, "a")))
    no_marker_writer = rows((2, "half-written")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "changes" / "version=2"))
    assert_same_rows(table.read(), [(1, "a")])
    table.commit(table.next_version(), rows((3, "c")))
    assert_same_rows(table.read(), [(1, "a"), (3, "c")])


def test_commit_is_idempotent_and_rejects_out_of_order_versions(table, rows):
    append_only_table = replace(table, keys=())
    for version in 1, 2, 2:
        append_only_table.commit(version, rows((1, "same")))
    assert append_only_table.read().count() == 2
    for version in 1, 4:
        with pytest.raises(ValueError, match="is at version 2"):
            append_only_table.commit(version, rows())
