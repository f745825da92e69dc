"""Test that rows not updated by a later version are read without a shuffle."""

import pytest

from payrisk.operators import small
from payrisk.sources.stored import VersionedTable
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "n_bits, n_compared", [(2**26, 6), (1, 204)], ids=["roomy filter", "full filter"]
)
def test_key_filter_limits_deduplication_to_updated_keys(
    spark, tmp_path, monkeypatch, n_bits, n_compared
):
    monkeypatch.setattr(small, "KEY_FILTER_BITS", n_bits)
    original_newest = VersionedTable._newest
    dedup_inputs = []
    monkeypatch.setattr(
        VersionedTable,
        "_newest",
        lambda self, df: dedup_inputs.append(df) or original_newest(self, df),
    )
    table = VersionedTable(spark, str(tmp_path), "key bigint, value string", ["key"])
    initial_records = dict.fromkeys([None, *range(200)], "old")
    updates = dict.fromkeys([None, 3, 63], "new")
    for version, records in enumerate([initial_records, updates], start=1):
        table.commit(
            version, small.create_local_df(spark, records.items(), table.schema)
        )
    assert_same_rows(table.read(), list((initial_records | updates).items()))
    assert [df.count() for df in dedup_inputs] == [n_compared]
