import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm.arrays import iter_slices, argsort_rows
from payrisk.llm.bundles import pack_blocks, unpack_blocks
from payrisk.llm.components import EDGE_SCHEMA, connected_components
from payrisk.llm.hash_arrays import ShardStore, build_compact_index, lookup_keys
from payrisk.llm.sorted_blocks import pack_sorted, unpack_sorted
from payrisk.llm.words import split_words, hash_windows
from payrisk.operators.small import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé \n\x00", max_size=30)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = ["skipped", *texts, *EDGE_CASE_TEXTS]
    actual = split_words(pa.array(texts, pa.string())[1:])
    expected = [word for text in texts[1:] for word in words_of(text)]
    assert np.diff(actual.bounds).tolist() == [
        len(words_of(text)) for text in texts[1:]
    ]
    assert (
        len(set(zip(expected, actual.hashes, strict=True)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 13])
def test_window_hashes_are_equal_iff_windows_are_equal(width):
    values = np.random.default_rng(0).integers(1, 3, 5_000).astype(np.uint64)
    windows = [tuple(values[i : i + width]) for i in range(len(values))]
    hashes = hash_windows(values, width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), LONGS, LONGS)), min_size=1, max_size=4
    )
)
def test_unpack_blocks_sorts_by_sender_and_preserves_record_order(batches):
    blocks = []
    for sender, records in enumerate(batches):
        addresses, *columns = np.array(records, np.int64).reshape(-1, 3).T
        blocks.append(pack_blocks(addresses, sender, *columns))
    blocks = pa.concat_tables(blocks[::-1])
    for address in range(4):
        unpacked = unpack_blocks(
            blocks.filter(np.asarray(blocks["address"]) == address), 2
        )
        expected = [
            (sender, a, b)
            for sender, records in enumerate(batches)
            for dest, a, b in records
            if dest == address
        ]
        assert list(zip(*unpacked)) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), LONGS, LONGS)), min_size=1, max_size=4
    ),
    st.integers(1, 50),
)
def test_sorted_blocks_round_trip_arbitrary_records(batches, n_repeats):
    batches = [records * n_repeats for records in batches]
    blocks = pa.concat_tables(
        pack_sorted(*np.array(records, np.int64).reshape(-1, 3).T)
        for records in batches
    )
    for address in range(4):
        unpacked = unpack_sorted(
            blocks.filter(np.asarray(blocks["address"]) == address), 2
        )
        assert list(zip(*unpacked)) == [
            (a, b) for records in batches for dest, a, b in records if dest == address
        ]


def test_sorted_values_with_small_deltas_compress_below_one_byte_each():
    values = 2**40 + np.random.default_rng(4).integers(0, 8, 10_000).cumsum()
    blocks = pack_sorted(np.zeros(len(values), np.int64), values)
    assert len(blocks["block"][0].as_py()) < len(values)
    assert unpack_sorted(blocks, 1)[0].tolist() == values.tolist()


@pytest.mark.parametrize("bits", [3, 30, 62])
def test_argsort_rows_handles_any_bit_width(bits):
    columns = np.random.default_rng(1).choice([0, 5, 2**bits - 1], (4, 200))
    assert columns.T[argsort_rows(*columns)].tolist() == sorted(columns.T.tolist())


def test_iter_slices_does_not_split_values():
    slices = list(
        iter_slices([pa.array(EDGE_CASE_TEXTS), pa.array([], pa.string())], 40)
    )
    assert len(slices) > 1 and pa.concat_arrays(slices).to_pylist() == EDGE_CASE_TEXTS


@pytest.mark.parametrize("n_keys", [0, 1, 20, 50_000])
def test_memory_mapped_index_finds_only_indexed_keys(tmp_path, n_keys):
    keys = np.random.default_rng(2).integers(0, 2**64, n_keys + 1_000, np.uint64)
    shard_store = ShardStore(f"file:{tmp_path}")
    for _ in range(2):
        shard_store.write(
            "table", 0, **build_compact_index(keys[:n_keys], np.arange(1, n_keys + 1))
        )
    allocated_before = pa.total_allocated_bytes()
    shard = shard_store.read("table", 0)
    assert pa.total_allocated_bytes() <= allocated_before
    assert lookup_keys(shard, keys).tolist() == [*range(1, n_keys + 1), *[0] * 1_000]


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_handles_path_star_and_degenerate_edges(
    spark, links_per_task
):
    path = random.Random(3).sample(range(40), 40)
    star_edges = [(500, leaf) for leaf in range(100, 200)]
    degenerate_edges = [(-5, 300), (300, -5), (-5, 300), (400, 400), (None, 1)]
    components_df = connected_components(
        create_local_df(
            spark, [*zip(path, path[1:]), *star_edges, *degenerate_edges], EDGE_SCHEMA
        ),
        links_per_task,
    )
    expected = (
        [(i, 0) for i in range(1, 40)]
        + [(i, 100) for i in range(101, 200)]
        + [(300, -5), (500, 100)]
    )
    assert sorted(components_df.collect()) == expected
