"""Group documents into size-bounded bundles and pack derived integer records into compact rows for shuffling.

Operators that emit a record per word process one bundle per call, pre-aggregate its records, and shuffle one row
per destination. Shuffling a row per record would take many times the size of the text. Pre-aggregation also limits
skew: a word that appears in every document yields only one record per bundle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import to_binary_array, byte_view, ranges, find_run_offsets

BUNDLE_BYTES = 6 * 2**20
MIN_BUNDLE_BYTES = 2**18
BYTES_PER_ROW = 64

# ``widths`` encodes the byte width of each column's values in the block, using four bits per column.
BLOCK_SCHEMA = "address long, sender long, widths long, block binary"


def count_bundles(docs: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> int:
    """Return the number of bundles needed for the texts. Small tables use smaller bundles to keep all cores busy."""
    (n_bytes,) = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + BYTES_PER_ROW)
    ).first()
    min_bundles = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        (n_bytes or 0) // MIN_BUNDLE_BYTES,
    )
    return max(math.ceil((n_bytes or 1) / bundle_bytes), min_bundles)


def with_bundle_id(
    docs: DataFrame, n_bundles: int, id_col: Column | str = "doc_id"
) -> DataFrame:
    """Add a deterministic, hash-based ``bundle`` column, so a retried task gets the same documents."""
    return docs.withColumn(
        "bundle", F.pmod(F.xxhash64(id_col, "text"), F.lit(n_bundles))
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, downcast so NumPy can use radix sort on small keys."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def pack_blocks(addresses: np.ndarray, sender: int, *columns: np.ndarray) -> pa.Table:
    """Pack records into one ``BLOCK_SCHEMA`` row per destination address, preserving their order within each block.

    Columns use a byte-stream-split layout (all first bytes, then all second bytes, etc.) for better shuffle compression.
    """
    order = stable_argsort(addresses)
    addresses = addresses[order].astype(np.int64)
    offsets = find_run_offsets(addresses)
    sorted_columns = [column[order].astype("<u8") for column in columns]
    widths = [
        (int(column.max(initial=1)).bit_length() + 7) // 8 for column in sorted_columns
    ]
    counts = np.diff(offsets)
    record_bytes = sum(widths)
    data = np.empty(len(order) * record_bytes, np.uint8)
    positions = ranges(offsets[:-1] * record_bytes, counts)
    strides = np.repeat(counts, counts)
    for column, width in zip(sorted_columns, widths):
        for byte_idx in range(width):
            data[positions] = column.view(np.uint8)[byte_idx::8]
            positions += strides
    return pa.table(
        {
            "address": addresses[offsets[:-1]],
            "sender": np.full(len(counts), sender),
            "widths": np.full(
                len(counts), sum(width << 4 * i for i, width in enumerate(widths))
            ),
            "block": to_binary_array(data, offsets * record_bytes),
        }
    )


def unpack_blocks(blocks: pa.Table, n_columns: int) -> list[np.ndarray]:
    """Unpack blocks into int64 arrays ``[sender, *columns]``, ordered by sender and then by packing order."""
    blocks = blocks.drop_null().sort_by("sender")
    data, offsets = byte_view(blocks["block"])
    widths = [np.asarray(blocks["widths"]) >> 4 * i & 15 for i in range(n_columns)]
    counts = np.diff(offsets) // sum(widths)
    positions = ranges(offsets[:-1], counts)
    columns = [np.zeros(len(positions), "<i8") for _ in widths]
    for column, width in zip(columns, widths):
        for byte_idx in range(width.max(initial=0)):
            is_stored = width > byte_idx
            column.view(np.uint8)[byte_idx::8] = data.take(
                positions, mode="clip"
            ) * np.repeat(is_stored, counts)
            positions += np.repeat(counts * is_stored, counts)
    return [np.repeat(np.asarray(blocks["sender"]), counts), *columns]
