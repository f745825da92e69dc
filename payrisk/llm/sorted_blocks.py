"""Compact block encoding for records that are sorted by their first column and don't need a sender id.

The first column is delta-encoded, and blocks are entropy-coded, which the default shuffle codec
doesn't do.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrisk.llm.arrays import lengths_to_offsets, find_run_offsets
from payrisk.llm.bundles import stable_argsort, pack_blocks, unpack_blocks

# ``n_bytes`` is the uncompressed size. A block is compressed if and only if it is shorter than that.
SORTED_BLOCK_SCHEMA = "address long, widths long, n_bytes int, block binary"
CODEC = "zstd"
MIN_COMPRESSED_BYTES = 256


def pack_sorted(
    addresses: np.ndarray, sort_keys: np.ndarray, *other_cols: np.ndarray
) -> pa.Table:
    """Pack one ``SORTED_BLOCK_SCHEMA`` row per address. Unsorted records also round-trip, but take more space."""
    order = stable_argsort(addresses)
    values = sort_keys[order].astype(np.int64)
    block_starts = find_run_offsets(addresses[order])[:-1]
    deltas = np.empty_like(values)
    deltas[order] = np.diff(values, prepend=0)
    deltas[order[block_starts]] = values[block_starts]
    uncompressed = pack_blocks(addresses, 0, deltas, *other_cols)
    blocks = pa.array(map(_compress, uncompressed["block"].to_pylist()), pa.binary())
    metadata = uncompressed.select(["address", "widths"]).append_column(
        "n_bytes", pc.binary_length(uncompressed["block"])
    )
    return metadata.append_column("block", blocks)


def unpack_sorted(blocks: pa.Table, n_columns: int) -> list[np.ndarray]:
    """Decode blocks into signed 64-bit integer columns, concatenated in block order."""
    blocks = blocks.drop_null()
    uncompressed = pa.array(
        map(_decompress, blocks["block"].to_pylist(), blocks["n_bytes"].to_pylist()),
        pa.large_binary(),
    )
    indexed_blocks = pa.table(
        {
            "sender": np.arange(len(blocks)),
            "widths": blocks["widths"],
            "block": uncompressed,
        }
    )
    block_ids, deltas, *other_cols = unpack_blocks(indexed_blocks, n_columns)
    prefix_sums = lengths_to_offsets(deltas)
    offsets = find_run_offsets(block_ids)
    return [
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        *other_cols,
    ]


def _compress(block: bytes) -> bytes:
    if len(block) < MIN_COMPRESSED_BYTES:
        return block
    return min(block, pa.compress(block, CODEC, asbytes=True), key=len)


def _decompress(block: bytes, n_bytes: int) -> bytes:
    return (
        pa.decompress(block, n_bytes, CODEC, asbytes=True)
        if len(block) < n_bytes
        else block
    )
