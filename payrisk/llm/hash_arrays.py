"""Lookup tables stored as sorted hash arrays in Arrow files. One task writes each shard; any worker can mmap it."""

import uuid
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

from payrisk.llm.arrays import lengths_to_offsets

Shard = dict[str, np.ndarray]

KEYS_PER_BUCKET = 8
LARGE = 255
MAX_MAPPED_SHARDS = 10_000


class ShardStore:
    """Reads and writes shards in a folder accessible to all workers.

    Files on a mounted file system are memory-mapped, so workers on the same machine share the page cache.
    On any other storage, shards are read on demand and are not cached.
    """

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._mapped: dict[tuple[str, int], Shard] = {}
        self.is_mounted = urlparse(folder).scheme in ("", "file")

    def write(self, table: str, number: int, **arrays: np.ndarray) -> None:
        """Write a shard atomically, so task retries are safe."""
        file_system, folder = self._resolve(table)
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        temp_path = f"{folder}/.{number}-{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        file_system.move(temp_path, f"{folder}/{number}.arrow")

    def read(self, table: str, number: int) -> Shard:
        if (table, number) in self._mapped:
            return self._mapped[table, number]
        file_system, folder = self._resolve(table)
        with file_system.open_input_file(f"{folder}/{number}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        shard = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        if self.is_mounted and len(self._mapped) < MAX_MAPPED_SHARDS:
            self._mapped[table, number] = shard
        return shard

    def _resolve(self, table: str) -> tuple[fs.FileSystem, str]:
        if self.is_mounted:
            return (
                fs.LocalFileSystem(use_mmap=True),
                f"{urlparse(self._folder).path}/{table}",
            )
        return fs.FileSystem.from_uri(
            f"{self._folder}/{table}".replace("s3a://", "s3://", 1)
        )


def build_compact_index(keys: np.ndarray, values: np.ndarray) -> Shard:
    """Build an index that buckets sorted 64-bit hashes by their top bits and stores only the next 32 bits of each.

    The false positive rate is about 1 in 300 million lookups, regardless of index size. Each value takes one byte;
    values of ``LARGE`` or more are stored in a separate overflow array.
    """
    order = np.argsort(keys)
    bucket_bits = max((len(keys) // KEYS_PER_BUCKET).bit_length() - 1, 1)
    buckets, remainders = _split(keys[order], bucket_bits)
    values = values[order]
    return {
        "buckets": lengths_to_offsets(
            np.bincount(buckets, minlength=2**bucket_bits)
        ).astype(np.int32),
        "remainders": remainders,
        "values": np.minimum(values, LARGE).astype(np.uint8),
        "large_places": np.flatnonzero(values >= LARGE).astype(np.int32),
        "large_values": values[values >= LARGE].astype(np.int32),
    }


def lookup_keys(shard: Shard, keys: np.ndarray) -> np.ndarray:
    """Look up keys in a ``build_compact_index`` shard using vectorised binary search. Missing keys return 0."""
    stored_remainders = shard["remainders"]
    if len(stored_remainders) == 0:
        return np.zeros(len(keys), np.int32)
    buckets, remainders = _split(keys, len(shard["buckets"]).bit_length() - 1)
    pos = shard["buckets"][buckets] - 1
    last_pos = shard["buckets"][buckets + 1] - 1
    is_nonempty = last_pos > pos
    for power in reversed(range(int((last_pos - pos).max(initial=0)).bit_length())):
        probe_pos = np.minimum(pos + 2**power, last_pos)
        pos = np.where(stored_remainders.take(probe_pos) <= remainders, probe_pos, pos)
    values = shard["values"].take(pos).astype(np.int32) * (
        is_nonempty & (stored_remainders.take(pos) == remainders)
    )
    values[values == LARGE] = shard["large_values"][
        np.searchsorted(shard["large_places"], pos[values == LARGE])
    ]
    return values


def _split(keys: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 64 - bucket_bits).view(np.int64), (keys >> 32 - bucket_bits).astype(
        np.uint32
    )
