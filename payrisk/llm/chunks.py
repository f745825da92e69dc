"""Tokenisation with a per-worker cache to avoid re-encoding repeated words.

Texts are split into chunks at boundaries that no token crosses, assuming the tokenizer first splits text into runs
of letters, digits, symbols and whitespace. A chunk's token ids are computed on first use and then cached.
"""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from payrisk.llm.arrays import to_binary_array, byte_view

EncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]

BATCH_BYTES = 2**21
MAX_CACHED_CHUNKS = 1_000_000
MAX_CACHED_CHUNK_BYTES = 32

WHITESPACE_BYTES = list(b" \t\n\v\f\r")
GRAPHIC_ASCII_BYTES = list(range(0x21, 0x7F))
LETTER_BYTES = [byte for byte in GRAPHIC_ASCII_BYTES if chr(byte).isalpha()]
PUNCTUATION_BYTES = list(b"!,.:;?")
# UTF-8 lead bytes, excluding those that can start a Unicode whitespace character.
NON_SPACE_LEAD_BYTES = [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]


class TokenBatch(NamedTuple):
    """Flattened token ``ids`` (little-endian uint32) for a batch of texts, with per-text offsets in ``bounds``.

    ``chunk_bytes`` and ``chunk_ids`` hold the chunk offsets into the text bytes and into ``ids``, respectively.
    """

    ids: np.ndarray
    bounds: np.ndarray
    chunk_bytes: np.ndarray
    chunk_ids: np.ndarray


class ChunkTokenizer:
    """Tokenizer that broadcasts a vocabulary file and initialises an encoder and chunk cache once per worker."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoder_factory: Callable[[bytes], EncodeFn],
    ) -> None:
        self._build = encoder_factory
        self._per_worker = spark.sparkContext.broadcast(
            {"vocabulary": Path(path).read_bytes(), "known": {}}
        )

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> TokenBatch:
        data, text_offsets = byte_view(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        unique_chunk_ids = pa.array(
            self._ids_of(chunks.dictionary.to_numpy(False).tolist()), pa.large_binary()
        )
        id_bytes, id_byte_offsets = byte_view(unique_chunk_ids.take(chunks.indices))
        id_offsets = id_byte_offsets // 4
        return TokenBatch(
            id_bytes.view("<u4"),
            id_offsets[chunk_offsets.searchsorted(text_offsets)],
            chunk_offsets,
            id_offsets,
        )

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        state = self._per_worker.value
        if "encode" not in state:
            state["encode"] = self._build(state["vocabulary"])
        cache = state["known"]
        encoded = list(map(cache.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(cache) + len(cache_misses) > MAX_CACHED_CHUNKS:
            cache.clear()
        for i, ids in zip(
            cache_misses,
            state["encode"]([chunks[i].decode(errors="replace") for i in cache_misses]),
        ):
            encoded[i] = pack(f"<{len(ids)}I", *ids)
            if len(chunks[i]) <= MAX_CACHED_CHUNK_BYTES:
                cache[chunks[i]] = encoded[i]
        return encoded


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    can_split = np.zeros((256, 256), bool)
    for left_bytes, right_bytes in [
        (GRAPHIC_ASCII_BYTES, WHITESPACE_BYTES),
        (LETTER_BYTES, PUNCTUATION_BYTES),
    ]:
        can_split[np.ix_(left_bytes, right_bytes)] = True
    is_word_start = np.zeros((256, 256), bool)
    is_word_start[ord(" "), GRAPHIC_ASCII_BYTES + NON_SPACE_LEAD_BYTES] = True

    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[byte_pairs]
    is_boundary[:-2] |= is_word_start.ravel()[byte_pairs]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
