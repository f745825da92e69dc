"""Tokenize a batch of texts into 64-bit word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return. The
letters A to Z are lowercased before hashing. A null text has no words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    byte_view,
    mix64,
    ranges,
    segment_sum,
)

# The mask at index n (0 to 8) keeps the n low bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """The hash and byte range of each word in a batch. ``bounds`` holds each text's offsets into these arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def lower_case(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))


def split_words(texts: pa.Array | pa.ChunkedArray) -> WordBatch:
    data, text_offsets = byte_view(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = ~is_space(data)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return WordBatch(
        _hash_ranges(lower_case(data), starts, ends),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    current_width = 1
    window_hashes = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    while current_width < width:
        step = min(current_width, width - current_width)
        window_hashes = mix64(
            window_hashes[:-step] * GOLDEN_RATIO_64 + window_hashes[step:]
        )
        current_width += step
    return window_hashes


def find_window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of the ``width``-word windows that do not cross a text boundary."""
    return ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing the hashes of its 8-byte chunks, each mixed with the remaining length."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(chunks[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_idx] - 1) // 8
    shift = 8 * ranges(1, n_tail)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_idx], n_tail) + shift,
        np.repeat(lengths[long_idx], n_tail) - shift,
    )
    hashes[long_idx] += segment_sum(tail_hashes, lengths_to_offsets(n_tail))
    return hashes
