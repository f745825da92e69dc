"""Build each document's set of word shingles, ordered by ascending document frequency across the corpus."""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    segment_sum,
)
from payrisk.llm.bundles import (
    BLOCK_SCHEMA,
    count_bundles,
    stable_argsort,
    pack_blocks,
    unpack_blocks,
    with_bundle_id,
)
from payrisk.llm.groups import apply_per_group
from payrisk.llm.words import split_words, hash_windows

SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, fingerprint binary, shared binary, n_lonely long, prefix array<long>, n_rare long, "
    "family long"
)

# Document frequencies are binned on a log scale; bin 0 means the shingle occurs in exactly one document.
FREQUENCY_BINS_PER_DOUBLING = 4


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, crowd: int, bundle_bytes: int
) -> DataFrame:
    """Build each document's set of 64-bit shingle hashes, with its ``size`` and a 128-bit ``fingerprint``.

    Singleton shingles, which occur in no other document, always sort first and are only counted (``n_lonely``).
    The rest are stored in ``shared``, rarest first, and ``prefix`` holds those that fall within ``prefix_length``.
    If ``prefix`` is empty, no other set can be similar, so ``shared`` is left empty too. ``n_rare`` counts shingles
    with a document frequency below ``crowd``. ``family`` is a MinHash value that near-duplicates usually share.
    """
    n_bundles = count_bundles(docs, bundle_bytes)
    bundles = with_bundle_id(docs.select("doc_id", "text"), n_bundles).groupBy("bundle")
    counts = apply_per_group(
        bundles, partial(_count_shingles, width=width, n_parts=n_bundles), BLOCK_SCHEMA
    )
    freq_bins = apply_per_group(
        counts.groupBy("address"), _serve_frequency_bins, BLOCK_SCHEMA
    )
    sort_sets = partial(
        _sort_sets_by_frequency,
        width=width,
        n_parts=n_bundles,
        threshold=threshold,
        crowd=crowd,
    )
    return bundles.cogroup(freq_bins.groupBy("address")).applyInArrow(
        sort_sets, SHINGLE_SET_SCHEMA
    )


def prefix_length(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix filter lengths: under any global shingle order, the prefixes of two similar sets overlap."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def compute_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, _, _, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    padded_words = np.insert(words, np.repeat(word_offsets[1:], width - 1), 0)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hash_windows(padded_words, width)[
        ranges(lengths_to_offsets(n_words + width - 1)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx = find_run_offsets(hashes, offsets_to_segment_ids(offsets))[:-1]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _to_counter_keys(shingles: np.ndarray, n_parts: int) -> np.ndarray:
    """Build counter keys from a partition id and the low 32 bits of each hash.

    Collisions inflate frequencies, which affects the shingle order but not the results.
    """
    return (shingles >> 32) % n_parts << 32 | shingles & 0xFFFFFFFF


def _count_shingles(
    bundle: int, docs: pa.Table, *, width: int, n_parts: int
) -> pa.Table:
    keys, counts = np.unique(
        _to_counter_keys(compute_shingle_sets(docs["text"], width)[0], n_parts),
        return_counts=True,
    )
    return pack_blocks(keys >> 32, bundle, keys & 0xFFFFFFFF, counts)


def _quantize_frequencies(frequencies: np.ndarray | int) -> np.ndarray:
    return np.ceil(FREQUENCY_BINS_PER_DOUBLING * np.log2(frequencies)).astype(np.uint8)


def _serve_frequency_bins(partition_id: int, blocks: pa.Table) -> pa.Table:
    """Return the frequency bins for each bundle's counter keys, in the order the bundle sent them."""
    bundle_ids, keys, counts = unpack_blocks(blocks, 2)
    codes = np.asarray(pa.array(keys).dictionary_encode().indices)
    return pack_blocks(
        bundle_ids,
        partition_id,
        _quantize_frequencies(np.bincount(codes, counts))[codes],
    )


def _sort_sets_by_frequency(
    docs: pa.Table,
    freq_blocks: pa.Table,
    *,
    width: int,
    n_parts: int,
    threshold: Fraction,
    crowd: int
) -> pa.Table:
    shingles, offsets = compute_shingle_sets(docs["text"], width)
    freq_bins = unpack_blocks(freq_blocks, 1)[1].astype(np.int16)[
        np.unique(_to_counter_keys(shingles, n_parts), return_inverse=True)[1]
    ]
    sizes = np.diff(offsets)
    n_singletons = segment_sum(freq_bins == 0, offsets)
    n_prefix = np.maximum(
        np.minimum(prefix_length(sizes, threshold), sizes) - n_singletons, 0
    )

    shared_idx = np.flatnonzero((freq_bins > 0) & np.repeat(n_prefix > 0, sizes))
    shared_offsets = np.searchsorted(shared_idx, offsets)
    doc_idx = offsets_to_segment_ids(shared_offsets)
    shared_idx = shared_idx[stable_argsort(doc_idx << 8 | freq_bins[shared_idx])]
    shared = shingles[shared_idx].view(np.int64)

    # Shingles near the median frequency characterize a near-duplicate cluster, unlike edits or common phrases.
    median_bins = freq_bins[
        shared_idx[(shared_offsets[doc_idx] + shared_offsets[doc_idx + 1]) // 2]
    ]
    is_near_median = (
        np.abs(freq_bins[shared_idx] - median_bins) <= FREQUENCY_BINS_PER_DOUBLING
    )
    min_hashes = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, doc_idx[is_near_median], shared[is_near_median])

    fingerprints = np.stack(
        [
            segment_sum(shingles, offsets),
            segment_sum(mix64(shingles * GOLDEN_RATIO_64), offsets),
        ],
        1,
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"].cast(pa.int64()),
            "size": sizes,
            "fingerprint": to_binary_array(
                fingerprints.ravel(), 2 * np.arange(len(offsets))
            ),
            "shared": to_binary_array(shared, shared_offsets),
            "n_lonely": n_singletons,
            "prefix": to_list_array(
                shared[ranges(shared_offsets[:-1], n_prefix)],
                lengths_to_offsets(n_prefix),
            ),
            "n_rare": segment_sum(freq_bins < _quantize_frequencies(crowd), offsets),
            "family": min_hashes,
        }
    )
