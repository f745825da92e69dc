"""Task-local Jaccard similarity join: prefix filtering under several global orderings, then exact verification."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    mix64,
    offsets_to_segment_ids,
    ranges,
)
from payrisk.llm.shingles import prefix_length

INITIAL_CANDIDATES = 4


class Tile:
    """A similarity join between two blocks of shingle sets, or a self-join within one block.

    The first ordering, by frequency, generates candidates from an inverted index of the prefixes. The remaining
    orderings are pseudo-random, and a candidate must share a prefix shingle under each of them before it is verified.
    """

    def __init__(
        self, rows: pa.Table, is_self_join: bool, threshold: Fraction, n_orders: int
    ) -> None:
        rows = rows.sort_by([("side", "ascending"), ("id", "ascending")])
        self.ids, self.sizes, n_unshared, sides = (
            np.asarray(rows[col]) for col in ("id", "size", "n_lonely", "side")
        )
        self.labels = np.array(rows["label"])
        self.threshold = threshold
        self._n_left = None if is_self_join else int(np.searchsorted(sides, 1))

        data, byte_offsets = byte_view(rows["shared"])
        shingles = data.view("<u8")
        bounds = byte_offsets // 8
        codes = np.asarray(pa.array(shingles).dictionary_encode().indices)
        self._is_marked = np.zeros(len(codes), bool)
        self._sets = codes, bounds

        prefix_lengths = prefix_length(self.sizes, threshold) - n_unshared
        self._prefix_bounds = lengths_to_offsets(prefix_lengths)
        self._prefixes = codes[ranges(bounds[:-1], prefix_lengths)]
        self._n_from_there = np.repeat(np.diff(bounds), prefix_lengths) - ranges(
            0, prefix_lengths
        )
        self._further_prefixes = []
        for order in range(1, n_orders):
            ranks, spans = mix64(shingles + np.uint64(order)), zip(
                bounds, bounds[1:], prefix_lengths
            )
            prefix_indices = [
                start + np.argpartition(ranks[start:end], n - 1)[:n]
                for start, end, n in spans
            ]
            self._further_prefixes.append(
                (codes[np.concatenate(prefix_indices)], self._prefix_bounds)
            )

    def all_links(self) -> pa.Table:
        """Return every similar pair as (``id``, ``other``, ``n_common``, ``n_union``); ``other`` is the smaller ID."""
        edges = [np.zeros((4, 0), np.int64)]
        for row, candidates in self._candidates():
            matches, n_common = self._verify(row, candidates)
            src = self.ids[row]
            dst = self.ids[matches]
            n_union = self.sizes[row] + self.sizes[matches] - n_common
            edges.append(
                np.stack(
                    [np.maximum(src, dst), np.minimum(src, dst), n_common, n_union]
                )
            )
        return pa.table(
            list(np.concatenate(edges, 1)), names=["id", "other", "n_common", "n_union"]
        )

    def links_to_leader(self) -> pa.Table:
        """Link the leader (the right block's only set) and each similar set, as ``id``, to the leader as ``other``."""
        matches = [
            row
            for row, leader in self._candidates()
            if len(self._verify(row, leader)[0])
        ]
        return pa.table(
            {
                "id": self.ids[[*matches, -1]],
                "other": np.full(len(matches) + 1, self.ids[-1]),
            }
        )

    def spanning_links(self) -> pa.Table:
        """Return at most one edge (``id``, ``other``) per set, preserving the connected components of ``all_links``.

        Sets with the same label are already connected, so they are not compared.
        """
        labels = self.labels.copy()
        for row, candidates in self._candidates():
            batch_size = INITIAL_CANDIDATES
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                matches, _ = self._verify(row, candidates[:batch_size])
                if len(matches):
                    labels_to_merge = np.append(labels[matches], labels[row])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
        edges = np.unique(
            np.stack([self.labels, labels])[:, labels != self.labels], axis=1
        )
        return pa.table(list(edges), names=["id", "other"])

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's candidates: the later sets that pass the prefix and positional filters."""
        n_rows = len(self.ids)
        set_ids = offsets_to_segment_ids(self._prefix_bounds)
        base_keys = self._prefixes.astype(np.int64) * n_rows
        postings = np.argsort(base_keys + set_ids)
        min_set_ids = (
            set_ids + 1
            if self._n_left is None
            else np.where(set_ids < self._n_left, self._n_left, n_rows)
        )
        starts, ends = np.searchsorted(
            (base_keys + set_ids)[postings],
            [base_keys + min_set_ids, base_keys + n_rows],
        )
        for row in np.unique(set_ids[ends > starts]):
            prefix = slice(*self._prefix_bounds[row : row + 2])
            counts = ends[prefix] - starts[prefix]
            hits = postings[ranges(starts[prefix], counts)]
            max_overlap = np.minimum(
                np.repeat(self._n_from_there[prefix], counts), self._n_from_there[hits]
            )
            candidates = set_ids[hits]
            yield row, np.flatnonzero(
                np.bincount(candidates[self._suffices(max_overlap, row, candidates)])
            )

    def _verify(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the Jaccard threshold and their intersection sizes with ``row``."""
        for prefixes in self._further_prefixes:
            candidates = candidates[self._overlaps(*prefixes, row, candidates) > 0]
        n_common = self._overlaps(*self._sets, row, candidates)
        is_similar = self._suffices(n_common, row, candidates)
        return candidates[is_similar], n_common[is_similar]

    def _overlaps(
        self, codes: np.ndarray, bounds: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        row_codes = codes[bounds[row] : bounds[row + 1]]
        lengths = bounds[candidates + 1] - bounds[candidates]
        self._is_marked[row_codes] = True
        hits = self._is_marked[codes[ranges(bounds[candidates], lengths)]]
        self._is_marked[row_codes] = False
        return np.add.reduceat(hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64)

    def _suffices(
        self, n_common: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        n_union = self.sizes[row] + self.sizes[candidates] - n_common
        return (
            n_common * self.threshold.denominator >= n_union * self.threshold.numerator
        )
