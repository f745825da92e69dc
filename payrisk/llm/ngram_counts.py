"""Build and query sharded hash arrays of a corpus's word and n-gram counts.

The vocabulary assigns word ids, with lower ids for frequent words. Each n-gram order is then aggregated in one
shuffle, whose tasks write its shards and emit the inputs for the next lower order: the number of distinct words
preceding each suffix, and the continuation statistics of each context. No n-grams are pruned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    iter_slices,
    ranges,
    argsort_rows,
    find_run_offsets,
    segment_sum,
)
from payrisk.llm.bundles import stable_argsort
from payrisk.llm.groups import apply_per_group
from payrisk.llm.hash_arrays import ShardStore, build_compact_index, lookup_keys
from payrisk.llm.sorted_blocks import SORTED_BLOCK_SCHEMA, pack_sorted, unpack_sorted
from payrisk.llm.words import split_words

WORD_LEVEL = 0
START, UNKNOWN, FIRST_WORD = 0, 1, 2
END_HASH = 0
VOCABULARY_TABLE = "words"

# Bytes of text converted to arrays per batch. Words have low cardinality, so their counts are pre-aggregated over
# larger batches before the shuffle.
BATCH_BYTES = 2**22
WORD_BATCH_BYTES = 2**26

# Statistics per n-gram: its own count; then, as a context, the total count of its continuations and the number of
# continuations with a count of 1, 2 and 3+.
N_STATS = 5

# To limit skew, a word's n-grams are salted across enough shards to fill at most about 1/SPLITS_PER_SHARD of each.
SPLITS_PER_SHARD = 8


class LookupRequest(NamedTuple):
    """Lookup keys and their shard ids: for words if ``level`` is ``WORD_LEVEL``, else for n-grams of that order."""

    level: int
    shard_numbers: np.ndarray
    keys: np.ndarray

    @property
    def answer_width(self) -> int:
        return 2 if self.level == WORD_LEVEL else N_STATS


LookupFn = Callable[[LookupRequest], np.ndarray]


class TokenStream(NamedTuple):
    """Texts encoded as word ``ids`` with their training ``counts``.

    Each text is left-padded with start tokens and ends with an end token. ``tokens`` holds the non-padding positions.
    """

    ids: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class NgramTables:
    """Vocabulary and n-gram tables up to ``order`` for ``n_tokens`` training tokens, with ``n_shards`` shards each."""

    shards: ShardStore
    order: int
    n_shards: int
    n_tokens: int = 0

    def count_words(self, blocks: DataFrame) -> tuple[int, int]:
        """Write the vocabulary from ``word_records`` blocks, and return the token count and vocabulary size."""
        totals = apply_per_group(
            self._by_shard(blocks), self._write_words, "n_tokens long, n_words long"
        )
        return tuple(totals.agg(F.sum("n_tokens"), F.sum("n_words")).first())

    def count_ngrams(self, blocks: DataFrame) -> None:
        """Write the n-gram tables for all orders from ``ngram_records`` blocks."""
        for n in range(self.order, 0, -1):
            blocks = apply_per_group(
                self._by_shard(blocks),
                partial(self._write_ngrams, n=n),
                SORTED_BLOCK_SCHEMA,
            )
        blocks.write.format("noop").mode("overwrite").save()

    def word_records(self, texts: pa.Array) -> pa.Table:
        batch_counts = [
            np.unique(split_words(batch).hashes, return_counts=True)
            for batch in iter_slices([texts], BATCH_BYTES)
        ]
        batch_counts.append((np.array([END_HASH], np.uint64), [len(texts)]))
        hashes, counts = _sum_by_hash(*map(np.concatenate, zip(*batch_counts)))
        return pack_sorted(hashes % self.n_shards, hashes, counts)

    def ngram_records(self, texts: pa.Array) -> pa.Table:
        stream = self.stream(texts, self.fetch)
        words, shard_ids, _ = self._ngrams(stream, self.order, stream.tokens)
        order = argsort_rows(*_reverse_context(words))
        offsets = find_run_offsets(*[column[order] for column in words])
        distinct = order[offsets[:-1]]
        return _pack_ngrams(
            shard_ids[distinct],
            [column[distinct] for column in words],
            [np.diff(offsets)],
        )

    def word_question(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[LookupRequest, np.ndarray, np.ndarray]:
        """Return a lookup request for the distinct tokens, each token's index into it, and each text's word offsets."""
        hashes, _, _, word_offsets = split_words(texts)
        encoded = pa.array(
            np.insert(hashes, word_offsets[1:], END_HASH)
        ).dictionary_encode()
        distinct = np.asarray(encoded.dictionary)
        return (
            LookupRequest(WORD_LEVEL, distinct % self.n_shards, distinct),
            np.asarray(encoded.indices),
            word_offsets,
        )

    def ngram_question(self, stream: TokenStream, n: int) -> LookupRequest:
        """Build a lookup request for the n-gram ending at each position."""
        return LookupRequest(
            n, *self._ngrams(stream, n, np.arange(len(stream.ids)))[1:]
        )

    def stream(
        self, texts: pa.Array | pa.ChunkedArray, lookup: LookupFn
    ) -> TokenStream:
        request, codes, word_offsets = self.word_question(texts)
        vocab_entries = lookup(request).T
        n_tokens = np.diff(word_offsets) + 1
        text_offsets = lengths_to_offsets(n_tokens + self.order - 1)
        token_positions = ranges(text_offsets[:-1] + self.order - 1, n_tokens)
        ids = np.full(text_offsets[-1], START)
        counts = np.full(text_offsets[-1], self.n_tokens)
        ids[token_positions], counts[token_positions] = (
            vocab_entries[0][codes],
            vocab_entries[1][codes],
        )
        return TokenStream(ids, counts, token_positions, lengths_to_offsets(n_tokens))

    def fetch(self, request: LookupRequest) -> np.ndarray:
        """Look up the requested keys directly, reading each shard once."""
        order = stable_argsort(request.shard_numbers)
        shard_ids = request.shard_numbers[order]
        keys = request.keys[order]
        runs = pairwise(find_run_offsets(shard_ids).tolist())
        results = np.concatenate(
            [
                self.answer(request.level, int(shard_ids[i]), keys[i:end])
                for i, end in runs
            ]
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return results.take(inverse_order, axis=0)

    def answer(self, level: int, shard_id: int, keys: np.ndarray) -> np.ndarray:
        """Look up keys in one shard, returning each word's id and count or each n-gram's statistics (0 if unseen)."""
        if level != WORD_LEVEL:
            shard = self.shards.read(_table_name(level), shard_id)
            return (
                shard["figures"]
                .reshape(-1, N_STATS)
                .take(lookup_keys(shard, keys), axis=0)
            )
        shard = self.shards.read(VOCABULARY_TABLE, shard_id)
        entries = np.tile([UNKNOWN, 0], (len(keys), 1))
        if len(shard["hashes"]):
            indices = np.searchsorted(shard["hashes"], keys, side="right") - 1
            found = shard["hashes"][indices] == keys
            entries[found, 0] = (
                FIRST_WORD
                + shard["ranks"][indices[found]].astype(np.int64) * self.n_shards
                + shard_id
            )
            entries[found, 1] = shard["counts"][indices[found]]
        return entries

    def counts_of_counts(self, shard_id: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts that occur in a shard and the number of n-grams with each."""
        shard = self.shards.read(_table_name(n), shard_id)
        return shard["figures"][::N_STATS], shard["uses"]

    def _by_shard(self, blocks: DataFrame) -> GroupedData:
        """Group blocks by shard, including empty shards so that a missing shard file is always an error."""
        all_shards = blocks.sparkSession.range(self.n_shards).toDF("address")
        return blocks.unionByName(all_shards, allowMissingColumns=True).groupBy(
            "address"
        )

    def _ngrams(
        self, stream: TokenStream, n: int, ends: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the word ids, shard ids and keys of the n-grams ending at ``ends``.

        Highest-order n-grams are partitioned by their second-to-last word, which is in both their suffix and their
        context, so a shard can pre-aggregate most of its lower-order output. Frequent words are salted across shards.
        """
        words = [stream.ids[ends - lag] for lag in reversed(range(n))]
        keys = _hash_ngrams(words)
        if n < self.order:
            return words, keys % self.n_shards, keys
        tokens_per_salt = self.n_tokens // (SPLITS_PER_SHARD * self.n_shards) + 1
        n_salts = (stream.counts[ends - 1] // tokens_per_salt + 1).view(np.uint64)
        return (
            words,
            (_hash_ngrams(words[-2:-1]) + keys % n_salts) % self.n_shards,
            keys,
        )

    def _write_words(self, shard_id: int, blocks: pa.Table) -> pa.Table:
        hashes, counts = unpack_sorted(blocks, 2)
        hashes, counts = _sum_by_hash(hashes.view(np.uint64), counts)
        self.shards.write(
            VOCABULARY_TABLE,
            shard_id,
            hashes=hashes,
            ranks=_downcast(_rank_by_count(counts)),
            counts=_downcast(counts),
        )
        return pa.table({"n_tokens": [int(counts.sum())], "n_words": [len(counts)]})

    def _write_ngrams(self, shard_id: int, blocks: pa.Table, *, n: int) -> pa.Table:
        n_stats = 1 if n == self.order else N_STATS
        columns = unpack_sorted(blocks, n + n_stats)
        words, stats = _sum_by_ngram([*_reverse_context(columns[:n]), *columns[n:]], n)

        # Dictionary-encode the statistics, as few distinct rows occur. Row ids start at 1, most frequent first.
        order = argsort_rows(*stats)
        offsets = find_run_offsets(*[column[order] for column in stats])
        row_ids = 1 + _rank_by_count(np.diff(offsets))
        dictionary = np.zeros((len(offsets), N_STATS), np.int64)
        frequencies = np.zeros(len(offsets), np.int64)
        dictionary[row_ids, :n_stats] = np.stack(
            [column[order[offsets[:-1]]] for column in stats], 1
        )
        frequencies[row_ids] = np.diff(offsets)
        index = build_compact_index(
            _hash_ngrams(words)[order], np.repeat(row_ids, np.diff(offsets))
        )
        self.shards.write(
            _table_name(n),
            shard_id,
            figures=dictionary.ravel(),
            uses=frequencies,
            **index,
        )

        emit_mask = (stats[0] > 0) & (n > 1)
        return self._pass_down(
            [column[emit_mask] for column in words], stats[0][emit_mask]
        )

    def _pass_down(self, words: list[np.ndarray], counts: np.ndarray) -> pa.Table:
        if len(counts) == 0:
            return pack_sorted(counts, counts)
        # No word can precede a start token, so a suffix that begins with one keeps its raw count.
        as_suffix = [*words[1:], np.where(words[1] == START, counts, 1)]
        as_context = [
            *words[:-1],
            np.zeros(len(counts), bool),
            counts,
            counts == 1,
            counts == 2,
            counts > 2,
        ]
        summed = (
            _sum_by_ngram(columns, len(words) - 1)
            for columns in (as_suffix, as_context)
        )
        return pa.concat_tables(
            _pack_ngrams(_hash_ngrams(ngrams) % self.n_shards, ngrams, stats)
            for ngrams, stats in summed
        )


def _table_name(n: int) -> str:
    return f"order-{n}"


def _hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, column: mix64(acc * GOLDEN_RATIO_64 + column.view(np.uint64)),
        words,
        np.zeros(1, np.uint64),
    )


def _reverse_context(words: list[np.ndarray]) -> list[np.ndarray]:
    """Reverse the context words, leaving the final word in place. Applying this twice restores the original order."""
    return words[-2::-1] + words[-1:]


def _pack_ngrams(
    shard_ids: np.ndarray, words: list[np.ndarray], stats: list[np.ndarray]
) -> pa.Table:
    return pack_sorted(shard_ids, *_reverse_context(words), *stats)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _rank_by_count(counts: np.ndarray) -> np.ndarray:
    """Return zero-based ranks by descending count."""
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _sum_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes, kind="stable")
    offsets = find_run_offsets(hashes[order])
    return hashes[order[offsets[:-1]]], segment_sum(counts[order], offsets)


def _sum_by_ngram(
    columns: list[np.ndarray], n_words: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Group by the first ``n_words`` columns and sum the rest, returning the key columns and the sums."""
    order = argsort_rows(*_reverse_context(columns[:n_words]))
    offsets = find_run_offsets(*[column[order] for column in columns[:n_words]])
    distinct = order[offsets[:-1]]
    return [column[distinct] for column in columns[:n_words]], [
        segment_sum(c[order], offsets) for c in columns[n_words:]
    ]
