"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

Token ids are serialised as one binary value per text, in the little-endian uint32 layout used by training files.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from payrisk.llm.arrays import to_binary_array, byte_view, iter_slices
from payrisk.llm.chunks import BATCH_BYTES, ChunkTokenizer, EncodeFn

# The published pre-tokenisation pattern for these vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# ``regex`` is the fastest splitter, but recognises newer Unicode letters and digits than tiktoken and ``tokenizers``.
# All three agree on the Latin, Greek and Cyrillic blocks, which end at this code point.
LAST_STABLE_CHAR = "\u052f"

# Each word of the rank bitmap covers 2 ** 8 ranks.
WORD_SHIFT = 8
WORD_MASK = 2**WORD_SHIFT - 1


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenise ``text`` and add or replace the ``ids`` and ``n_tokens`` columns.

    Null text is treated as empty and yields no ids. There are no special tokens and no length limits on texts or
    pre-tokens. Rows are encoded independently, so duplicates get the same ids and empty input gives empty output.
    All other columns are preserved.
    """
    tokenizer = load_bpe_tokenizer(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(tokenizer.encode, iter_slices(batches, BATCH_BYTES)):
            yield to_binary_array(tokens.ids, tokens.bounds)

    return docs.withColumn("ids", encode_batches("text")).withColumn(
        "n_tokens", F.expr("octet_length(ids) DIV 4")
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` to bytes and add or replace the ``decoded`` column. Null ids decode to empty bytes."""
    ranks = parse_ranks(Path(ranks_path).read_bytes())
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = encoded.sparkSession.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 1)))
    )

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_bytes, offsets in map(byte_view, iter_slices(batches, BATCH_BYTES)):
            data, token_offsets = byte_view(tokens.value.take(id_bytes.view("<u4")))
            yield to_binary_array(data, token_offsets[offsets // 4])

    return encoded.withColumn("decoded", decode_batches("ids"))


def load_bpe_tokenizer(spark: SparkSession, ranks_path: str) -> ChunkTokenizer:
    return ChunkTokenizer(spark, ranks_path, _build_encoder)


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Parse a vocabulary with one Base64-encoded token and its rank per line. The rank is also the token id."""
    lines = (line.rpartition(b" ") for line in vocabulary.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def merge(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Encode a pre-token as ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Symbols form a doubly linked list indexed by starting byte offset. Each rank has a bucket holding a min-heap of
    its pair's positions. A two-level bitmap tracks non-empty buckets, so finding the next rank takes two
    find-first-set operations regardless of the length of ``piece``. Entries invalidated by a neighbouring merge
    are deleted lazily: they stay in the heap and are skipped when popped.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pair_rank: list[int | None] = [None] * size
    buckets: dict[int, list[int]] = {}
    bitmap_words: dict[int, int] = {}
    summary_bitmap = 0
    dirty_positions = range(size - 1)
    while True:
        for left in dirty_positions:
            right = next_pos[left]
            rank = pair_rank[left] = (
                get_rank(piece[left : next_pos[right]]) if right < size else None
            )
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], left)
            else:
                buckets[rank], word_idx = [left], rank >> WORD_SHIFT
                bitmap_words[word_idx] = bitmap_words.get(word_idx, 0) | 1 << (
                    rank & WORD_MASK
                )
                summary_bitmap |= 1 << word_idx
        while summary_bitmap:
            word_idx = (summary_bitmap & -summary_bitmap).bit_length() - 1
            bits = bitmap_words[word_idx]
            rank = word_idx << WORD_SHIFT | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            left = heappop(bucket)
            if not bucket:
                del buckets[rank]
                bitmap_words[word_idx] = bits = bits & bits - 1
                if not bits:
                    summary_bitmap &= summary_bitmap - 1
            if pair_rank[left] == rank:
                break
        else:
            break
        right = next_pos[left]
        next_pos[left] = end = next_pos[right]
        prev_pos[end], pair_rank[right] = left, None
        dirty_positions = (prev_pos[left], left) if left else (left,)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _build_encoder(vocabulary: bytes) -> EncodeFn:
    encode_piece = partial(merge, parse_ranks(vocabulary))
    split_fast = regex.compile(SPLIT_PATTERN).findall
    split_fallback = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def pre_tokenize(chunk: str) -> list[str]:
        return (
            split_fast(chunk)
            if max(chunk) <= LAST_STABLE_CHAR
            else [piece for piece, _ in split_fallback(chunk)]
        )

    return lambda chunks: (
        [
            token
            for piece in pre_tokenize(chunk)
            for token in encode_piece(piece.encode())
        ]
        for chunk in chunks
    )
