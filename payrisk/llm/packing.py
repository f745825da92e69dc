"""Order-preserving packing of documents into bounded-length token sequences using dynamic programming."""

import math
import os
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrisk.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    iter_slices,
    ranges,
)
from payrisk.llm.bundles import BYTES_PER_ROW
from payrisk.llm.chunks import BATCH_BYTES, ChunkTokenizer, EncodeFn
from payrisk.llm.groups import apply_per_group
from payrisk.llm.sharding import compute_prefix_sums, record_size
from payrisk.llm.words import is_space
from payrisk.sources.scratch import temporary_tables

# Each task packs one run of consecutive documents. The start key of every run is broadcast (16 bytes each), so the
# run count is capped at ``MAX_RUNS`` (128 MB of keys) and larger inputs get longer runs.
RUN_BYTES = 2**23
MAX_RUNS = 2**23
SEQUENCES_PER_RUN = 2**32

WORDS_PER_BATCH = 128
SENTENCE_END_BYTES = list(b"!.?")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class SplitCosts:
    """Penalties for splitting a document, measured in padding tokens. Splitting between documents is free.

    A sentence longer than ``min(long_sentence, max_tokens)`` tokens may also be split at multiples of that length.
    """

    between_sentences: int = 32
    within_sentence: int = 256
    long_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    costs: SplitCosts = SplitCosts(),
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``max_tokens``.

    Returns one row per piece (the part of one document in one sequence): ``doc_id``, the piece's ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and
    its token ``ids`` as little-endian unsigned 32-bit integers. Sequence ids increase with ``doc_id`` and have gaps
    between runs. Within each run of about ``run_bytes`` of text, the splits minimize padding plus ``costs``. The
    result does not depend on input partitioning or row order.

    Null or empty text produces only ``end_id``. Null document ids sort first, rows with the same id are ordered by
    text hash, and duplicate rows are packed once per occurrence. Long texts span as many sequences as needed, empty
    input returns no rows, and other columns are ignored. ``tokenizer_path`` must point to a ``tokenizers`` file that
    adds no leading space and whose tokens don't span words; see ``chunks``.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    doc_id = F.col("doc_id").cast("long")
    sort_keys = [
        F.coalesce(doc_id, F.lit(-(2**63))).alias("number"),
        F.xxhash64("text").alias("variant"),
    ]
    keyed_df = docs.select(doc_id.alias("doc_id"), "text", *sort_keys)
    tokenizer = ChunkTokenizer(docs.sparkSession, tokenizer_path, _build_encoder)
    pack_run = partial(
        _pack_run,
        tokenizer=tokenizer,
        max_tokens=max_tokens,
        end_id=end_id,
        costs=costs,
    )
    return apply_per_group(
        keyed_df.withColumn("run", _compute_run_id(keyed_df, run_bytes)).groupBy("run"),
        pack_run,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets``, and padded ``ids``.

    Each sequence is padded to ``max_tokens`` unless its length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    n_pad_tokens = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(max_tokens - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pad_tokens))
    ids = F.concat(
        F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def find_optimal_splits(
    positions: Sequence[int], costs: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the minimum-cost path from the first position to the last in steps of at most ``max_tokens``.

    A step from i to j costs ``max_tokens - (positions[j] - positions[i]) + costs[j]``, so the best predecessor is
    the reachable i that minimizes cumulative cost plus position. A monotonic queue keeps this sliding-window
    minimum at its head. Ties are broken in favor of the later i.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0]
    for j in range(1, len(positions)):
        position = positions[j]
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        window_min, _, i = queue[0]
        predecessors.append(i)
        cost_plus_position = window_min + max_tokens + costs[j]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, j))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[j] for j in reversed(path)]


def _compute_run_id(df: DataFrame, run_bytes: int) -> Column:
    """Return a run id column. Run boundaries use only document sizes, so the text is shuffled only once."""
    with temporary_tables(df.sparkSession) as materialize:
        sizes = materialize(
            df.select(
                "number", "variant", (record_size() + BYTES_PER_ROW).alias("size")
            )
        )
        prefix_sums, total_bytes = compute_prefix_sums(
            sizes, ["number", "variant"], F.col("size")
        )
        run = F.expr(
            f"bytes_before DIV {max(run_bytes, math.ceil(total_bytes / MAX_RUNS))}"
        )
        start_keys = (
            prefix_sums.groupBy(run)
            .agg(F.min("row").alias("row"))
            .select("row.number", "row.variant")
            .toArrow()
        )
    broadcast_keys = df.sparkSession.sparkContext.broadcast(
        np.unique(np.rec.fromarrays(start_keys.columns))
    )

    @F.arrow_udf("long")
    def lookup_run_id(doc_ids: pa.Array, text_hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_keys.value,
                np.rec.fromarrays([doc_ids, text_hashes]),
                side="right",
            )
            - 1
        )

    return lookup_run_id("number", "variant")


def _pack_run(
    run: int,
    docs: pa.Table,
    *,
    tokenizer: ChunkTokenizer,
    max_tokens: int,
    end_id: int,
    costs: SplitCosts,
) -> pa.Table:
    docs = docs.sort_by([("number", "ascending"), ("variant", "ascending")])
    ids, doc_offsets, sentence_starts = _tokenize(docs["text"], tokenizer, end_id)
    candidates, candidate_costs = _find_candidate_splits(
        doc_offsets, sentence_starts, max_tokens, costs
    )
    splits = np.array(
        find_optimal_splits(candidates.tolist(), candidate_costs.tolist(), max_tokens)
    )
    piece_offsets = np.union1d(splits, doc_offsets)
    starts = piece_offsets[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(offsets, starts, side="right") - 1
        for offsets in (doc_offsets, splits)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": run * SEQUENCES_PER_RUN + sequence_idx,
            "offset": starts - splits[sequence_idx],
            "ids": to_binary_array(ids, piece_offsets),
        }
    )


def _tokenize(
    texts: pa.ChunkedArray, tokenizer: ChunkTokenizer, end_id: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated token ids, the document offsets, and the positions of sentence or line boundaries."""
    ids = []
    lengths = []
    sentence_starts = []
    batch_offset = 0
    for batch in iter_slices([texts], BATCH_BYTES):
        (data, _), tokens = byte_view(batch), tokenizer.encode(batch)
        before = data[tokens.chunk_bytes[1:-1] - 1]
        after = data[tokens.chunk_bytes[1:-1]]
        breaks = tokens.chunk_ids[1:-1][
            np.isin(before, SENTENCE_END_BYTES) & is_space(after) | (after == ord("\n"))
        ]
        sentence_starts.append(
            batch_offset
            + breaks
            + np.searchsorted(tokens.bounds[1:], breaks, side="right")
        )
        ids.append(np.insert(tokens.ids, tokens.bounds[1:], end_id))
        lengths.append(np.diff(tokens.bounds) + 1)
        batch_offset += len(ids[-1])
    return (
        np.concatenate(ids),
        lengths_to_offsets(np.concatenate(lengths)),
        np.concatenate(sentence_starts),
    )


def _find_candidate_splits(
    doc_offsets: np.ndarray,
    sentence_starts: np.ndarray,
    max_tokens: int,
    costs: SplitCosts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted candidate split positions, at most ``max_tokens`` apart, and the cost of each."""
    boundaries = np.sort(np.append(doc_offsets, sentence_starts))
    step = min(costs.long_sentence, max_tokens)
    n_fallback = np.maximum(np.diff(boundaries) - 1, 0) // step
    fallback_splits = np.repeat(boundaries[:-1], n_fallback) + step * ranges(
        1, n_fallback
    )
    splits_by_type = [doc_offsets, sentence_starts, fallback_splits]
    positions, first_idx = np.unique(np.concatenate(splits_by_type), return_index=True)
    return (
        positions,
        np.repeat(
            [0, costs.between_sentences, costs.within_sentence],
            list(map(len, splits_by_type)),
        )[first_idx],
    )


def _build_encoder(vocabulary: bytes) -> EncodeFn:
    # Disable tokenizer parallelism by default because Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    word_end_ids = {
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if suffix and token.endswith(suffix)
    }

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(chunks: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each chunk.

        Per-call overhead costs as much as encoding a word, so alphabetic words are batched into one call when
        end-of-word markers allow their ids to be separated afterwards.
        """
        for start in range(0, len(chunks), WORDS_PER_BATCH):
            batch = chunks[start : start + WORDS_PER_BATCH]
            words = [
                chunk
                for chunk in batch
                if word_end_ids and chunk[0] in " \n" and chunk[1:].isalpha()
            ]
            ids = encode_text("".join(words))
            parts = [
                ids[a:b]
                for a, b in pairwise(
                    [0, *[i for i, token in enumerate(ids, 1) if token in word_end_ids]]
                )
            ]
            ids_by_word = dict(zip(words, parts)) if len(parts) == len(words) else {}
            yield from (ids_by_word.get(chunk) or encode_text(chunk) for chunk in batch)

    return encode
