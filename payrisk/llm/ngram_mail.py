"""Shuffle-based word and n-gram lookups, for models too large to memory-map on every worker.

Each bundle of documents sends its distinct keys to their shards. One task per shard memory-maps it and responds in
request order. Word ids are looked up first because the n-gram keys are derived from them.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from payrisk.llm.bundles import BLOCK_SCHEMA, stable_argsort, pack_blocks, unpack_blocks
from payrisk.llm.groups import apply_per_group
from payrisk.llm.ngram_counts import LookupFn, NgramTables, LookupRequest


def apply_with_shuffle_lookup(
    bundles: GroupedData,
    tables: NgramTables,
    func: Callable[[pa.Table, LookupFn], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``func`` with each bundle and a ``LookupFn`` serving the prefetched results for its words and n-grams."""

    def run_lookups(requests: DataFrame) -> DataFrame:
        return apply_per_group(
            requests.groupBy("address"), partial(_serve_requests, tables), BLOCK_SCHEMA
        )

    def request_words(bundle_id: int, docs: pa.Table) -> pa.Table:
        return _pack_requests(tables, bundle_id, tables.word_question(docs["text"])[0])

    def request_ngrams(key: tuple, docs: pa.Table, responses: pa.Table) -> pa.Table:
        stream = tables.stream(
            docs["text"], partial(_read_responses, tables, responses)
        )
        requests = (
            tables.ngram_question(stream, n) for n in range(1, tables.order + 1)
        )
        return pa.concat_tables(
            _pack_requests(tables, key[0].as_py(), request) for request in requests
        )

    words = run_lookups(apply_per_group(bundles, request_words, BLOCK_SCHEMA))
    ngrams = run_lookups(
        bundles.cogroup(words.groupBy("address")).applyInArrow(
            request_ngrams, BLOCK_SCHEMA
        )
    )
    cogrouped = bundles.cogroup(words.union(ngrams).groupBy("address"))
    return cogrouped.applyInArrow(
        lambda docs, responses: func(docs, partial(_read_responses, tables, responses)),
        schema,
    )


def _pack_requests(
    tables: NgramTables, bundle_id: int, request: LookupRequest
) -> pa.Table:
    keys, first_idx = np.unique(request.keys, return_index=True)
    return pack_blocks(
        request.level * tables.n_shards + request.shard_numbers[first_idx],
        bundle_id,
        keys,
    )


def _serve_requests(tables: NgramTables, address: int, blocks: pa.Table) -> pa.Table:
    bundle_ids, keys = unpack_blocks(blocks, 1)
    return pack_blocks(
        bundle_ids,
        address,
        *tables.answer(*divmod(address, tables.n_shards), keys.view(np.uint64)).T
    )


def _read_responses(
    tables: NgramTables, responses: pa.Table, request: LookupRequest
) -> np.ndarray:
    level_blocks = responses.filter(
        pc.equal(pc.divide(responses["sender"], tables.n_shards), request.level)
    )
    _, first_idx, inverse_idx = np.unique(
        request.keys, return_index=True, return_inverse=True
    )
    results = np.empty((len(first_idx), request.answer_width), np.int64)
    results[stable_argsort(request.shard_numbers[first_idx])] = np.stack(
        unpack_blocks(level_blocks, request.answer_width)[1:], 1
    )
    return results[inverse_idx]
