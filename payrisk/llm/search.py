"""Exact top-k inner product search using term-at-a-time scoring over an inverted index."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.arrays import (
    flatten_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
)

BLOCK_ENTRIES = 2**19
SCORES_PER_BATCH = 2**17
MAX_LONG = 2**63 - 1


def quantize(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to sparse rows (``id``, ``terms``, ``weights``), quantized as ``floor(scale * x)``.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_valid = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = F.transform(
        vector_column,
        lambda x, i: F.struct(
            i.alias("t"), F.floor(x.cast("double") * scale).alias("w")
        ),
    )
    entries = F.filter(quantized, lambda entry: entry["w"] != 0)
    sparse_df = vectors.where(is_valid).select(
        F.col(id_column).alias("id"), entries.alias("entries")
    )
    return sparse_df.select(
        "id", F.col("entries.t").alias("terms"), F.col("entries.w").alias("weights")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = True,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return up to ``k`` highest-scoring corpus rows per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs hold sparse vectors: an ``id``, distinct integer ``terms`` and matching integer ``weights``. Every
    row is scored, with 0 if it shares no term; ties go to the smaller id. ``skip_own`` excludes self-matches by id.
    Rows containing nulls are dropped, and rows are deduplicated by id using a hash of their entries as the
    tiebreaker. Scores saturate at 64 bits. Other columns are ignored, and the result is empty if either input is.

    Each task scores one query block against one corpus block, each of about ``block_entries`` entries, and emits
    only its local top ``k`` per query for the final merge.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_entries)
    corpus, n_corpus_blocks = _assign_blocks(corpus, "corpus_block", block_entries)
    queries = queries.withColumn(
        "corpus_block", F.explode(F.sequence(F.lit(0), F.lit(n_corpus_blocks - 1)))
    )
    corpus = corpus.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )
    block_pairs = queries.groupBy("query_block", "corpus_block").cogroup(
        corpus.groupBy("query_block", "corpus_block")
    )
    candidates = block_pairs.applyInArrow(
        partial(_top_k_in_block, k=k, skip_own=skip_own),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame, block_column: str, block_entries: int
) -> tuple[DataFrame, int]:
    array_cols = [
        F.col(column).cast("array<long>").alias(column)
        for column in ("terms", "weights")
    ]
    df = df.select(F.col("id").cast("long").alias("id"), *array_cols)
    df = df.where(
        F.col("id").isNotNull() & F.forall(F.concat("terms", "weights"), F.isnotnull)
    )
    (n_entries,) = df.agg(F.sum(F.size("terms") + 1)).first()
    n_blocks = math.ceil((n_entries or 1) / block_entries)
    new_cols = {
        block_column: F.pmod(F.hash("id"), F.lit(n_blocks)),
        "variant": F.xxhash64("terms", "weights"),
    }
    return df.withColumns(new_cols), n_blocks


def _top_k_in_block(
    queries: pa.Table, corpus: pa.Table, *, k: int, skip_own: bool
) -> pa.Table:
    queries = _deduplicate_by_id(queries)
    corpus = _deduplicate_by_id(corpus)
    ids, results = np.asarray(corpus["id"]), []
    if n_candidates := min(k + skip_own, len(ids)):
        for query_id, scores in zip(
            queries["id"].to_pylist(), _accumulate_scores(queries, corpus)
        ):
            candidates = np.flatnonzero(
                scores >= np.partition(scores, -n_candidates)[-n_candidates]
            )
            if skip_own:
                candidates = candidates[ids[candidates] != query_id]
            top_rows = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            results += [(query_id, ids[row], scores[row]) for row in top_rows]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        names=["query_id", "id", "score"],
    )


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    table = table.sort_by([("id", "ascending"), ("variant", "ascending")])
    return table.take(find_run_offsets(np.asarray(table["id"]))[:-1])


def _accumulate_scores(queries: pa.Table, corpus: pa.Table) -> Iterator[np.ndarray]:
    """Yield each query's scores for all corpus rows. Queries are batched to share a pass over each posting list."""
    score_dtype = _select_score_dtype(queries, corpus)
    postings = _build_inverted_index(corpus, score_dtype)

    # Densify the posting lists of frequent terms once, so they can be added as whole rows without a scatter.
    dense_postings = {}
    for term, (corpus_rows, weights) in postings.items():
        if 4 * len(corpus_rows) > len(corpus):
            dense_postings[term] = np.zeros(len(corpus), score_dtype)
            dense_postings[term][corpus_rows] = weights

    batch_size = max(SCORES_PER_BATCH // len(corpus), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        scores = np.zeros((len(batch), len(corpus)), score_dtype)
        for term, (query_rows, query_weights) in _build_inverted_index(
            batch, score_dtype
        ).items():
            if term in dense_postings:
                scores[query_rows] += np.outer(query_weights, dense_postings[term])
            elif term in postings:
                corpus_rows, weights = postings[term]
                scores[np.ix_(query_rows, corpus_rows)] += np.outer(
                    query_weights, weights
                )
        yield from (
            scores.clip(-MAX_LONG, MAX_LONG).astype(np.int64)
            if score_dtype is object
            else scores
        )


def _build_inverted_index(
    table: pa.Table, weight_dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    (terms, offsets), (weights, _) = flatten_list_array(
        table["terms"]
    ), flatten_list_array(table["weights"])
    order = np.argsort(terms, kind="stable")
    terms, row_idx, weights = (
        terms[order],
        offsets_to_segment_ids(offsets)[order],
        weights[order].astype(weight_dtype),
    )
    term_offsets = find_run_offsets(terms).tolist()
    return {
        int(terms[start]): (row_idx[start:end], weights[start:end])
        for start, end in zip(term_offsets, term_offsets[1:])
    }


def _select_score_dtype(queries: pa.Table, corpus: pa.Table) -> type:
    """Return the narrowest dtype that can accumulate the scores without overflow."""
    (query_weights, offsets), (corpus_weights, _) = flatten_list_array(
        queries["weights"]
    ), flatten_list_array(corpus["weights"])
    score_bound = math.prod(
        np.abs(values.astype(float)).max(initial=1)
        for values in (query_weights, corpus_weights, np.diff(offsets))
    )
    return (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
