import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payrisk.llm.chunks import resolve_tokenizer_path
from payrisk.llm.packing import assemble_sequences, find_optimal_splits, pack_documents
from payrisk.llm.queries import PACKING_TOKENIZER_FILE, packed_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS

MIXED_CASE_FRAGMENTS = ["ΟΔΟΣ", " J\u030c", "\vThe", " <|ENDOFTEXT|>"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 20])),
        min_size=1,
        max_size=40,
    )
)
def test_split_cost_matches_quadratic_search(candidates):
    split_costs = dict(
        zip(
            accumulate([0, *[gap for gap, _ in candidates]]),
            [0, *[cost for _, cost in candidates]],
        )
    )
    min_costs = {0: 0}
    for end in list(split_costs)[1:]:
        min_costs[end] = split_costs[end] + min(
            c + 10 - (end - start)
            for start, c in min_costs.items()
            if end - start <= 10
        )
    splits = find_optimal_splits(list(split_costs), list(split_costs.values()), 10)
    assert (splits[0], splits[-1]) == (0, max(split_costs)) and all(
        0 < b - a <= 10 for a, b in pairwise(splits)
    )
    assert (
        sum(10 - (b - a) + split_costs[b] for a, b in pairwise(splits))
        == min_costs[max(split_costs)]
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_segments_contain_every_token_once_in_order(spark, name):
    rng = random.Random(0)
    tokenizer_path = resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(
                rng.choices(
                    EDGE_CASE_FRAGMENTS + MIXED_CASE_FRAGMENTS, k=rng.randrange(60)
                )
            )
            for _ in range(500)
        ],
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    docs_df = table(spark, rows)
    segments = (
        pack_documents(docs_df, tokenizer_path, 48, 2, run_bytes=10_000)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert Counter(
        pack_documents(
            docs_df.coalesce(1), tokenizer_path, 48, 2, run_bytes=10_000
        ).collect()
    ) == Counter(segments)

    rebuilt_docs = []
    for segment in segments:
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start, 4 * segment.length) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
            len(segment.ids),
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert rebuilt_docs == [(doc_id, len(ids), ids) for doc_id, ids in expected]
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        offsets, lengths = zip(
            *[(segment.offset, segment.length) for segment in sequence]
        )
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 48


def test_splits_at_sentence_boundaries_and_pads_sequences(spark):
    docs_df = table(spark, [(1, "a b c d e f g. h i j k l.\nm n"), (2, "o")])
    segments_df = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), 12, 2
    )
    first, second = (
        assemble_sequences(segments_df, 12, pad_id=7).orderBy("sequence_id").collect()
    )
    assert (first.n_tokens, first.offsets, len(first.ids)) == (8, [0], 4 * 8)
    assert (
        second.n_tokens,
        second.offsets,
        np.frombuffer(second.ids, "<u4")[10:].tolist(),
    ) == (11, [0, 9], [2, 7])


def test_query_has_high_packing_efficiency_and_valid_checksums(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER_FILE))
    sequence_lengths = defaultdict(int)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    token_ids = {
        d.doc_id: np.array(
            [*tokenizer.encode(d.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for d in docs
    }
    for segment in packed_documents(spark, small_dir).collect():
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.97 * 4096 * len(sequence_lengths)
    )
