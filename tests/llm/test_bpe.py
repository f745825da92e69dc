import hashlib
import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm import bpe
from payrisk.llm.queries import token_round_trip
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 　'.,!1aZsé日😀́",
    "'ll",
    "'s",
    "the",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1, max_size=40),
)
def test_merge_matches_naive_bpe_for_arbitrary_ranks(tokens, text):
    ranks = {
        token.encode(): 100 * rank for rank, token in enumerate([*tokens, "a", "b"])
    }
    parts = (
        [text.encode()] if text.encode() in ranks else [char.encode() for char in text]
    )
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert bpe.merge(ranks, text.encode()) == [ranks[part] for part in parts]


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks_path, library_bpe):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(3_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "".join(rng.choices("etaoin", k=100_000)),
        " " * 5_000 + "a",
    ]
    docs_df = table(spark, [(None, text) for text in texts])
    rows = bpe.decode(bpe.encode(docs_df, ranks_path), ranks_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library_bpe.encode_ordinary(row.text or "")
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (
            expected,
            len(expected),
        ), row.text
        assert row.decoded == (row.text or "").encode()


def test_pre_tokenization_matches_tiktoken_for_recent_unicode_letters_and_digits(
    spark, ranks_path, library_bpe
):
    """After a letter or digit, 's is its own pre-token; after a symbol, the apostrophe is grouped with that symbol."""
    chars = map(
        chr, [*range(0x80, 0xD00), *range(0x11D00, 0x11E00), *range(0x32300, 0x32400)]
    )
    texts = [f"{char}'s" for char in chars]
    rows = (
        bpe.encode(table(spark, enumerate(texts)), ranks_path)
        .orderBy("doc_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        *map(library_bpe.encode_ordinary, texts)
    ]


def test_skips_shuffle_when_input_has_one_partition_per_core(spark, tmp_path):
    n_files = spark.sparkContext.defaultParallelism
    docs_df = spark.range(n_files, numPartitions=n_files).selectExpr(
        "id AS doc_id", "'word' AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        "Exchange"
        not in token_round_trip(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_query_digests_match_tiktoken(spark, small_dir, library_bpe):
    expected = []
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids = np.array(library_bpe.encode_ordinary(doc.text), "<u4")
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *[hashlib.sha256(b).hexdigest() for b in (ids, doc.text.encode())],
            )
        )
    assert_same_rows(token_round_trip(spark, small_dir), expected)
