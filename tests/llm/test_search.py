import math
import random

import pytest

from payrisk.llm import queries, queries_sql
from payrisk.llm.search import MAX_LONG, quantize, top_k
from payrisk.operators.small import create_local_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>, score string"


@pytest.mark.parametrize(
    ("k", "largest", "skip_own"), [(3, 2, True), (200, 10**6, False), (2, 2**40, True)]
)
def test_top_k_matches_brute_force(spark, k, largest, skip_own):
    rng = random.Random(0)
    vectors = {
        i: {
            int(rng.paretovariate(0.4)): rng.choice([-largest, 1, largest])
            for _ in range(rng.randrange(8))
        }
        for i in range(90)
    }
    expected = []
    for query_id in range(0, 90, 3):
        dot_products = {
            i: sum(w * vector.get(t, 0) for t, w in vectors[query_id].items())
            for i, vector in vectors.items()
        }
        scores = {
            i: max(-MAX_LONG, min(s, MAX_LONG))
            for i, s in dot_products.items()
            if i != query_id or not skip_own
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    rows = [
        (i, list(vector), list(vector.values()), "extra")
        for i, vector in vectors.items()
    ]
    invalid_rows = [
        (None, [1], [9], None),
        (93, None, None, None),
        (96, [1], [None], None),
    ]
    corpus_df = create_local_df(
        spark, rows + rows[:10] + invalid_rows, SPARSE_VECTOR_SCHEMA
    )
    assert_same_rows(
        top_k(corpus_df.where("id % 3 = 0"), corpus_df, k, skip_own, block_entries=60),
        expected,
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [[0.5, 0.001, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    sparse_df = quantize(
        table(spark, enumerate(vectors), "vec_id long, embedding array<float>"), 256
    )
    assert sorted(sparse_df.collect()) == [(0, [0, 2], [128, -1]), (1, [], [])]
    assert (
        top_k(sparse_df, sparse_df.limit(0), 5).count()
        == top_k(sparse_df.limit(0), sparse_df, 5).count()
        == 0
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, small_dir),
        queries_sql.NEAREST_EMBEDDINGS_SQL,
        small_dir,
    )
