import random
from fractions import Fraction
from itertools import combinations

import pytest

from payrisk.llm import queries, queries_sql
from payrisk.llm.jaccard import JaccardJoin
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_words,
    table,
    words_of,
)

MULTI_TASK_OPTIONS = {"crowd": 8, "block_shingles": 2_000, "bundle_bytes": 20_000}


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> list[tuple[int, int, float]]:
    overlaps = (
        (b, a, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    similarities = (
        (b, a, Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n))
        for b, a, n in overlaps
        if n
    )
    return [
        (b, a, float(similarity))
        for b, a, similarity in similarities
        if similarity >= Fraction(str(threshold))
    ]


def make_corpus() -> list[tuple[int, str | None]]:
    """Generate a corpus for near-duplicate detection.

    Includes near-duplicate clusters with and without their source text, a chain of cumulative edits, exact
    duplicates and very short texts.
    """
    rng = random.Random(0)
    texts = [random_words(rng, rng.randrange(1, 14), 3) for _ in range(120)]
    for n_words, cluster_size, min_edits in [
        (120, 90, 0),
        (150, 50, 1),
        (900, 5, 3),
        *[(60, 3, 0)] * 25,
    ]:
        base_words = random_words(rng, n_words)
        texts += [
            apply_random_edits(rng, base_words, min_edits + rng.randrange(4))
            for _ in range(cluster_size)
        ]
    texts.append(random_words(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2]
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9, **MULTI_TASK_OPTIONS),
        JaccardJoin(5, 0.8, **MULTI_TASK_OPTIONS),
    ],
)
def test_components_match_brute_force(spark, join):
    shingle_sets = {
        doc_id: shingles(text, join.width) for doc_id, text in make_corpus()
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in find_similar_pairs(shingle_sets, join.threshold):
        to_merge = {component_ids[a], component_ids[b]}
        component_ids = {
            doc_id: min(to_merge) if label in to_merge else label
            for doc_id, label in component_ids.items()
        }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert_same_rows(join.components(table(spark, make_corpus())), expected)


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9, **MULTI_TASK_OPTIONS), JaccardJoin(1, 0.5, n_orders=5)]
)
def test_links_include_all_similar_pairs_of_distinct_shingle_sets(spark, join):
    shingle_sets = {
        doc_id: shingles(text, join.width) for doc_id, text in make_corpus()
    }
    canonical_ids = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    duplicate_links = [
        (doc_id, canonical_ids[shingle_set], 1.0)
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set and canonical_ids[shingle_set] != doc_id
    ]
    expected = (
        find_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()},
            join.threshold,
        )
        + duplicate_links
    )
    assert_same_rows(join.links(table(spark, make_corpus())), expected)


def test_near_dedup_keeps_one_id_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (1, words),
        (2, words[:12]),
        (3, words[3:]),
        (None, words),
        (1, words),
        (4, []),
        (5, []),
    ]
    docs_df = table(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    deduplicated_df = JaccardJoin().drop_near_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(None,), (1,), (1,), (3,), (4,), (5,)]
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.similar_documents(spark, small_dir),
        queries_sql.SIMILAR_DOCUMENTS_SQL,
        small_dir,
    )
