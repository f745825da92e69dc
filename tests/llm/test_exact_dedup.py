import hashlib
import random
import re
from collections import Counter, defaultdict

from payrisk.llm import queries, queries_sql
from payrisk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, table


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


def test_multilevel_dedup_separates_distinct_texts_and_groups_many_duplicates(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a😀 ", [12, 1, 2], k=rng.randrange(17)))
        for _ in range(400)
    ]
    rows = list(enumerate([*texts, *["co py!"] * 700, "c o p y !"]))
    assert Counter(
        map(tuple, find_exact_duplicates(table(spark, rows), block_chars=2).collect())
    ) == brute_force_dedup(rows)


def test_dedup_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    extra_rows = [
        (50, "same"),
        (50, "same"),
        (50, "other"),
        (None, "sa me"),
        (None, "other"),
        (51, "x" * 19_999 + "y"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), *extra_rows]
    docs_df = table(spark, rows)
    expected = brute_force_dedup(rows)
    assert (
        Counter(map(tuple, find_exact_duplicates(docs_df, block_chars=2**13).collect()))
        == expected
    )
    deduplicated_df = drop_exact_duplicates(docs_df.union(docs_df), block_chars=2**15)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        row[0] for row in expected if row[3]
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.document_copies(spark, small_dir),
        queries_sql.DOCUMENT_COPIES_SQL,
        small_dir,
    )
