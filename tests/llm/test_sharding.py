import random
import zlib

import pytest

from payrisk.llm import queries, queries_sql
from payrisk.llm.sharding import assign_shards, write_shards
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table


@pytest.mark.parametrize("n_shards", [1, 5, 1_000])
def test_shard_assignments_match_cumulative_sum_reference(spark, tmp_path, n_shards):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, *range(150)]), "é" * rng.randrange(200)) for _ in range(300)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), *[(7, "again")] * 20]
    doc_sizes = sorted(
        (doc_id is not None, doc_id, len((text or "").encode()) + 1)
        for doc_id, text in rows
    )
    expected = []
    byte_offset = 0
    total_bytes = sum(size for *_, size in doc_sizes)
    for _, doc_id, size in doc_sizes:
        shard = (2 * byte_offset + size) * n_shards // (2 * total_bytes)
        expected.append(
            (doc_id, size, shard, sum(row[2] == shard for row in expected), "extra")
        )
        byte_offset += size
    sharded_df = assign_shards(table(spark, rows), n_shards)
    if n_shards == 5:
        write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=40)
        sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        sharded_df.select("doc_id", "size", "shard", "slot", "_slice"), expected
    )


def test_query_matches_reference_sql_and_avoids_python_udfs(spark, small_dir):
    sharded_df = queries.document_shards(spark, small_dir)
    assert_matches_sql(
        sharded_df.select("doc_id", "size", "shard", "slot"),
        queries_sql.SHARD_ASSIGNMENTS_SQL,
        small_dir,
    )
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert_same_rows(
        sharded_df.select("doc_id", "text_crc32"),
        [(d.doc_id, zlib.crc32(d.text.encode())) for d in docs],
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "SinglePartition" not in plan
