"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using the DataFrame API.

Each distinct text block is assigned an integer id (the ``name`` column) by sorting. Adjacent pairs of ids are then
assigned new ids, level by level, until each document is reduced to a single id. Equality is based on values rather
than hashes, so different texts can't collide.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.groups import with_group_aggregates
from payrisk.operators.small import create_local_df
from payrisk.sources.scratch import store, temporary_tables

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
BLOCK_CHARS = 2048
NO_VALUE_ID = -1

# Values are hash-partitioned and sorted within each bucket. Hot keys are salted across several buckets.
N_BUCKETS = 2**20
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SALT = 256


def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared and hashed after removing ASCII whitespace, with null treated as empty. Each duplicate group
    keeps the row with the longest original text, breaking ties by smallest id (nulls last). Identical rows are all
    counted and returned, but at most one is marked as kept. Other columns are ignored. There is no length limit,
    as longer texts just need more levels. Empty input gives an empty result.
    """
    return _mark_duplicates(docs, block_chars).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    survivor_keys = _mark_duplicates(docs, block_chars).where("kept").select("key")
    keyed_rows = docs.select(_row_key(), F.struct("*").alias("row"))
    return (
        keyed_rows.join(survivor_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash to distinguish rows with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("variant")).alias("key")


def _mark_duplicates(docs: DataFrame, block_chars: int) -> DataFrame:
    doc_id = F.col("doc.key.doc_id")
    sort_key = F.struct(
        (-F.col("doc.n_chars")).alias("shortness"),
        doc_id.isNull().alias("lacks_id"),
        "doc.key",
    )
    aggregates = {"winner": (F.min, sort_key), "group_size": (F.sum, "n_rows")}
    groups = with_group_aggregates(
        _compute_content_ids(docs, block_chars), ["level", "name"], "doc", **aggregates
    )
    exploded = groups.withColumn("repeat", F.explode(F.sequence(F.lit(1), "n_rows")))
    return exploded.select(
        "doc.key",
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("doc.key") == F.col("winner.key")) & (F.col("repeat") == 1)).alias(
            "kept"
        ),
        F.lower(F.hex("doc.digest")).alias("text_sha256"),
    )


def _compute_content_ids(docs: DataFrame, block_chars: int) -> DataFrame:
    """Return the content id (final ``level`` and ``name``) and input row count ``n_rows`` of each distinct ``doc``."""
    text = F.coalesce("text", F.lit(""))
    normalised = docs.select(
        _row_key(),
        F.length(text).alias("n_chars"),
        F.regexp_replace(text, WHITESPACE_PATTERN, "").alias("t"),
    )
    doc = F.struct("key", "n_chars", F.unhex(F.sha2("t", 256)).alias("digest"))
    block_arrays = normalised.select(
        doc.alias("doc"),
        F.regexp_extract_all("t", F.lit(f"(?s).{{1,{block_chars}}}"), 0).alias("all"),
    )
    blocks = block_arrays.select(
        "doc",
        F.size("all").alias("width"),
        F.posexplode_outer("all").alias("place", "value"),
    )

    level_results = []
    values = blocks.fillna({"place": 0, "value": ""})
    with temporary_tables(docs.sparkSession) as checkpoint:
        while True:
            block_ids = _assign_value_ids(values, checkpoint)
            if not level_results:
                row_counts = (
                    block_ids.where("place = 0")
                    .groupBy("doc")
                    .agg(F.count("*").alias("n_rows"))
                )
            level_results.append(
                block_ids.where("width <= 1").select(
                    "doc", F.lit(len(level_results)).alias("level"), "name"
                )
            )
            pending = block_ids.where("width > 1")
            if pending.isEmpty():
                return store(
                    reduce(DataFrame.union, level_results)
                    .dropDuplicates(["doc"])
                    .join(row_counts, "doc")
                )
            values = _pair_adjacent_blocks(pending)


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    left, right = (
        F.max(
            F.when(F.col("place") % 2 == parity, F.col("name")).otherwise(NO_VALUE_ID)
        )
        for parity in (0, 1)
    )
    parent_cols = [
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ]
    return block_ids.groupBy("doc", *parent_cols).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value")
    )


def _assign_value_ids(
    blocks: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``value`` with an id (``name``) built from its bucket and dense rank. Values are shuffled once."""
    hashed = blocks.withColumn("hash", F.xxhash64("value"))
    hot_keys = _allocate_hot_key_buckets(hashed)
    salt_counts = F.broadcast(
        create_local_df(blocks.sparkSession, hot_keys, "hash long, n_shares long")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("doc.key", "place"), "n_shares"), F.lit(0))
    bucketed = hashed.join(salt_counts, "hash", "left").withColumn(
        "bucket", F.pmod(F.hash("hash", salt), F.lit(N_BUCKETS))
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = (rank.cast("long") * N_BUCKETS + F.col("bucket")).alias("name")
    hot_value = F.when(F.col("n_shares").isNotNull(), F.col("value")).alias("value")
    block_ids = checkpoint(
        bucketed.select("doc", "width", "place", value_id, hot_value)
    )
    if not hot_keys:
        return block_ids.drop("value")

    # A salted value gets a different id in each bucket, so use the smallest as its canonical id.
    id_mapping = block_ids.where("value IS NOT NULL").select("name", "value").distinct()
    id_mapping = id_mapping.select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("smallest")
    )
    remapped = block_ids.join(F.broadcast(id_mapping), "name", "left")
    return remapped.select(
        "doc", "width", "place", F.coalesce("smallest", "name").alias("name")
    )


def _allocate_hot_key_buckets(hashed: DataFrame) -> list[tuple[int, int]]:
    """Return (hash, bucket count) pairs for hot keys, allocating at most ``2 * MAX_HOT_KEYS`` buckets in total."""
    counts = hashed.groupBy("hash").count().where(F.col("count") > MIN_ROWS_PER_SALT)
    hot_keys = counts.orderBy(F.desc("count"), "hash").take(MAX_HOT_KEYS)
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, sum(count for _, count in hot_keys) / MAX_HOT_KEYS
    )
    return [
        (value_hash, math.ceil(count / rows_per_salt)) for value_hash, count in hot_keys
    ]
