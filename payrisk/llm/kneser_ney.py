"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1999) for scoring documents."""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.llm.arrays import iter_slices
from payrisk.llm.bundles import BUNDLE_BYTES, count_bundles, with_bundle_id
from payrisk.llm.hash_arrays import ShardStore
from payrisk.llm.ngram_counts import (
    BATCH_BYTES,
    WORD_BATCH_BYTES,
    LookupFn,
    NgramTables,
)
from payrisk.llm.ngram_mail import apply_with_shuffle_lookup
from payrisk.llm.sorted_blocks import SORTED_BLOCK_SCHEMA
from payrisk.operators.small import create_local_df
from payrisk.sources import files
from payrisk.sources.scratch import new_scratch_path

# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]

BYTES_PER_NGRAM = 6
MAX_MAPPED_BYTES = 64 * 2**30

SETTINGS_SCHEMA = (
    "order int, n_shards long, n_tokens long, n_words long, n_ngrams long, discounts array<array<double>>, "
    "unigram_figures array<long>"
)
SCORE_FIELDS = ["n_tokens long", "n_known long", "base_score double", "score double"]


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model stored in ``folder``. Texts are tokenized by ``words``, with one end token appended to each.

    The training data had ``n_tokens`` tokens, ``n_words`` of them distinct, and ``n_ngrams`` n-grams across all
    orders. Each order has three ``discounts``. ``unigram_figures`` holds the statistics of the empty context. All
    out-of-vocabulary words map to a single unknown token.
    """

    folder: str
    order: int
    n_shards: int
    n_tokens: int
    n_words: int
    n_ngrams: int
    discounts: list[list[float]]
    unigram_figures: list[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_bytes: int = BUNDLE_BYTES,
    ) -> "KneserNeyModel":
        """Train on the full ``text`` of every row. Nulls are treated as empty, and rows are not deduplicated.

        ``folder`` must be a new path on storage shared by all nodes; it defaults to one under the checkpoint
        directory. There is one shard per ``shard_bytes`` of text. A model trained on empty input has an empty
        vocabulary and assigns probability 1 to every text.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        spark = docs.sparkSession
        folder = files.qualify_path(
            spark, folder or new_scratch_path(spark, "language-model")
        )
        if files.exists(spark, folder):
            raise FileExistsError(
                f"{folder} exists, and a model is only written to a new folder"
            )
        tables = NgramTables(
            ShardStore(folder), order, count_bundles(docs, shard_bytes)
        )
        n_tokens, n_words = tables.count_words(
            _build_record_blocks(docs, tables.word_records, WORD_BATCH_BYTES)
        )
        tables = replace(tables, n_tokens=n_tokens)
        tables.count_ngrams(
            _build_record_blocks(docs, tables.ngram_records, BATCH_BYTES)
        )

        counts_of_counts, unigram_total = _compute_counts_of_counts(spark, tables)
        unigram_stats = [
            0,
            unigram_total,
            *counts_of_counts[0][1:3],
            sum(counts_of_counts[0][3:]),
        ]
        discounts = [
            estimate_discounts(*histogram[1:5]) for histogram in counts_of_counts
        ]
        n_ngrams = sum(map(sum, counts_of_counts))
        model = cls(
            folder,
            order,
            tables.n_shards,
            n_tokens,
            n_words,
            n_ngrams,
            discounts,
            unigram_stats,
        )
        create_local_df(
            spark, [list(asdict(model).values())[1:]], SETTINGS_SCHEMA
        ).write.parquet(f"{folder}/settings")
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        return cls(
            files.qualify_path(spark, folder),
            **spark.read.parquet(f"{folder}/settings").first().asDict(),
        )

    def score(
        self, docs: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Add score columns for each full ``text``, replacing any with the same names. Nulls are treated as empty.

        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. ``score`` is the
        text's log10 probability, ``perplexity`` is per token, and ``base_score`` is the log10 probability under an
        add-one smoothed unigram model. Rows are scored independently, so duplicates get the same scores and empty
        input gives an empty result. All other columns are preserved.

        A model of up to ``max_mapped_bytes`` on a mounted filesystem is memory-mapped in full by every worker, which
        avoids a shuffle. Otherwise the lookup keys are shuffled to their shards; the scores are the same.
        """
        tables = NgramTables(
            ShardStore(self.folder), self.order, self.n_shards, self.n_tokens
        )
        is_mappable = (
            tables.shards.is_mounted
            and self.n_ngrams * BYTES_PER_NGRAM <= max_mapped_bytes
        )
        scorer = _Scorer(tables, self.n_words, self.discounts, self.unigram_figures)
        scored = scorer.in_place(docs) if is_mappable else scorer.by_mail(docs)
        scored = scored.withColumns(
            {name: F.col("score")[name] for name in _get_score_names()}
        )
        return scored.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


@dataclass(frozen=True)
class _Scorer:
    """Model state serialized to the executors. Both scoring methods add their results as a ``score`` struct column."""

    tables: NgramTables
    n_words: int
    discounts: list[list[float]]
    unigram_figures: list[int]

    def in_place(self, docs: DataFrame) -> DataFrame:
        @F.arrow_udf(", ".join(SCORE_FIELDS))
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_slices(batches, BATCH_BYTES):
                yield self._score_texts(texts, self.tables.fetch)

        return docs.withColumn("score", score_batches("text"))

    def by_mail(self, docs: DataFrame) -> DataFrame:
        def score_bundle(bundle: pa.Table, lookup: LookupFn) -> pa.Table:
            return bundle.select(["text", "row"]).append_column(
                "score", self._score_texts(bundle["text"], lookup)
            )

        rows = docs.select(
            "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
        bundles = with_bundle_id(rows, count_bundles(docs), F.to_json("row")).groupBy(
            "bundle"
        )
        schema = StructType([*rows.schema]).add(
            "score", StructType.fromDDL(", ".join(SCORE_FIELDS))
        )
        row = (
            F.col("row")
            .withField("text", F.col("text"))
            .withField("score", F.col("score"))
        )
        return (
            apply_with_shuffle_lookup(bundles, self.tables, score_bundle, schema)
            .select(row.alias("row"))
            .select("row.*")
        )

    def _score_texts(
        self, texts: pa.Array | pa.ChunkedArray, lookup: LookupFn
    ) -> pa.Array:
        stream = self.tables.stream(texts, lookup)
        # Skip the first position so that the n-grams of one order, shifted by one, are the contexts of the next.
        probability, contexts = 1 / (self.n_words + 1), np.array([self.unigram_figures])
        for n, discounts in enumerate(self.discounts, 1):
            stats = lookup(self.tables.ngram_question(stream, n))
            counts, totals = stats[1:, 0], contexts[:, 1]
            discounted = counts - np.take([0, *discounts], counts, mode="clip")
            # An unseen context backs off entirely to the next lower order.
            backoff = sum(
                discount * column for discount, column in zip(discounts, contexts.T[2:])
            ) + (totals == 0)
            probability, contexts = (discounted + backoff * probability) / np.maximum(
                totals, 1
            ), stats[:-1]

        counts = stream.counts[stream.tokens]
        baseline = (counts + 1) / (self.tables.n_tokens + self.n_words + 1)
        terms = [
            np.ones_like(counts),
            np.sign(counts),
            np.log10(baseline),
            np.log10(probability[stream.tokens - 1]),
        ]
        return pa.StructArray.from_arrays(
            [np.add.reduceat(term, stream.bounds[:-1]) for term in terms],
            _get_score_names(),
        )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the three discounts for one order from the numbers of n-grams with counts of 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return DEFAULT_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


def _get_score_names() -> list[str]:
    return [column.split()[0] for column in SCORE_FIELDS]


def _build_record_blocks(
    docs: DataFrame, build_records: Callable[[pa.Array], pa.Table], batch_bytes: int
) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_slices((batch["text"] for batch in batches), batch_bytes):
            yield from build_records(texts).to_batches()

    return docs.select("text").mapInArrow(build_blocks, SORTED_BLOCK_SCHEMA)


def _compute_counts_of_counts(
    spark: SparkSession, tables: NgramTables
) -> tuple[list[list[int]], int]:
    """Return a histogram of n-gram counts (0, 1, 2, 3, 4, 5+) for each order, and the sum of the unigram counts."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for n in range(1, tables.order + 1):
                counts, n_grams = tables.counts_of_counts(shard_id, n)
                yield pa.record_batch(
                    {"n": np.full(len(counts), n), "count": counts, "n_grams": n_grams}
                )

    rows = spark.range(tables.n_shards).mapInArrow(
        summarize_shards, "n long, count long, n_grams long"
    )
    buckets = rows.groupBy("n", F.least("count", F.lit(5))).agg(
        F.sum("n_grams"), F.sum(F.expr("count * n_grams"))
    )
    counts_of_counts = [[0] * 6 for _ in range(tables.order)]
    unigram_total = 0
    for n, count, n_grams, total in buckets.collect():
        counts_of_counts[n - 1][count] = n_grams
        unigram_total += total if n == 1 else 0
    return counts_of_counts, unigram_total
