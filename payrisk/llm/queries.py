"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import bpe, search
from payrisk.llm.chunks import resolve_tokenizer_path
from payrisk.llm.exact_dedup import find_exact_duplicates
from payrisk.llm.jaccard import JaccardJoin
from payrisk.llm.kneser_ney import KneserNeyModel
from payrisk.llm.language import LanguageModel
from payrisk.llm.packing import pack_documents
from payrisk.llm.sharding import assign_shards, record_size
from payrisk.sources.scratch import store
from payrisk.sources.warehouse import Warehouse

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).components(
        _read_documents(spark, data_dir)
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to eight shards of nearly equal byte size, and include a text checksum.

    The sharding strategy (``law``) is ``bytes``. Adding a shard would move every boundary, so ``grown_shard`` is null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    sizes = store(
        _read_documents(spark, data_dir).select(
            "doc_id", record_size().alias("size"), checksum
        )
    )
    shards = assign_shards(sizes, 8, order=["doc_id", "text_crc32"], size=F.col("size"))
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a trigram model, with a seventh of the documents ``held_out`` from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(7))
    model = KneserNeyModel.fit(docs.where("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    return model.score(docs).select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th id, quantizing components in steps of 1/256."""
    vectors = store(search.quantize(Warehouse(spark, data_dir).read("embeddings"), 256))
    return search.top_k(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed(
        "id", "vec_id"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece with a checksum in place of its token ids."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER_FILE),
        MAX_SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)
    decoded_df = bpe.decode(
        bpe.encode(_repartition_if_small(_read_documents(spark, data_dir)), ranks_path),
        ranks_path,
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return decoded_df.select("doc_id", "n_tokens", *digests)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("documents")


def _repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition only if there are fewer partitions than cores, avoiding a shuffle otherwise."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def _is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to fold 2. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)
