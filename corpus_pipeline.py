"""Build packed training sequences from raw documents: language filtering, deduplication and sequence packing.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
Every stage except the last preserves its input columns.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.chunks import resolve_tokenizer_path
from payrisk.llm.exact_dedup import drop_exact_duplicates
from payrisk.llm.jaccard import JaccardJoin
from payrisk.llm.language import LanguageModel
from payrisk.llm.packing import pack_documents
from payrisk.llm.passages import PassageDedup
from payrisk.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER_FILE,
    MAX_SEQUENCE_TOKENS,
)
from payrisk.session import build_session
from payrisk.sources.scratch import store, temporary_tables
from payrisk.sources.warehouse import Warehouse


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts that are null, have no letters or are ambiguous.

    The filter ignores a row's own label, null or not. If no rows are labelled, it only checks for letters.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and treating null text as empty.

    Keeps the longest text in each group, breaking ties by smallest id.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with no words or a null id are not clustered and are always kept.
    """
    return JaccardJoin(width=5, threshold=0.8).drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each only in the document with the smallest id.

    Documents that lose all their words are dropped. ``n_chars`` is recomputed if present, and is null for null text.
    """
    deduped = PassageDedup().remove_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, treating null text as empty, and return the packed sequence segments with their ids."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER_FILE),
        MAX_SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = Warehouse(spark, sf_dir).read("documents")
    with temporary_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new Parquet folder for the pieces of the sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
