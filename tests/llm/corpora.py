"""Small corpora for tests. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.small import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "size",
    "id",
    "key",
    "row",
    "bundle",
    "salt",
    "name",
    "value",
    "run",
    "ids",
    "_slice",
    "_key",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  TWO",
    "123 456 !!! ???",
    "no break here \u0085 and\x1fthere",
    "été ÉTÉ été 日本語のテキスト 😀😀",
    "it's  they'll\n\n  we've , ok.\r\n\x00zero",
    "x" * 20_000,
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + n_deleted] = [f"edit{rng.randrange(10**6)}"] * n_inserted
    return words


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
