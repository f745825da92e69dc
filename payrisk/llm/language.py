"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample text; a suffix automaton of the
sample finds each phrase's end. The fewer phrases a text needs, the lower its cross entropy under that language.
ASCII digits, punctuation and whitespace carry no language signal, so each run of them is collapsed to one space.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.arrays import lengths_to_offsets, byte_view, iter_slices, segment_sum
from payrisk.llm.words import lower_case
from payrisk.operators.small import collect_bounded, create_local_df

UNDETERMINED = "und"
SAMPLE_BYTES = 2**16
MAX_MODEL_BYTES = 2**23

# Parsing is vectorized over lanes of this many bytes; a phrase cannot span lanes. Each text's last lane is padded
# with 0xFF, which never occurs in UTF-8.
LANE_BYTES = 256
PAD_BYTE = 0xFF
BATCH_BYTES = 2**23

# Approximate bits needed to encode a phrase's length or an unknown byte, in addition to its offset in the sample.
PHRASE_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier backed by one UTF-8 sample text per language."""

    samples: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_bytes: int = SAMPLE_BYTES,
        max_model_bytes: int = MAX_MODEL_BYTES,
    ) -> "LanguageModel":
        """Sample up to ``sample_bytes`` of ``text`` per ``lang``, and at most ``max_model_bytes`` in total.

        Rows with a null label or no letters are skipped, and texts are deduplicated. Texts are sampled in hash order,
        short ones first so that many contribute, until the byte budget is reached or no texts remain.
        The result does not depend on partitioning or row order.
        """
        size = F.octet_length("text")
        text_hash = F.xxhash64("lang", "text")
        sort_key = F.shiftrightunsigned(text_hash, 2) + F.when(
            size > sample_bytes // 32, 2**62
        ).otherwise(0)
        rows = labelled.where(F.col("lang").isNotNull() & has_letter()).select(
            "lang", "text", sort_key.alias("lot")
        )

        # Each sort key bucket holds about twice as many texts as the previous one, so few unneeded texts are read.
        bucket_key = F.shiftright("lot", 62), F.length(F.bin(F.col("lot") % 2**62))
        sizes = rows.select("lang", "lot", size.alias("size")).distinct()
        buckets = sizes.groupBy("lang", *bucket_key).agg(F.max("lot"), F.sum("size"))
        buckets = sorted(collect_bounded(buckets, "bands of labelled texts"))

        languages = sorted({lang for lang, *_ in buckets})
        budget = min(sample_bytes, max_model_bytes // max(len(languages), 1))
        used_bytes = dict.fromkeys(languages, 0)
        cutoffs = {}
        for lang, _, _, max_key, n_bytes in buckets:
            if used_bytes[lang] < budget:
                used_bytes[lang], cutoffs[lang] = used_bytes[lang] + n_bytes, max_key
        cutoffs_df = F.broadcast(
            create_local_df(
                labelled.sparkSession, cutoffs.items(), "lang string, last_lot long"
            )
        )
        sampled = rows.join(cutoffs_df, "lang").where("lot <= last_lot")
        sampled = sampled.select(
            "lang",
            "lot",
            F.substring(F.col("text").cast("binary"), 1, budget).alias("text"),
        ).distinct()
        remaining_bytes = (
            budget
            + size
            - F.sum(size).over(Window.partitionBy("lang").orderBy("lot", "text"))
        )
        texts = sampled.withColumn("left", remaining_bytes).where("left > 0")
        chunks_by_lang = {lang: [] for lang in languages}
        for lang, _, text in sorted(
            texts.select("lang", "lot", F.substring("text", 1, F.col("left"))).collect()
        ):
            chunks_by_lang[lang].append(text)
        return cls({lang: b"".join(chunks) for lang, chunks in chunks_by_lang.items()})

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, replacing any columns with the same names.

        Only ``text`` is read, in full. Phrase counts are normalized for sample size, and the score is the predicted
        language's softmax probability over the negated counts. Ties are broken alphabetically. The prediction is
        ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Rows are scored
        independently, so duplicates get the same prediction and empty input gives an empty result.
        """
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        prediction = (
            F.when(has_letter(), self._best_language(docs)).otherwise(unknown)
            if self.samples
            else unknown
        )
        output_columns = {
            "lang_pred": F.col("lang_pred.lang"),
            "score": F.col("lang_pred.score"),
        }
        return docs.withColumn("lang_pred", prediction).withColumns(output_columns)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that contain a letter and, if the model has any languages, score at least ``min_score``."""
        with_letters = docs.where(has_letter())
        return (
            with_letters.where(self._best_language(docs)["score"] >= min_score)
            if self.samples
            else with_letters
        )

    def _best_language(self, docs: DataFrame) -> Column:
        languages = sorted(self.samples)
        samples = [
            _normalize_letters(pa.array([self.samples[lang]]))[0].tobytes() or b" "
            for lang in languages
        ]
        automata = docs.sparkSession.sparkContext.broadcast(
            [build_suffix_automaton(sample) for sample in samples]
        )
        bits_per_phrase = np.array(
            [math.log2(len(sample)) + PHRASE_BITS for sample in samples]
        )

        @F.arrow_udf("lang string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_slices(batches, BATCH_BYTES):
                lanes, offsets = _split_into_lanes(texts)
                n_phrases = np.stack(
                    [
                        segment_sum(_count_phrases(edges, lanes), offsets)
                        for edges in automata.value
                    ],
                    1,
                )
                costs = n_phrases * bits_per_phrase / bits_per_phrase.max()
                score = 1 / np.exp(costs.min(1, keepdims=True) - costs).sum(1)
                predictions = pa.array(languages).take(costs.argmin(1))
                yield pa.StructArray.from_arrays(
                    [predictions, score], ["lang", "score"]
                )

        return predict_language("text")


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges (state, byte, next state) whose paths from state 0 match exactly the substrings of ``text``."""
    edges, links, lengths, last = [{}], [-1], [0], 0

    def add_state(out_edges: dict[int, int], link: int, length: int) -> int:
        edges.append(out_edges)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = clone = add_state(
                dict(edges[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = links[state]
    return np.array(
        [
            (state, *edge)
            for state, out_edges in enumerate(edges)
            for edge in out_edges.items()
        ],
        np.int32,
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized bytes of the texts and the length of each.

    A-Z are lowercased. Runs of ASCII non-letters are collapsed to one space, or dropped at the start of a text.
    """
    data, offsets = byte_view(texts)
    data = lower_case(data)
    is_letter = (data - np.uint8(ord("a")) < 26) | (data > 0x7F)
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    n_dropped = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], np.diff(
        offsets - n_dropped
    )


def _split_into_lanes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one lane per column, and the lane offsets of each text."""
    data, lengths = _normalize_letters(texts)
    pad_lengths = -lengths % LANE_BYTES
    is_text = np.repeat(
        np.tile([True, False], len(lengths)),
        np.stack([lengths, pad_lengths], 1).ravel(),
    )
    padded = np.full(len(is_text), PAD_BYTE, np.uint8)
    padded[is_text] = data
    return padded.reshape(-1, LANE_BYTES).T.copy(), lengths_to_offsets(
        (lengths + pad_lengths) // LANE_BYTES
    )


def _count_phrases(edges: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in each lane. A byte missing from the sample counts as its own phrase."""
    sources, edge_bytes, targets = edges.T
    alphabet = edge_bytes[sources == 0]
    width = len(alphabet) + 2
    byte_to_column = np.full(256, width - 2, np.int32)
    byte_to_column[alphabet], byte_to_column[PAD_BYTE] = (
        np.arange(len(alphabet)),
        width - 1,
    )

    # A transition is encoded as twice the next state's row offset, plus 1 if the byte starts a phrase. If a state has
    # no edge for a byte, matching restarts from state 0, whose transitions all start a phrase.
    restart = np.concatenate([2 * width * targets[sources == 0] + 1, [1, 0]]).astype(
        np.int32
    )
    transitions = np.tile(restart, targets.max() + 1)
    transitions[sources * width + byte_to_column[edge_bytes]] = 2 * width * targets + (
        sources == 0
    )

    transition, n_phrases = np.zeros((2, lanes.shape[1]), np.int32)
    for next_bytes in lanes:
        transition = transitions.take(
            (transition >> 1) + byte_to_column.take(next_bytes)
        )
        n_phrases += transition & 1
    return n_phrases
