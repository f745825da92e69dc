import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm.language import (
    LANE_BYTES,
    PHRASE_BITS,
    LanguageModel,
    build_suffix_automaton,
)
from payrisk.llm.queries import document_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def count_phrases(sample: bytes, text: bytes) -> int:
    count = 0
    for chunk in (text[i : i + LANE_BYTES] for i in range(0, len(text), LANE_BYTES)):
        while chunk:
            chunk = chunk[
                max([1, *[n for n in range(len(chunk) + 1) if chunk[:n] in sample]]) :
            ]
            count += 1
    return count


def normalize_letters(text: bytes) -> bytes:
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower()).lstrip(b" ")


def random_text(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet + " ", k=length))


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=25))
def test_suffix_automaton_paths_match_distinct_substrings(text):
    transitions, substrings, paths = (
        build_suffix_automaton(text.encode()).tolist(),
        [],
        [(0, "")],
    )
    while paths:
        paths = [
            (target, prefix + chr(byte))
            for state, prefix in paths
            for source, byte, target in transitions
            if source == state
        ]
        substrings += [prefix for _, prefix in paths]
    assert sorted(substrings) == sorted(
        {text[i:j] for j in range(len(text) + 1) for i in range(j)}
    )


def test_predictions_match_brute_force_parse(spark):
    rng = random.Random(0)
    samples = {
        "aa": random_text(rng, "abcdé", 900).encode(),
        "bb": random_text(rng, "ABCDx", 300).encode(),
    }
    texts = [
        f"#a{random_text(rng, 'abcdDéx,7', length)}"
        for length in (0, 1, 3, 8, 20, 254, 255, 256, 700)
    ]
    for row in LanguageModel(samples).predict(table(spark, enumerate(texts))).collect():
        bits = {
            lang: math.log2(len(normalize_letters(sample))) + PHRASE_BITS
            for lang, sample in samples.items()
        }
        text = normalize_letters(row.text.encode())
        costs = {
            lang: count_phrases(normalize_letters(samples[lang]), text)
            * bits[lang]
            / max(bits.values())
            for lang in samples
        }
        assert row.lang_pred == min(costs, key=costs.get)
        assert row.score == pytest.approx(
            1 / sum(math.exp(min(costs.values()) - cost) for cost in costs.values())
        )


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        document_languages(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)


def test_sample_is_bounded_and_invariant_to_partitioning_and_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, lang, rng.choice([20, 900])), lang)
        for i, lang in enumerate(["abc", "xyz"] * 60)
    ]
    docs_df = table(
        spark,
        [*rows, (None, "unlabelled", None), (1, None, "null"), (2, "123", "digits")],
        LABELLED_SCHEMA,
    )
    model = LanguageModel.fit(docs_df, sample_bytes=2_000, max_model_bytes=3_000)
    assert {lang: len(sample) for lang, sample in model.samples.items()} == {
        "abc": 1_500,
        "xyz": 1_500,
    }
    assert (
        LanguageModel.fit(docs_df.union(docs_df).repartition(5), 2_000, 3_000) == model
    )


@pytest.mark.parametrize(
    ("sample_bytes", "expected"), [(2**16, 2**16), (2**17, 2**17), (2**18, 200_000)]
)
def test_short_texts_fill_sample_up_to_byte_limit_or_corpus_size(
    spark, sample_bytes, expected
):
    rng = random.Random(2)
    docs_df = table(
        spark,
        [(i, random_text(rng, "abc", 100), "abc") for i in range(2_000)],
        LABELLED_SCHEMA,
    )
    assert len(LanguageModel.fit(docs_df, sample_bytes).samples["abc"]) == expected


def test_predict_handles_edge_cases_and_ties_without_truncating_long_texts(spark):
    model = LanguageModel(
        {"b": b"one two three", "a": b"one two three", "x": b"xxxxxxxxxxxxx"}
    )
    docs_df = table(
        spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, "one two " * 500 + "x" * 50_000]],
    )
    predictions = {
        row.text: (row.lang_pred, row.score) for row in model.predict(docs_df).collect()
    }
    assert [predictions[text] for text in (None, "", "123 456 !!! ???")] == [
        ("und", 0)
    ] * 3
    assert predictions["one"][0] == "a" and predictions["one"][1] < 0.5
    assert predictions["one two " * 500 + "x" * 50_000] == ("x", 1)
    identified_df = model.keep_identified(docs_df)
    assert identified_df.schema == docs_df.schema
    assert {row.text for row in identified_df.collect()} == {
        text for text, (_, score) in predictions.items() if score >= 0.5
    }


def test_model_fit_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    docs_df = table(spark, [(1, "word"), (2, "42")])
    assert [(row.lang_pred, row.score) for row in model.predict(docs_df).collect()] == [
        ("und", 0)
    ] * 2
    assert [row.doc_id for row in model.keep_identified(docs_df).collect()] == [1]
