import random

import pytest

import corpus_pipeline
from payrisk.llm import queries
from payrisk.operators.small import create_local_df
from payrisk.sources.scratch import store
from tests.llm.corpora import apply_random_edits, random_words, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": "vec_id long, embedding array<float>",
    }.items():
        create_local_df(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    base_words = random_words(rng, 300)
    unique_words = random_words(rng, 200)
    texts = {
        1: " ".join(base_words),
        2: "12 34",
        3: None,
        4: "",
        5: "\n".join(base_words),
        6: " ".join(apply_random_edits(rng, base_words, 2)),
        7: " ".join(base_words[100:160] + unique_words),
        8: " ".join(random_words(rng, 1_500)),
        None: " ".join(random_words(rng, 40)),
    }
    rows = [
        (doc_id, text, "xx" if doc_id == 1 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = table(spark, rows + rows[:1], DOCUMENTS_SCHEMA)
    expected_ids_by_stage = [
        [None, 1, 1, 5, 6, 7, 8],
        [None, 1, 6, 7, 8],
        [None, 1, 7, 8],
        [None, 1, 7, 8],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs_df = store(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert [
            row.doc_id for row in docs_df.orderBy("doc_id").collect()
        ] == expected_ids
    assert docs_df.where("doc_id = 7").select("text", "n_chars").first() == (
        " ".join(unique_words),
        len(" ".join(unique_words)),
    )
    segments = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert {segment.doc_id for segment in segments} == {None, 1, 7, 8}
