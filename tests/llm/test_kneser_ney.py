import math
import random
from collections import Counter, defaultdict

import pytest

from payrisk.llm.kneser_ney import DEFAULT_DISCOUNTS, KneserNeyModel, estimate_discounts
from payrisk.llm.queries import document_perplexities
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words_of


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter()
            for ngram, count in self.counts[n + 1].items():
                self.counts[n][ngram[1:]] += count if ngram[1] == "start" else 1
        self.words = Counter(ngram[-1] for ngram in self.counts[order].elements())
        self.following = defaultdict(list)
        self.discounts = {}
        for n, counts in self.counts.items():
            self.discounts[n] = [
                0,
                *estimate_discounts(
                    *[Counter(counts.values())[k] for k in (1, 2, 3, 4)]
                ),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]].append(count)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [*["start"] * (self.order - 1), *words_of(text), "end"]
        return list(zip(*[tokens[i:] for i in range(self.order)]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        successor_counts = self.following[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        ngram_discount, *discounts = (
            self.discounts[len(ngram)][min(n, 3)] for n in [count, *successor_counts]
        )
        return (
            (count - ngram_discount + sum(discounts) * backoff_prob)
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )


def make_zipf_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))
        for _ in range(n_texts)
    ]


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(9, 1, 50, 1)
        == DEFAULT_DISCOUNTS
    )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(2, 2**20), (3, 4_000), (4, 20_000)]
)
def test_scores_match_reference_implementation(spark, order, shard_bytes):
    train_texts = [*make_zipf_texts(0, 300), *EDGE_CASE_TEXTS[::2] * 2]
    reference = ReferenceKneserNey(train_texts, order)
    model = KneserNeyModel.fit(
        table(spark, [(None, text) for text in train_texts]),
        order,
        shard_bytes=shard_bytes,
    )
    assert (model.n_tokens, model.n_words) == (
        reference.words.total(),
        len(reference.words),
    )
    assert model.discounts[-1] != DEFAULT_DISCOUNTS
    docs_df = table(
        spark, enumerate([*train_texts[:20], *make_zipf_texts(1, 40), *EDGE_CASE_TEXTS])
    )
    rows = model.score(docs_df).collect()
    assert sorted(model.score(docs_df, max_mapped_bytes=0).collect()) == sorted(rows)
    assert len(rows) == 60 + len(EDGE_CASE_TEXTS)
    for row in rows:
        ngrams = reference.ngrams(row.text)
        counts = [reference.words[ngram[-1]] for ngram in ngrams]
        assert (row.n_tokens, row.n_known) == (len(ngrams), sum(map(bool, counts)))
        assert row.score == pytest.approx(
            sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        )
        unigram_score = sum(
            math.log10((count + 1) / (model.n_tokens + model.n_words + 1))
            for count in counts
        )
        assert row.base_score == pytest.approx(unigram_score)
    for context in [("start",) * (order - 1), (b"w1",) * (order - 1)]:
        assert sum(
            reference.probability((*context, word)) for word in [*reference.words, "?"]
        ) == pytest.approx(1)


def test_model_fit_on_empty_corpus_saves_loads_and_scores(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    model = KneserNeyModel.fit(table(spark, []), folder=model_dir)
    assert KneserNeyModel.load(spark, model_dir) == model
    assert model.score(table(spark, [(1, "a b")])).select(
        "n_tokens", "n_known", "score"
    ).collect() == [(3, 0, 0)]
    with pytest.raises(FileExistsError):
        KneserNeyModel.fit(table(spark, []), folder=model_dir)


def test_held_out_score_is_above_unigram_baseline_and_below_training_score(
    spark, medium_dir
):
    totals_df = (
        document_perplexities(spark, medium_dir)
        .groupBy("held_out", "train_tokens")
        .sum()
        .orderBy("held_out")
    )
    training, held_out = totals_df.collect()
    assert (
        training["sum(n_tokens)"] == training["sum(n_known)"] == training.train_tokens
    )
    assert held_out["sum(score)"] > held_out["sum(base_score)"]
    assert (
        held_out["sum(score)"] / held_out["sum(n_tokens)"]
        < training["sum(score)"] / training["sum(n_tokens)"]
    )
