"""Test the sharded Kneser-Ney model against a reference implementation and the filter against held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tellerlake.llm.corpus import read_table
from tellerlake.llm.kneser_ney import ID_COUNT, KneserNey, estimate_discounts
from tellerlake.llm.perplexity_filter import (
    MIN_HELD_OUT,
    PERPLEXITY_STEP,
    evaluate_perplexity,
)
from tellerlake.sources.scratch import workspace
from tests.llm.corpora import collect_by_id, make_documents_df, documents, words
from tests.support import make_df


def trigrams_of(text: str) -> list[tuple]:
    padded = ["<start>", "<start>", *text.split(), "<end>"]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceTrigramModel:
    def __init__(self, texts: list[str]):
        counts = {
            3: Counter(trigram for text in texts for trigram in trigrams_of(text))
        }
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order, ngram_counts in counts.items():
            count_freq = Counter(ngram_counts.values())
            scale = count_freq[1] / (count_freq[1] + 2 * count_freq[2])
            self.discounts[order] = [
                0,
                *(
                    k - (k + 1) * scale * count_freq[k + 1] / count_freq[k]
                    for k in (1, 2, 3)
                ),
            ]
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / ID_COUNT
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return self.probability(ngram[1:])
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in followers.values())
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(followers.values())

    def perplexity(self, text: str) -> float:
        losses = [-math.log(self.probability(trigram)) for trigram in trigrams_of(text)]
        return math.exp(sum(losses) / len(losses))


@pytest.mark.parametrize(
    ("words_per_shard", "passes"),
    [(10**7, 1), (2_000, 3)],
    ids=["one shard", "split words"],
)
def test_perplexities_match_reference_model(spark, words_per_shard, passes):
    rng = random.Random(1)
    long_tail = " ".join(str(int(rng.paretovariate(0.5))) for _ in range(8_000))
    train_texts = [" of the ".join(words(seed, 30)) for seed in range(100)] + [
        long_tail,
        "",
    ]
    texts = [
        train_texts[0],
        " ".join(words("new", 200)),
        "",
        "of",
        "quite unknown words of the ta",
        "of the " * 100,
    ]
    with workspace(spark, "model") as store:
        model = KneserNey.train(documents(spark, train_texts), store, words_per_shard)
        eval_docs = documents(spark, texts).withColumnRenamed("doc_id", "ticket")
        scores = dict(model.perplexities(eval_docs, store, passes).collect())
    reference = ReferenceTrigramModel(train_texts)
    assert scores == pytest.approx(
        {i: reference.perplexity(text) for i, text in enumerate(texts)}, rel=1e-5
    )


@pytest.mark.parametrize(("own_ids", "words_per_shard"), [(0, 10**7), (40, 50_000)])
def test_words_outside_broadcast_vocabulary_keep_separate_counts(
    spark, monkeypatch, own_ids, words_per_shard
):
    monkeypatch.setattr("tellerlake.llm.kneser_ney.OWN_IDS", own_ids)
    rng = random.Random(2)
    long_tail = [str(int(rng.paretovariate(0.2))) for _ in range(4_000)]
    train_texts = [" of the ".join(words(seed, 30)) for seed in range(100)] + [
        " ".join(long_tail)
    ]
    # The junk text is synthetic test data.
    junk = " ".join(f"junk{i}" for i in range(3_000))
    texts = [
        train_texts[0],
        train_texts[-1],
        " ".join(reversed(long_tail)),
        junk,
        "",
        "of junk1 the 7 7",
    ]
    with workspace(spark, "model") as store:
        model = KneserNey.train(documents(spark, train_texts), store, words_per_shard)
        eval_docs = documents(spark, texts).withColumnRenamed("doc_id", "ticket")
        scores = dict(model.perplexities(eval_docs, store, passes=1).collect())
    reference = ReferenceTrigramModel(train_texts)
    assert scores == pytest.approx(
        {i: reference.perplexity(text) for i, text in enumerate(texts)}, rel=1e-5
    )


def test_sparse_counts_fall_back_to_default_discounts():
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(1, 1, 50, 1)
        == (0, 0.5, 1, 1.5)
    )


def test_threshold_is_per_language_quantile_of_held_out_perplexity(spark):
    plain = [(i, " ".join(words(i, 60)), "plain", None) for i in range(300)]
    varied = [
        (i, " ".join(map("-".join, zip(words(i, 60), words(-i, 60)))), None, None)
        for i in range(300, 600)
    ]
    docs = make_documents_df(
        spark, [*plain, *varied, (600, varied[0][1].upper(), "plain", None)]
    )
    rows = collect_by_id(
        evaluate_perplexity(
            docs, make_df(spark, "doc_id long", zip(range(600))), quantile=0.9, passes=1
        )
    )
    for lang in ("plain", None):
        lang_rows = [row for row in rows.values() if row["lang"] == lang]
        held_out = sorted(
            row["perplexity"] for row in lang_rows if row["role"] == "held_out"
        )
        (threshold,) = {row["threshold"] for row in lang_rows}
        assert (
            0
            <= math.log(threshold / held_out[math.ceil(0.9 * len(held_out)) - 1])
            < PERPLEXITY_STEP
        )
        assert all(row["kept"] == (row["perplexity"] <= threshold) for row in lang_rows)
    assert rows[300]["threshold"] > 10 * rows[0]["threshold"]
    assert (rows[600]["kept"], rows[600]["percentile"], rows[600]["role"]) == (
        False,
        1,
        None,
    )


def test_junk_is_rejected_in_languages_with_little_or_no_trusted_text(spark):
    trusted = [
        (i, " ".join(words(i, 60)), "common" if i < 300 else "rare", None)
        for i in range(340)
    ]
    unlabelled = [(i, " ".join(words(i, 60)), None, None) for i in range(340, 360)]
    # The junk text is synthetic test data.
    junk = [
        (i, " ".join(words(i, 60)).upper(), "rare" if i % 2 else None, None)
        for i in range(360, 420)
    ]
    docs = make_documents_df(spark, [*trusted, *unlabelled, *junk])
    rows = collect_by_id(
        evaluate_perplexity(
            docs, make_df(spark, "doc_id long", zip(range(340))), passes=1
        )
    )
    assert (
        0 < sum(rows[i]["role"] == "held_out" for i in range(300, 340)) < MIN_HELD_OUT
    )
    assert not any(rows[i]["kept"] for i in range(360, 420))
    assert sum(rows[i]["kept"] for i in range(300, 360)) >= 54


def test_filter_agrees_with_held_out_labels(spark, test_data):
    docs, labels = (
        read_table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    evaluated = evaluate_perplexity(
        docs, labels.filter("quality = 1 AND doc_id % 4 != 0"), passes=1
    )
    held_out = evaluated.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.5
