"""Test near-duplicate clustering against brute-force pairwise edit distance."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm.near_dedup import near_duplicate_classes
from tellerlake.llm.order_minhash import (
    OrderMinHash,
    label_occurrences,
    within_edit_distance,
)
from tellerlake.llm.words import split_words
from tests.llm.corpora import documents, words
from tests.support import assert_same_rows

MINHASH = OrderMinHash()


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    kmers = [
        [tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))]
        for tokens in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(kmers), 2):
        if cluster_ids[a] != cluster_ids[b] and set(left) & set(right):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
    return [
        (i, cluster_id, cluster_ids.count(cluster_id), i == cluster_id)
        for i, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(tokens: list[str], seed: int, num_edits: int) -> list[str]:
    rng, tokens = random.Random(seed), list(tokens)
    for i in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [
            f"new{seed}-{i}"
        ] * rng.randint(0, 1)
    return tokens


def kmers_of(tokens: list[str]) -> np.ndarray:
    return MINHASH.kmers(split_words(pa.array([" ".join(tokens)])).hashes)


def test_clusters_match_brute_force(spark, like_a_cluster):
    base_text = words(1, 80)
    passage = words(2, 50)
    chain = words(3, 160)
    halves = words(4, 100)
    texts = [apply_random_edits(base_text, seed, seed % 7) for seed in range(60)]
    texts += [
        [*words(seed, seed % 9), *passage, *words(-seed, seed % 14)]
        for seed in range(100, 150)
    ]
    texts += [chain[start : start + 70] for start in range(0, 90, 6)]
    texts += [halves, halves[50:] + halves[:50], [word.upper() for word in halves]]
    texts += [["again"] * count for count in (30, 34, 80)] + [
        ["a"],
        ["a"],
        ["a", "b"],
        ["b", "a"],
        [],
    ]
    texts = [
        " ".join(text) for text in texts + [words(seed, 40) for seed in range(200, 220)]
    ]
    assert_same_rows(
        near_duplicate_classes(documents(spark, texts)), brute_force_clusters(texts)
    )


def test_finds_near_duplicates_in_bucket_of_unrelated_texts(spark):
    """With a single one-k-mer sketch, pairs collide only in a bucket whose representative matches none of them."""
    minhash = OrderMinHash(kmers_per_sketch=1, sketch_count=1)
    passage = min(
        (words(seed, 5) for seed in range(3000)),
        key=lambda x: (kmers_of(x) * minhash._permutations)[0],
    )
    bodies = [[*passage, *words(f"body{seed}", 60)] for seed in range(8)]
    texts = [text for body in bodies for text in (body, [*body, "more"])]
    assert len({minhash.sketches(kmers_of(text))[0] for text in texts}) <= 2
    texts = [" ".join(text) for text in texts]
    assert_same_rows(
        near_duplicate_classes(documents(spark, texts), minhash),
        brute_force_clusters(texts),
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=25)
)
def test_banded_edit_distance_matches_reference(left, right):
    distance = edit_distance(left, right)
    assert all(
        within_edit_distance(left, right, limit) == (distance <= limit)
        for limit in range(27)
    )


def test_similarity_threshold_is_inclusive():
    text = words(5, 104)
    assert MINHASH.are_similar(kmers_of(text), kmers_of(text[:84]))
    assert not MINHASH.are_similar(kmers_of(text), kmers_of(text[:83]))


def test_long_texts_are_compared_without_truncation():
    text = words(6, 200_000)
    assert MINHASH.are_similar(
        kmers_of(text), kmers_of(apply_random_edits(text, 1, 50))
    )
    assert not MINHASH.are_similar(
        kmers_of(text), kmers_of(text[:150_000] + words(7, 50_000))
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    kmers = kmers_of(words(8, 300))
    assert not (MINHASH.sketches(kmers) == MINHASH.sketches(kmers[::-1])).any()
    assert len(set(label_occurrences(np.tile(kmers, 3)))) == 3 * len(kmers)


@given(
    st.lists(
        st.text(st.sampled_from(list("abé\0\x1c\xa0 \t\n\x0b\x0c\r")), max_size=40),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_words(pa.array(texts))
    expected = [text.encode().split() for text in texts]
    assert [len(hashes) for hashes in actual.by_text()] == [
        len(tokens) for tokens in expected
    ]
    all_words = [word for tokens in expected for word in tokens]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )
