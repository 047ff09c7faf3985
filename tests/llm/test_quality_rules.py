"""Test quality metrics against plain Python and the isolation forest on held-out labels. Junk texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tellerlake.llm.corpus import read_table
from tellerlake.llm.isolation_forest import IsolationForest
from tellerlake.llm.quality_rules import (
    find_best_threshold,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpora import collect_by_id, documents, generate_prose, words
from tests.support import assert_same_rows, make_df

LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_metrics_and_base_rules_match_reference_without_labels(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a b c d",
        "e a b c d e",
        "😀 é\u00a0é\x1c <#> a&b\x0bc\r\nx\nx\nx \n\nx",
        "no " * 6,
        *(" ".join(map(str, range(count))) for count in (9, 10)),
        *(
            repeat_template.format(" ".join(map(str, range(count))))
            for count in (39, 40)
        ),
        generate_prose(1, 200_000),
    ]
    evaluated = evaluate_quality(
        documents(spark, texts, partitions=1), make_df(spark, LABEL_SCHEMA, [])
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert_same_rows(
        evaluated.select(columns),
        [(i, *reference_quality_metrics(text)) for i, text in enumerate(texts)],
    )


def test_drops_junk_types_absent_from_labels(spark):
    clean = [generate_prose(seed, 60 + seed) for seed in range(150)]
    labelled_junk = [" | ".join(words(seed, 80)) for seed in range(10)]
    unlabelled_junk = ["!! ".join(words(seed, 80)).upper() for seed in range(10)]
    docs = documents(spark, clean + labelled_junk + unlabelled_junk)
    labels = (
        [(i, 1) for i in range(100)]
        + [(i, 0) for i in range(150, 160)]
        + [(None, 0), (5, None), (150, 1)]
    )
    assert set(
        collect_by_id(drop_low_quality(docs, make_df(spark, LABEL_SCHEMA, labels)))
    ) == set(range(150))


def test_isolation_forest_agrees_with_held_out_labels(spark, small_corpus):
    labels = read_table(spark, small_corpus, "labels")
    evaluated = evaluate_quality(
        read_table(spark, small_corpus, "documents"), labels.filter("doc_id % 2 = 0")
    )
    held_out = evaluated.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_outliers_score_higher_even_on_constant_feature():
    normal = np.column_stack([np.random.default_rng(1).normal(size=500), np.zeros(500)])
    centre, edge, far, off_constant = IsolationForest.fit(normal).scores(
        np.array([[0, 0], [2, 0], [50, 0], [0, 1.0]])
    )
    assert centre < edge < min(far, off_constant)


def test_threshold_calibration_prioritizes_keeping_good_documents():
    assert (
        find_best_threshold(
            bad=np.array([0, 0, 0, 0, 9]), good=np.array([50, 50, 0, 0, 0])
        )
        == 2
    )
    assert (
        find_best_threshold(bad=np.array([0, 900, 9]), good=np.array([95, 5, 0])) == 1
    )
