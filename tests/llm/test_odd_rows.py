"""Test how each operator handles nulls, duplicate rows and IDs, conflicting column names and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tellerlake.llm.exact_dedup import exact_duplicate_groups
from tellerlake.llm.line_dedup import remove_boilerplate
from tellerlake.llm.mixing import compute_damped_weights, schedule_sources
from tellerlake.llm.near_dedup import near_duplicate_classes
from tellerlake.llm.perplexity_filter import evaluate_perplexity
from tellerlake.llm.quality_rules import evaluate_quality
from tellerlake.llm.secret_scan import find_secrets
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

# The secret is a fake test value.
REPEATED = generate_prose(1)
OTHER = generate_prose(2) + " token=abcdefgh"
NAMELESS = generate_prose(3)
LONG = generate_prose(4, 60_000)
ROWS = [
    (1, REPEATED, "en", "a"),
    (1, REPEATED, "en", "a"),
    (1, OTHER, None, None),
    (None, REPEATED, "en", "b"),
    (None, NAMELESS, None, "b"),
    (None, None, None, None),
    (7, "", "en", "a"),
    (8, LONG, "en", "b"),
]
DEDUPLICATED_ROWS = [ROWS[i] for i in (0, 2, 4, 6, 7)]
# (document ID, retained document ID, group size, whether the row is retained)
EXPECTED_GROUPS = [
    (1, 1, 3, True),
    (1, 1, 3, False),
    (None, 1, 3, False),
    (1, 1, 1, True),
    (None, None, 1, True),
    (None, 7, 2, False),
    (7, 7, 2, True),
    (8, 8, 1, True),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def labels(spark):
    return with_conflicting_columns(
        make_df(
            spark, "doc_id long, quality int", [(8, 1), (8, 1), (None, 1), (7, None)]
        )
    )


@pytest.fixture(scope="module")
def data_dir(labels, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("labelled")
    labels.write.parquet(str(directory / "labels.parquet"))
    return str(directory)


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def rows(request):
    return request.param


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(make_documents_df(spark, rows, partitions=2))


def test_secrets_are_reported_per_row(docs, rows):
    span_counts = find_secrets(docs).selectExpr("doc_id", "size(spans)")
    assert_same_rows(
        span_counts, [(doc_id, int(text == OTHER)) for doc_id, text, *_ in rows]
    )


@pytest.mark.parametrize(
    "group",
    [lambda docs: exact_duplicate_groups(docs).drop("digest"), near_duplicate_classes],
)
def test_keeps_exactly_one_row_per_duplicate_group(docs, rows, group):
    assert_same_rows(group(docs), rows and EXPECTED_GROUPS)


def test_single_positive_example_falls_back_to_base_rules(docs, rows, labels):
    evaluated = evaluate_quality(docs, labels).select("doc_id", "kept")
    assert_same_rows(evaluated, [(doc_id, bool(text)) for doc_id, text, *_ in rows])


def test_every_row_gets_unique_mixture_position(docs, rows):
    scheduled = schedule_sources(docs, compute_damped_weights(docs)).toArrow()
    assert_same_rows(
        scheduled.select(["doc_id", "source", "selected"]),
        [(row[0], row[3], True) for row in rows],
    )
    assert len(set(scheduled["position"].to_pylist())) == len(rows)


def test_boilerplate_removal_is_consistent_across_duplicate_rows(docs, rows):
    cleaned = remove_boilerplate(docs, min_sites=2).drop("n_lines", "n_removed_lines")
    assert_same_rows(
        cleaned,
        [
            (
                row[0],
                "" if row[1] == REPEATED else row[1],
                *row[2:],
                *CONFLICTING_COLUMNS,
            )
            for row in rows
        ],
    )


@pytest.mark.parametrize("trusted", ["quality = 1", "false"])
def test_rows_with_same_id_have_same_perplexity(docs, rows, labels, trusted):
    evaluated = evaluate_perplexity(docs, labels.filter(trusted), passes=1).toArrow()
    assert_same_rows(
        evaluated.select(["doc_id", "lang", "kept"]),
        [(row[0], row[2], True) for row in rows],
    )
    assert len(
        {row["perplexity"] for row in evaluated.to_pylist() if row["doc_id"] == 1}
    ) == bool(rows)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [row for row in ROWS if row[1]]),
        ("exact_dedup", DEDUPLICATED_ROWS),
        ("near_dedup", DEDUPLICATED_ROWS),
        ("mix", ROWS),
    ],
)
def test_stage_preserves_schema_and_row_values(
    spark, docs, rows, data_dir, stage, kept
):
    result = STAGES[stage](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in rows and kept])


@pytest.mark.parametrize("stage", ["exact_dedup", "near_dedup"])
def test_saturated_bloom_filter_does_not_change_results(
    spark, docs, rows, data_dir, stage, monkeypatch
):
    monkeypatch.setattr(
        f"tellerlake.llm.{stage}.sift", lambda docs, key, keys: (docs.limit(0), docs)
    )
    assert_same_rows(
        STAGES[stage](spark, docs, data_dir),
        [(*row, *CONFLICTING_COLUMNS) for row in rows and DEDUPLICATED_ROWS],
    )


def test_every_row_is_tokenized(spark, docs, rows, data_dir):
    encoded = STAGES["tokenize"](spark, docs, data_dir)
    checks = encoded.selectExpr("doc_id", "n_pieces > 0", "has_parity AND round_trips")
    assert_same_rows(checks, [(doc_id, bool(text), True) for doc_id, text, *_ in rows])
