from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tellerlake.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_hot_digest_survivors,
    misra_gries,
)
from tellerlake.llm.jobs import exact_duplicates
from tests.llm.corpora import documents
from tests.support import assert_same_rows, run_spec


def test_job_matches_spec(spark, small_corpus):
    assert_same_rows(
        exact_duplicates(spark, small_corpus),
        run_spec("exact_duplicates", small_corpus),
    )


@pytest.mark.parametrize(
    "heavy_share", [1, 4, 1000], ids=["none heavy", "one heavy", "all heavy"]
)
def test_duplicate_groups_are_independent_of_hot_digest_threshold(spark, heavy_share):
    texts = [
        None,
        "a b",
        "",
        "a\t\r\n b",
        " a b",
        "A b",
        "a\u00a0b",
        "a\x0bb",
        *["hot"] * 40,
    ]
    docs = documents(spark, texts)
    keep_ids = [0, 1, 0, 1, 4, 5, 6, 1, *[8] * 40]
    expected = [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    assert_same_rows(exact_duplicate_groups(docs, heavy_share).drop("digest"), expected)
    assert_same_rows(
        drop_exact_duplicates(docs, heavy_share),
        docs.filter(docs.doc_id.isin(keep_ids)),
    )


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(1)
    digests = [str(int(rng.paretovariate(0.4))).encode() for _ in range(5000)]
    batches = (
        pa.record_batch({"digest": digests[start : start + 300]})
        for start in range(0, len(digests), 300)
    )
    summary = {
        row["digest"]: row["count"]
        for batch in misra_gries(batches, 20)
        for row in batch.to_pylist()
    }
    assert len(summary) <= 20
    assert all(
        0 <= count - summary.get(digest, 0) <= 5000 / 21
        for digest, count in Counter(digests).items()
    )


def test_selects_survivors_only_for_verified_hot_digests(spark):
    digest_expr = "binary(CASE WHEN id % 3 = 1 THEN 'third' WHEN id % 12 = 0 THEN 'twelfth' ELSE string(id) END) AS digest"
    digests = spark.range(0, 1200, 1, 7).selectExpr("id", digest_expr, "id AS row")
    assert_same_rows(
        find_hot_digest_survivors(digests, heavy_share=10), [(b"third", 1, 1, 400)]
    )
