from __future__ import annotations

from tellerlake.llm.jobs import documents_without_boilerplate
from tellerlake.llm.line_dedup import (
    find_boilerplate_lines,
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
)
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, run_spec


def test_job_matches_spec(spark, small_corpus):
    expected = run_spec("documents_without_boilerplate", small_corpus)
    assert_same_rows(documents_without_boilerplate(spark, small_corpus), expected)
    assert any(expected["n_removed_lines"].to_pylist())


def test_boilerplate_threshold_counts_distinct_sites(spark):
    cases = {
        "menu\nlocal\n\nown\n menu\r": ("a", "local\n\nown", 5, 2),
        "local\nlocal\n\nlocal": ("a", "local\nlocal\n\nlocal", 4, 0),
        "menu": ("b", "", 1, 1),
        "local\n\nMenu": ("b", "local\n\nMenu", 3, 0),
        "\nmenu\n": (None, "\n", 3, 1),
        "": ("c", "", 0, 0),
        None: ("c", None, 0, 0),
        "menu\nx\n" * 50_000: ("a", "x\n" * 50_000, 100_001, 50_000),
    }
    docs = make_documents_df(
        spark,
        [
            (doc_id, text, None, site)
            for doc_id, (text, (site, *_)) in enumerate(cases.items())
        ],
    )
    cleaned_df = remove_boilerplate(docs.withColumn("n_lines", docs.lang), min_sites=3)
    assert_same_rows(
        cleaned_df.select("source", "text", "n_lines", "n_removed_lines"),
        cases.values(),
    )


def test_site_counts_near_threshold_are_exact_with_merged_sketches(spark):
    site_counts = [*range(990, 1010), 3000]
    line_exprs = ", ".join(
        f"if(id < {site_count}, 'on {site_count} sites', NULL)"
        for site_count in site_counts
    )
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        f"concat_ws('\\n', {line_exprs}) AS text",
        "string(id) AS source",
    )
    sketches = merge_sketches(
        build_site_sketches(docs.filter("doc_id < 700")),
        build_site_sketches(docs.filter("doc_id >= 700")),
    )
    actual = sorted(
        find_boilerplate_lines(docs, min_sites=1000, sketches=sketches)
        .drop("line_hash")
        .collect()
    )
    assert [tuple(row) for row in actual[:-1]] == [
        (site_count, site_count, True) for site_count in range(1000, 1010)
    ]
    assert not actual[-1].exact and abs(actual[-1].sites - 3000) < 300
