"""Test that the trigram-indexed secret scan matches a full regex scan. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm.jobs import document_secrets
from tellerlake.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidates,
    find_secrets,
    build_trigram_index,
)
from tellerlake.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tests.llm.corpora import collect_by_id, documents, generate_prose

HEX = "0123456789abcdef" * 2
TEXTS = [
    None,
    "",
    "ab",
    generate_prose(1),
    f'😀é token = "{HEX}" and\nPassWord:hunter2!',
    "api_key=AKIA" + "X" * 16 + " AKIA" + "X" * 15,
    "token=token = abcdefgh",
    "secret: short APIKEY':  'abc/def+1=",
    f"{HEX[:23]} {HEX[:24]}G{HEX}",
    "İİİ paſſword=abcdefgh to\u212aen=abcdefgh passwd=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "ghp_"
    + "x" * 36
    + " xoxb-0000000000-x https://user:made-up@host.example/ sk_live_"
    + "x" * 16,
    "eyJxxxxxxxx.eyJyyyyyyyy.zzz",
    f"é {HEX}" * 20_000,
    generate_prose(2, 200_000) + " secret=at_the_very_end",
]


def reference_scan(text: str | None, rules=RULES) -> list[dict]:
    spans = [
        (match.start(), rule_index, match.end(), rule.kind, match.start(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"start": start, "end": end, "kind": kind, "secret_start": pos}
        for start, _, end, kind, pos in sorted(spans)
    ]


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_spans_match_full_scan(spark):
    rows = collect_by_id(find_secrets(documents(spark, TEXTS)))
    assert [rows[i]["spans"] for i in range(len(TEXTS))] == [
        reference_scan(text) for text in TEXTS
    ]
    assert {span["kind"] for row in rows.values() for span in row["spans"]} == {
        rule.kind for rule in RULES
    }


def test_report_counts_and_hashes_base_spans(spark, tmp_path):
    documents(spark, [None, TEXTS[4], TEXTS[12]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_by_id(document_secrets(spark, str(tmp_path)))
    base_spans = "assign:3:44,hex:12:44,assign:50:66"
    empty_digest = hashlib.sha256(b"").hexdigest()
    assert list(report[0].values()) == [0, 0, 0, 0, empty_digest, ""]
    assert list(report[1].values()) == [
        1,
        2,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        base_spans,
    ]
    assert list(report[2].values()) == [2, 0, 0, 0, empty_digest, "web_token:0:27"]


def test_span_includes_key_name_and_secret_offset(spark):
    text = TEXTS[4]
    span = collect_by_id(find_secrets(documents(spark, [text])))[0]["spans"][-1]
    assert [text[span[field] : span["end"]] for field in ("start", "secret_start")] == [
        "PassWord:hunter2",
        "hunter2",
    ]


def test_corpus_report_matches_full_scan(spark, small_corpus):
    expected = {
        row["doc_id"]: ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in reference_scan(row["text"])
        )
        for row in pq.read_table(f"{small_corpus}/documents.parquet").to_pylist()
    }
    assert any(expected.values())
    assert (
        dict(document_secrets(spark, small_corpus).select("doc_id", "spans").collect())
        == expected
    )


def test_candidates_must_contain_all_trigrams_of_an_alternative(spark):
    index = build_trigram_index(
        documents(spark, ["a TOKEN", "tok ken", "oke tok ken", "secre", "secret"])
    )
    candidates = find_candidates(index, {7: build_trigram_query("(?i)token|secret")})
    assert sorted(row.key.doc_id for row in candidates.collect()) == [0, 2, 4]


def test_stored_index_determines_candidate_documents(spark, tmp_path):
    docs = documents(spark, ["token=abcdefgh", f"token=abcdefgh {HEX}"])
    build_trigram_index(docs.filter("doc_id = 0")).write.parquet(
        str(tmp_path / "index")
    )
    rows = collect_by_id(
        find_secrets(docs, index=spark.read.parquet(str(tmp_path / "index")))
    )
    assert [[span["kind"] for span in rows[i]["spans"]] for i in (0, 1)] == [
        ["assign"],
        ["hex"],
    ]


def test_rules_without_trigrams_need_no_index(spark):
    rules = [SecretRule("pin", r"\b[0-9]{4}\b")]
    assert collect_by_id(find_secrets(documents(spark, ["pin 1234"]), rules))[0][
        "spans"
    ] == reference_scan("pin 1234", rules)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab|token", "(token)?x", r"\p{Lu}token", "[a&&b]token", "é+"],
)
def test_patterns_without_required_trigrams_yield_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        "ab[cd]e?f(gh|ijk)+l{2,3}",
        "(abc|d.e)fgh[^h]ijk*",
        "(?i)Key_?(id)?=[0-3]{2}",
        "abc(?!d)é?efg",
        RULES[0].pattern,
    ],
)
@settings(max_examples=60, deadline=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert query != MATCH_ALL and not matches_query(query, "something else")
    assert matches_query(query, data.draw(st.from_regex(re.compile(pattern, re.ASCII))))
