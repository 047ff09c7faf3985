"""Secret scanning backed by a trigram inverted index, using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query and evaluated against each document's postings. The regex
then runs only on the candidate documents. Rules with no required trigrams fall back to a full scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import let, coalesce_empty, row_key
from tellerlake.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tellerlake.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule based on the leftmost non-overlapping matches of a Java regex.

    The secret is the whole match by default, or capture group `group`, which must end where the match ends. Matches
    whose secret is shorter than `min_length` characters are dropped, and scanning resumes after them.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential keywords, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of other widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1, min_length=3),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per distinct `trigram` (3 bytes of lowercased text) and document `key`.

    A scan's trigram filter is pushed down to trigram extraction, so only the requested postings are shuffled. For
    repeated scans, store the index sorted by `trigram` to enable row group pruning.
    """
    texts_df = docs.select(
        row_key(), F.lower(coalesce_empty("text")).cast("binary").alias("bytes")
    )
    positions_df = texts_df.selectExpr(
        "key", "bytes", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS start"
    )
    return positions_df.selectExpr(
        "substring(bytes, start, 3) AS trigram", "key"
    ).distinct()


def find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return the `key` of each document that matches any query, with the matching query ids in `satisfied`."""
    query_trigrams = sorted(
        trigram.encode() for query in queries.values() for trigram in query.trigrams()
    )
    postings_df = index.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams_df = postings_df.groupBy("key").agg(
        F.collect_set(F.col("trigram").cast("string")).alias("held")
    )
    matched_ids = (
        F.when(
            query.condition(lambda trigram: F.array_contains("held", trigram)), query_id
        )
        for query_id, query in queries.items()
    )
    return doc_trigrams_df.select(
        "key", F.array_compact(F.array(*matched_ids)).alias("satisfied")
    ).filter("size(satisfied) > 0")


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and the secret `spans` (`start`, `end`, `kind`, `secret_start`) for each row of `docs`.

    A span covers a whole match, such as a keyword and its value. The part to mask runs from `secret_start` to `end`.
    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start and then by rule,
    and spans from different rules may overlap. `index` is an optional precomputed `build_trigram_index` result for
    the same documents.

    Texts are scanned in full, and null or empty texts have no spans. Rows with null or duplicate ids are scanned
    independently. Empty input gives an empty result.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    texts_df = docs.select(row_key(), coalesce_empty("text"))
    if indexed_queries:
        candidates_df = find_candidates(
            build_trigram_index(docs) if index is None else index, indexed_queries
        )
        texts_df = texts_df.join(
            materialize(candidates_df, "secret-candidates"), "key", "left"
        )

    spans_by_rule = (
        F.when(
            (
                F.array_contains("satisfied", rule_id)
                if rule_id in indexed_queries
                else F.lit(True)
            ),
            _find_spans(rule, rule_id),
        )
        for rule_id, rule in enumerate(rules)
    )
    spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    return texts_df.select(
        "key.doc_id",
        F.transform(spans, lambda span: span.dropFields("rule")).alias("spans"),
    )


def _find_spans(rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's spans in `text`, or null if the pattern does not match.

    End offsets are prefix sums of the length of each match plus the unmatched text before it.
    """
    pattern = F.lit(rule.pattern)

    def build_span(end: Column, match: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return F.struct(
            start,
            F.lit(rule_id).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    def add_secret_start(span: Column, secret: Column) -> Column:
        return span.withField("secret_start", span.end - F.length(secret))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = (
            F.regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        spans = F.zip_with(
            F.zip_with(ends, matches, build_span), secrets, add_secret_start
        )
        valid_spans = F.filter(
            spans, lambda span: span.end - span.secret_start >= rule.min_length
        )
        return F.when(F.size(matches) > 0, valid_spans)

    return let(F.regexp_extract_all("text", pattern, 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending sums one by one would be quadratic in match count."""

    def add_shifted(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda value, i: value + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            add_shifted,
        )

    return let(values, scan)
