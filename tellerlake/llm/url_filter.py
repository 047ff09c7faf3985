"""URL filtering against allow/block rules and blocklists that are too large to broadcast.

Rules and blocklisted URLs are merged into one lookup table, and each page generates a few candidate keys. A blocked
Bloom filter drops nearly all non-matching keys before any shuffle, and a hash join removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from tellerlake.llm.corpus import coalesce_empty
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import materialize

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Hosts cannot contain this character, so blocklist keys never collide with rule keys.
_BLOCKLIST_MARKER = "#"

# Practical limits of DNS names and URLs. They bound the (label count, path length) pairs collected to the driver.
MAX_RULE_LABELS = 127
MAX_RULE_PATH = 2_048


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(url, _URL_PARTS, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, userinfo, default port, `www.`, fragment, tracking parameters, and duplicate or trailing
    slashes. The host is lowercased and the query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    params = F.split(F.regexp_extract(url, _URL_PARTS, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` for each row of `pages`.

    `rules` has `host`, `path` and `verdict` ("allow" or "block"). A rule matches URLs on its host or any subdomain by
    path prefix. The longest matching rule takes precedence, and ties resolve to "block". If no rule matches, a page
    is blocked when `blocked_urls` has a `url` with the same canonical form, and allowed otherwise.

    A null URL, or one without "://", has an empty host and path and is allowed. Duplicate rows and null ids are
    evaluated normally. Rules and blocklist entries without a host are ignored, and a null rule path is treated as
    empty. Any input may be empty.
    """
    rules = _validate_rules(rules)
    blocklist_df = blocked_urls.select(
        F.concat(F.lit(_BLOCKLIST_MARKER), canonical_url(F.col("url"))).alias("entry"),
        F.lit("block"),
    )
    lookup_df = (
        rules.select(F.concat("host", "path").alias("entry"), "verdict")
        .union(blocklist_df)
        .dropna()
    )
    lookup_df = materialize(
        lookup_df.groupBy("entry").agg(F.max("verdict").alias("verdict")), "url-list"
    )
    bloom = BlockedBloomFilter.build(lookup_df.select("entry"), max_filter_bytes)

    url = coalesce_empty("url")
    url_columns = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    urls_df = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("row"), "page_id", *url_columns
        ),
        "urls",
    )

    candidates_df = urls_df.select(
        "row", F.explode(_candidate_lookup_keys(rules)).alias("entry")
    )
    candidates_df = materialize(
        candidates_df.filter(bloom.might_contain("entry")), "url-hits"
    )
    matches_df = salted_join(
        candidates_df,
        lookup_df.hint("shuffle_hash"),
        "entry",
        HotKeys.count(candidates_df, "entry"),
        "inner",
    )

    is_blocklisted = F.col("entry").startswith(_BLOCKLIST_MARKER)
    best_rule = F.max(
        F.when(~is_blocklisted, F.struct(F.length("entry"), "verdict", "entry"))
    ).alias("best")
    evaluated_df = urls_df.join(
        matches_df.groupBy("row").agg(
            best_rule, F.bool_or(is_blocklisted).alias("listed")
        ),
        "row",
        "left",
    )
    return evaluated_df.selectExpr(
        "page_id",
        "host",
        "path",
        "best.entry AS rule",
        "coalesce(best.verdict, if(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "listed IS TRUE AS listed",
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Lowercase rule hosts and drop rules without one.

    Malformed rules raise an error on evaluation, since they would otherwise silently never match.
    """
    rules = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("host"),
        coalesce_empty("path"),
        "verdict",
    )
    is_valid = F.expr(
        f"verdict IN ('allow', 'block') AND host NOT RLIKE '[/?#]' AND size(split(host, '[.]')) <= {MAX_RULE_LABELS}"
        f" AND (path = '' OR startswith(path, '/')) AND length(path) <= {MAX_RULE_PATH}"
    )
    validation_error = F.raise_error(
        F.concat(F.lit("malformed URL rule: "), "host", "path")
    )
    return rules.filter("host != ''").withColumn(
        "path", F.when(is_valid, F.col("path")).otherwise(validation_error)
    )


def _candidate_lookup_keys(rules: DataFrame) -> Column:
    """Build a URL's blocklist key and one host suffix + path prefix key per (label count, path length) in `rules`."""
    path_lengths_by_label_count = (
        rules.groupBy(F.size(F.split("host", "[.]")))
        .agg(F.collect_set(F.length("path")))
        .collect()
    )

    def build_rule_keys(label_count: int, path_lengths: list[int]) -> Column:
        host_suffix = F.substring_index("host", ".", -label_count)
        prefix_lengths = F.filter(
            F.lit(sorted(path_lengths)), lambda length: length <= F.length("path")
        )
        return F.transform(
            prefix_lengths, lambda length: F.concat(host_suffix, F.left("path", length))
        )

    blocklist_keys = F.array_compact(
        F.array(F.concat(F.lit(_BLOCKLIST_MARKER), "canonical_url"))
    )
    return F.concat(
        blocklist_keys,
        *(build_rule_keys(*row) for row in sorted(path_lengths_by_label_count)),
    )
