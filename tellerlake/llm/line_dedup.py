"""Remove boilerplate: lines that occur on many different sites. Uses built-in Spark functions only.

A HyperLogLog sketch per line estimates its distinct site count in one aggregation, in bounded space regardless of
cardinality. Only lines whose estimate is within the error margin of the threshold are counted exactly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import let, coalesce_empty, row_key, stepwise, row_struct
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import materialize

MIN_SITES = 5

# A sketch has 2 ** SKETCH_BITS registers. Estimates within six standard errors of the threshold are not trusted.
SKETCH_BITS = 10
SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**SKETCH_BITS)

_TRIM_CHARS = " \t\x0b\x0c\r"


def _explode_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one row per non-blank line: its document's `key`, `site_hash`, zero-based `line_no`, and `line_hash`."""
    texts = docs.select(
        row_key(), F.xxhash64(site).alias("site_hash"), coalesce_empty("text")
    )
    lines = texts.select(
        "key", "site_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_TRIM_CHARS))).filter(
        "line != ''"
    )
    return lines.select(
        "key", "site_hash", "line_no", F.xxhash64("line").alias("line_hash")
    )


def build_site_sketches(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return a HyperLogLog `sketch` of the sites and the number of `occurrences` for each `line_hash`."""
    sketch = F.hll_sketch_agg("site_hash", SKETCH_BITS).alias("sketch")
    return (
        _explode_lines(docs, site)
        .groupBy("line_hash")
        .agg(sketch, F.count("*").alias("occurrences"))
    )


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge the `build_site_sketches` results for parts of a corpus, so that only a new crawl has to be sketched."""
    agg_exprs = F.hll_union_agg("sketch").alias("sketch"), F.sum("occurrences").alias(
        "occurrences"
    )
    return (
        reduce(DataFrame.unionByName, sketch_dfs).groupBy("line_hash").agg(*agg_exprs)
    )


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Find lines on at least `min_sites` sites: `line_hash`, `occurrences`, `sites`, and whether that count is `exact`."""
    margin = math.ceil(SKETCH_ERROR_MARGIN * min_sites)
    sketches = build_site_sketches(docs, site) if sketches is None else sketches
    with stepwise(docs.sparkSession, "line-spread") as store:
        estimates = sketches.select(
            "line_hash", "occurrences", F.hll_sketch_estimate("sketch").alias("sites")
        )
        candidates = store(
            estimates.filter(
                f"occurrences >= {min_sites} AND sites >= {min_sites - margin}"
            )
        )
        above_margin = candidates.filter(f"sites > {min_sites + margin}").withColumn(
            "exact", F.lit(False)
        )
        borderline = candidates.filter(f"sites <= {min_sites + margin}").drop("sites")

        hot_keys = HotKeys.from_stored_sizes(candidates.select("line_hash", "sites"))
        line_sites = (
            _explode_lines(docs, site).select("line_hash", "site_hash").distinct()
        )
        exact_counts = salted_join(
            line_sites, borderline, "line_hash", hot_keys, "inner"
        ).groupBy("line_hash", "occurrences")
        exact_counts = exact_counts.agg(
            F.count("*").alias("sites"), F.lit(True).alias("exact")
        )
        return materialize(
            above_margin.unionByName(exact_counts.filter(f"sites >= {min_sites}")),
            "boilerplate",
        )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return every row of `docs` with boilerplate removed from `text`, adding `n_lines` and `n_removed_lines`.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are always kept, as are lines
    on fewer than `min_sites` sites, however often they repeat. Pass `sketches` to reuse a precomputed
    `build_site_sketches` result for `docs`.

    Null counts as one site. A null text stays null and, like an empty one, has no lines. A text containing only
    boilerplate becomes empty. Null and duplicate ids do not affect the result. Existing `n_lines` and
    `n_removed_lines` columns are overwritten. Empty input gives an empty result.
    """
    with stepwise(docs.sparkSession, "line-sketches") as store:
        sketches = build_site_sketches(docs, site) if sketches is None else sketches
        frequent_lines = store(sketches.filter(f"occurrences >= {min_sites}"))
        boilerplate = find_boilerplate_lines(
            docs, site, min_sites, frequent_lines
        ).select("line_hash")
        hot_keys = HotKeys.from_stored_sizes(
            frequent_lines.select("line_hash", "occurrences")
        )
        matches = salted_join(
            _explode_lines(docs, site).drop("site_hash"),
            boilerplate,
            "line_hash",
            hot_keys,
            "inner",
        )
        lines_to_remove = materialize(
            matches.groupBy("key").agg(F.collect_set("line_no").alias("cuts")),
            "line-cuts",
        )

    def remove_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "cuts"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("whole.text")
    cleaned = (
        F.col("whole")
        .withField(
            "text",
            F.when(F.isnull("cuts"), text).otherwise(
                let(F.split(text, "\n"), remove_lines)
            ),
        )
        .withField(
            "n_lines",
            F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0).cast("long"),
        )
        .withField(
            "n_removed_lines", F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long")
        )
    )
    joined = docs.select(row_struct(), row_key()).join(lines_to_remove, "key", "left")
    return joined.withColumn("whole", cleaned).select("whole.*")
