"""Exact deduplication that avoids skew by keeping the largest duplicate groups out of the shuffle.

Misra-Gries summaries find candidate hot digests, and an exact count verifies them. The survivor of each hot digest
is broadcast, so its duplicates are resolved map-side. All other digests are rare enough for a regular shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.bloom import sift
from tellerlake.llm.corpus import coalesce_empty, stepwise, row_struct
from tellerlake.sources.scratch import materialize

# With this value as N, a digest is hot if it covers more than 1/N of all rows, so fewer than N survivors are broadcast.
HOT_DIGEST_SHARE = 20_000

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Compute `digest`, the SHA-256 of `text` with ASCII whitespace collapsed to one space. Null counts as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(coalesce_empty("text"), _WHITE_SPACE, " "), 256)
    ).alias("digest")


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize `n` rows as at most `counters` digests, underestimating each `count` by up to `n / (counters + 1)`."""
    summaries = []
    for batch in batches:
        batch_counts = pa.table(
            {"digest": batch["digest"], "count": np.ones(len(batch), np.int64)}
        )
        groups = pa.concat_tables([*summaries, batch_counts]).group_by(
            "digest", use_threads=False
        )
        merged = groups.aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summaries = [
            pa.table({"digest": merged["digest"], "count": counts}).filter(counts > 0)
        ]
    for summary in summaries:
        yield from summary.to_batches()


def find_hot_digest_survivors(
    digests: DataFrame, heavy_share: int = HOT_DIGEST_SHARE
) -> DataFrame:
    """Return each hot `digest` with its `keep_id`, `keep_row` and `group_size`.

    `digests` must be a materialized table with the columns `id`, `digest` and `row`.
    """
    threshold = max(digests.count() / heavy_share, 1)
    # With twice the counters, a hot digest's estimate exceeds `threshold / 2`. Fewer than `2 * heavy_share` digests do.
    summarize = partial(misra_gries, counters=2 * heavy_share)
    summaries = digests.select("digest").mapInArrow(
        summarize, "digest binary, count long"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > threshold / 2)
    )

    first_row = F.min(F.struct(F.isnull("id"), "id", "row")).alias("first")
    groups = digests.join(F.broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    hot_groups = groups.agg(first_row, F.count("*").alias("group_size")).filter(
        F.col("group_size") > threshold
    )
    survivors = hot_groups.selectExpr(
        "digest", "first.id AS keep_id", "first.row AS keep_row", "group_size"
    )
    return materialize(survivors, "heavy-digests")


def _with_row_id(digests: DataFrame) -> DataFrame:
    return digests.toDF("id", "digest", *digests.columns[2:]).withColumn(
        "row", F.monotonically_increasing_id()
    )


def mark_duplicates(
    digests: DataFrame, heavy_share: int = HOT_DIGEST_SHARE
) -> DataFrame:
    """Add `keep_id` and `group_size` to each (id, binary digest) row, and flag one row per group as `kept`."""
    digests = materialize(_with_row_id(digests), "digests")
    joined = digests.join(
        F.broadcast(find_hot_digest_survivors(digests, heavy_share)), "digest", "left"
    )
    hot_df = joined.filter("group_size IS NOT NULL").selectExpr(
        "id", "digest", "keep_id", "group_size", "row = keep_row"
    )

    dedup_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("id"))
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cold_df = joined.filter("group_size IS NULL").select(
        "id",
        "digest",
        F.min("id").over(group_window).alias("keep_id"),
        F.count("*").over(group_window).alias("group_size"),
        (F.row_number().over(dedup_window) == 1).alias("kept"),
    )
    return cold_df.union(hot_df)


def exact_duplicate_groups(
    docs: DataFrame, heavy_share: int = HOT_DIGEST_SHARE
) -> DataFrame:
    """Return `doc_id`, `digest`, `keep_id`, `group_size` and `kept` for each row of `docs`, without shuffling text.

    Texts are compared by `text_digest`, so null and empty texts form one group. Exactly one row per group is kept,
    even if that row is duplicated: the one with the lowest id, with nulls sorted last. Empty input gives an
    empty result.
    """
    return mark_duplicates(
        docs.select("doc_id", text_digest()), heavy_share
    ).withColumnRenamed("id", "doc_id")


def _duplicate_text_hashes(digests: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return the distinct raw text hashes (`spelling`) of groups with multiple rows. Identical texts share a hash."""
    hot_df, cold_df = (
        digests.select("digest", "spelling").join(survivors, "digest", how)
        for how in ("semi", "anti")
    )
    cold_df = cold_df.withColumn(
        "copies", F.count("*").over(Window.partitionBy("digest"))
    ).filter("copies > 1")
    return hot_df.select("spelling").union(cold_df.select("spelling")).distinct()


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: int = HOT_DIGEST_SHARE
) -> DataFrame:
    """Return the rows that `exact_duplicate_groups` keeps, unchanged. A text hash breaks ties between equal ids.

    The digests identify texts with duplicates, and a Bloom filter of those lets all other rows skip the shuffle.
    A false positive is shuffled but still kept, since it is the only row in its group.
    """
    text_hash = F.xxhash64(coalesce_empty("text")).alias("spelling")
    with stepwise(docs.sparkSession, "digests") as store:
        digests = store(_with_row_id(docs.select("doc_id", text_digest(), text_hash)))
        survivors = F.broadcast(find_hot_digest_survivors(digests, heavy_share))
        unique_df, candidates = sift(
            docs, text_hash, store(_duplicate_text_hashes(digests, survivors))
        )
    joined = candidates.select(row_struct(), text_digest()).join(
        survivors, "digest", "left"
    )
    remaining_df = joined.filter("group_size IS NULL OR whole.doc_id <=> keep_id")
    dedup_window = Window.partitionBy("digest").orderBy(
        F.asc_nulls_last("whole.doc_id"), F.xxhash64("whole.text")
    )
    deduplicated_df = remaining_df.withColumn(
        "place", F.row_number().over(dedup_window)
    ).filter("place = 1")
    return unique_df.union(deduplicated_df.select("whole.*"))
