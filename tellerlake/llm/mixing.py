"""Interleave sources at target weights by Pfair scheduling (Baruah et al., 1996). Uses built-in functions only.

Each source is shuffled and split into blocks with equal document or token counts, and each slot takes one block.
With a share `w`, block `k` of a source is released at slot `floor(k / w)` and due before slot `ceil((k + 1) / w)`.
Every slot goes to the released block with the earliest deadline. This meets every deadline, so after any number of
slots each source is less than one block away from its share.

With integer weights, the schedule repeats with a period equal to their sum. One period is computed, and each
document's slot is derived from it and from the document's rank within its source. Target sizes are weights in whole
blocks, so their period covers the entire mixture.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.corpus import literal_table, row_struct
from tellerlake.llm.pfair import schedule_period
from tellerlake.sources.scratch import materialize

BLOCK_SIZE = 8
# Upper bound on the sum of `TargetWeights`, which are listed by name and broadcast. `TargetSizes` have no such bound.
MAX_PERIOD = 20_000
# Sources are ranked in this many ranges per shuffle partition, so that a large source is spread over all tasks.
RANGES_PER_PARTITION = 8

_POOLED_STREAM = -1


@dataclass(frozen=True)
class TargetWeights:
    """Integer weights by source (None is a valid source), and one pooled weight for all other sources."""

    by_source: Mapping[str | None, int]
    others: int = 0

    def __post_init__(self) -> None:
        weights = [*self.by_source.values(), self.others]
        if (
            any(not isinstance(weight, int) or weight < 0 for weight in weights)
            or sum(weights) > MAX_PERIOD
        ):
            raise ValueError(
                f"weights must be whole numbers, not negative, and add up to at most {MAX_PERIOD}"
            )


@dataclass(frozen=True)
class TargetSizes:
    """A table with one row per `source`, and the `target` number of documents or tokens it should contribute."""

    table: DataFrame


def _unit_count(length: str | None) -> Column:
    return (
        F.greatest(F.lit(1), F.col(length) if length else F.lit(1))
        .cast("long")
        .alias("units")
    )


def compute_damped_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    resolution: int | None = None,
    length: str | None = None,
) -> TargetSizes | TargetWeights:
    """Compute targets that scale a source of `r` times the mean size to `r ** exponent` times the mean, for `r > 1`.

    Smaller sources keep their size. Sizes are document counts, or sums of the `length` column if given, as in
    `schedule_sources`.

    If `resolution` is set, return compact `TargetWeights` instead: shares rounded down to whole parts of `resolution`,
    with sources under one part pooled together. Mixing by rounded weights also downsamples smaller sources.
    """
    sizes = (
        docs.groupBy(F.col("source").cast("string"))
        .agg(F.sum(_unit_count(length)))
        .toDF("source", "size")
    )
    mean = sizes.agg(F.avg("size")).first()[0]
    if mean is None:
        return TargetWeights({})
    targets = sizes.select(
        "source",
        F.least("size", mean * F.pow(F.col("size") / mean, exponent)).alias("target"),
    )
    if resolution is None:
        return TargetSizes(targets)
    weight_unit = targets.agg(F.sum(F.ceil("target"))).first()[0] / resolution
    meets_threshold = F.col("target") >= weight_unit
    weight_rows = (
        targets.groupBy(meets_threshold, F.when(meets_threshold, F.col("source")))
        .agg(F.floor(F.sum("target") / weight_unit))
        .collect()
    )
    return TargetWeights(
        {source: weight for is_named, source, weight in weight_rows if is_named},
        sum(max(weight, 1) for is_named, _, weight in weight_rows if not is_named),
    )


def schedule_sources(
    docs: DataFrame,
    weights: TargetSizes | TargetWeights,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    length: str | None = None,
) -> DataFrame:
    """Return one row per row of `docs`: `doc_id`, `source`, its `share`, `block`, the block's `release`, `deadline`
    and `slot`, the document's `position` in the output order, and whether it is `selected` for the mixture.

    Documents are never repeated, so the mixture ends at the first slot whose source is exhausted, and later blocks
    are not selected. Exhausting the pool of other sources only leaves its slots empty. A source's last block may be
    partial. Target sizes are rounded up to whole blocks, and the mixture ends at the latest when all are reached.

    Shares and `block_size` count documents, unless `length` names a column such as a token count. Each document then
    counts as that many units, or as one if the value is null or below one. A document is never split and belongs to
    the block where it starts, so a source may exceed its share by that document as well.

    Weights of sources without documents are ignored. Documents of sources without a weight are neither selected nor
    scheduled. A null source is treated like any other. Rows with duplicate or null ids get adjacent ranks. Texts are
    not read. Empty input gives an empty result.
    """
    keyed_docs = _with_shuffle_key(
        docs, F.struct("doc_id", "source").alias("whole"), seed, length
    )
    scheduled = _build_schedule(keyed_docs, weights, block_size)
    return scheduled.select(
        "whole.*",
        "share",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "selected",
    )


def mix_sources(
    docs: DataFrame,
    weights: TargetSizes | TargetWeights,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    length: str | None = None,
) -> DataFrame:
    """Return the rows that `schedule_sources` selects, unchanged and in mixture order."""
    # Unlike `selected`, `in_reach` does not depend on the rank, so Spark pushes it down before the texts are shuffled.
    selected = _build_schedule(
        _with_shuffle_key(docs, row_struct(), seed, length), weights, block_size
    ).filter("in_reach AND selected")
    return selected.orderBy("position").select("whole.*")


def _with_shuffle_key(
    docs: DataFrame, payload: Column, seed: int, length: str | None
) -> DataFrame:
    """Select `payload` and the scheduling columns, including `draw`, the seeded hash that shuffles each source."""
    shuffle_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    return docs.select(
        payload, F.col("source").cast("string"), shuffle_key, _unit_count(length)
    )


def _build_weighted_streams(
    keyed_docs: DataFrame, weights: TargetWeights
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows with `queue`, `stream` and `weight`, the streams with their `size`, and one period's schedule."""
    spark = keyed_docs.sparkSession
    names = sorted(weights.by_source, key=lambda name: (name is None, name))
    queue_weights = {
        **{i: weights.by_source[name] for i, name in enumerate(names)},
        _POOLED_STREAM: weights.others,
    }
    queues = ({"name": name, "queue": i} for i, name in enumerate(names))
    queue_lookup = F.broadcast(literal_table(spark, queues, "name string, queue long"))
    docs = keyed_docs.join(queue_lookup, F.expr("source <=> name"), "left")
    docs = docs.select(
        "whole",
        "draw",
        "units",
        F.coalesce("queue", F.lit(_POOLED_STREAM)).alias("queue"),
    )

    sizes = dict(docs.groupBy("queue").sum("units").collect())
    active_queues = [
        queue for queue, weight in queue_weights.items() if weight and queue in sizes
    ]
    streams = literal_table(
        spark,
        (
            {
                "stream": i,
                "queue": queue,
                "weight": queue_weights[queue],
                "size": sizes[queue],
            }
            for i, queue in enumerate(active_queues)
        ),
        "stream long, queue long, weight long, size long",
    )
    period_schedule = schedule_period(
        spark, [queue_weights[queue] for queue in active_queues]
    )
    return docs.join(F.broadcast(streams), "queue", "left"), streams, period_schedule


def _build_sized_streams(
    keyed_docs: DataFrame, targets: TargetSizes, block_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like `_build_weighted_streams`, but read the sources from a table and build one stream per source."""
    weights = targets.table.selectExpr(
        "string(source) AS name", f"bigint(ceil(target / {block_size})) AS weight"
    )
    sizes = keyed_docs.groupBy("source").agg(F.sum("units").alias("size"))
    sources = materialize(
        sizes.join(weights.filter("weight > 0"), F.expr("source <=> name")).drop(
            "source"
        ),
        "sources",
    )
    # Safe to collect: weights that sum to N have fewer than sqrt(2N) distinct values.
    weight_counts = dict(sorted(sources.groupBy("weight").count().collect()))
    offsets = (
        {"weight": weight, "first": offset}
        for weight, offset in zip(
            weight_counts, accumulate(weight_counts.values(), initial=0)
        )
    )
    sources = sources.join(
        F.broadcast(
            literal_table(keyed_docs.sparkSession, offsets, "weight long, first long")
        ),
        "weight",
    )
    stream = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("weight").orderBy("name"))
        - 1
    )
    streams = materialize(
        sources.select("name", "weight", "size", stream.alias("stream")), "streams"
    )

    queue = F.coalesce("stream", F.lit(_POOLED_STREAM))
    docs = keyed_docs.join(streams, F.expr("source <=> name"), "left")
    period_schedule = schedule_period(
        keyed_docs.sparkSession, list(weight_counts), list(weight_counts.values())
    )
    return (
        docs.withColumn("queue", queue),
        streams.withColumn("queue", queue),
        period_schedule,
    )


def _build_schedule(
    keyed_docs: DataFrame, weights: TargetSizes | TargetWeights, block_size: int
) -> DataFrame:
    has_target_sizes = isinstance(weights, TargetSizes)
    docs, streams, period_schedule = (
        _build_sized_streams(keyed_docs, weights, block_size)
        if has_target_sizes
        else _build_weighted_streams(keyed_docs, weights)
    )
    period_schedule = materialize(period_schedule, "turns")
    period = period_schedule.count()

    def with_slot(blocks: DataFrame) -> DataFrame:
        joined = blocks.withColumn("turn", F.expr("block % weight")).join(
            period_schedule, ["stream", "turn"], "left"
        )
        return joined.withColumn(
            "slot", F.expr(f"(block DIV weight) * {period} + period_slot")
        )

    num_blocks = F.expr(f"(size + {block_size} - 1) DIV {block_size}")
    first_missing_blocks = streams.filter(f"queue != {_POOLED_STREAM}").withColumn(
        "block", num_blocks
    )
    end_slot = with_slot(first_missing_blocks).agg(F.min("slot")).first()[0]
    if has_target_sizes and period:
        end_slot = min(end_slot, period)

    def is_before_end(slot_expr: str) -> Column:
        return F.expr(
            f"({slot_expr}) IS NOT NULL"
            if end_slot is None
            else f"({slot_expr} < {end_slot}) IS TRUE"
        )

    ranges = _assign_ranges(docs).withColumn(
        "in_reach", is_before_end(f"(before DIV {block_size}) * {period} DIV weight")
    )
    window = Window.partitionBy("queue", "range", "in_reach").orderBy("draw", "units")
    offset_in_range = F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("units")
    ranked = ranges.withColumn("rank", F.col("before") + offset_in_range)
    blocks = ranked.withColumn(
        "block", F.expr(f"if(weight IS NULL, NULL, rank DIV {block_size})")
    )
    return with_slot(blocks).withColumns(
        {
            "share": F.try_divide("weight", F.lit(period)),
            "release": F.expr(f"block * {period} DIV weight"),
            "deadline": F.expr(f"((block + 1) * {period} + weight - 1) DIV weight"),
            "position": F.expr(f"slot * {block_size} + rank % {block_size}"),
            "selected": is_before_end("slot"),
        }
    )


def _assign_ranges(docs: DataFrame) -> DataFrame:
    """Add each row's `range` within its `queue`, and `before`, the total units in the preceding ranges.

    Sizes are collected only for queues with multiple ranges: at most twice `RANGES_PER_PARTITION` per partition.
    """
    spark = docs.sparkSession
    total_units = docs.agg(F.sum("units")).first()[0] or 1
    range_size = total_units / (
        RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    large_queues = (
        docs.groupBy("queue")
        .agg(F.sum("units").alias("size"))
        .filter(F.col("size") > range_size)
    )
    range_counts = {
        queue: math.ceil(size / range_size) for queue, size in large_queues.collect()
    }
    count_rows = (
        {"queue": queue, "ranges": count} for queue, count in range_counts.items()
    )
    docs = docs.join(
        F.broadcast(literal_table(spark, count_rows, "queue long, ranges int")),
        "queue",
        "left",
    )
    docs = docs.withColumn("range", F.expr("int(pmod(draw, coalesce(ranges, 1)))"))

    sizes = docs.dropna(subset="ranges").groupBy("queue", "range").sum("units")
    size_by_range = {
        (queue, range_id): size for queue, range_id, size in sizes.collect()
    }
    starts = (
        {
            "queue": queue,
            "starts": [
                0,
                *accumulate(
                    size_by_range.get((queue, range_id), 0)
                    for range_id in range(count - 1)
                ),
            ],
        }
        for queue, count in range_counts.items()
    )
    offsets = literal_table(spark, starts, "queue long, starts array<long>")
    offsets = offsets.select("queue", F.posexplode("starts").alias("range", "before"))
    return docs.join(F.broadcast(offsets), ["queue", "range"], "left").fillna(
        {"before": 0}
    )
