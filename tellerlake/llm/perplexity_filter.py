"""Filter documents by perplexity under a language model trained on trusted text, with a threshold per language."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.corpus import coalesce_empty, stepwise
from tellerlake.llm.kneser_ney import NUM_PASSES, KneserNey
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import materialize

QUANTILE = 0.995
# Perplexity is biased low on training data, so one in this many trusted texts is held out to calibrate the thresholds.
HOLD_OUT = 5
# The weight of a language's own quantile grows with its held-out count and reaches 1 at this many texts.
MIN_HELD_OUT = 30
# Broadcast up to this many trusted ids to avoid shuffling the texts. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000
# Bin width in log perplexity. Quantiles are exact to this resolution, which leaves about a thousand rows per language.
PERPLEXITY_STEP = 0.01


def evaluate_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = QUANTILE,
    passes: int = NUM_PASSES,
) -> DataFrame:
    """Return `doc_id`, `lang`, `role`, `perplexity`, `percentile`, `threshold` and `kept` for each row of `docs`.

    `trusted` lists the `doc_id` of known-good documents, whose `role` is "training" or "held_out"; duplicate texts get
    the same role. `percentile` is the fraction of the language's documents with equal or lower perplexity. A language's
    threshold is the `quantile` of its held-out documents. Fewer than `MIN_HELD_OUT` underestimate it, so it is raised
    towards the threshold pooled over all languages, more so for smaller samples. With none, the pooled one is used.

    Texts are not truncated, and null or empty texts are scored on the end token alone. Null is treated as its own
    language. Rows that share an id are scored together, and rows with a null id individually. If no trusted text is
    held out, the threshold is null and all documents are kept. Empty input returns an empty result.
    """
    with stepwise(docs.sparkSession, "language-model") as store:
        trusted = store(
            trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
        )
        trusted = (
            F.broadcast(trusted) if trusted.count() <= MAX_BROADCAST_IDS else trusted
        )
        role = F.when(
            F.pmod(F.xxhash64("text"), F.lit(HOLD_OUT)) == 0, "held_out"
        ).otherwise("training")
        join_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(
            "ticket"
        )
        texts = docs.select("doc_id", "lang", coalesce_empty("text")).select(
            "*", join_key, role.alias("role")
        )

        model = KneserNey.train(
            texts.join(trusted, "doc_id").filter("role = 'training'"), store
        )
        perplexities = model.perplexities(texts, store, passes)
        rows = (
            texts.drop("text")
            .join(trusted, "doc_id", "left")
            .join(perplexities, "ticket")
        )
        bin_key = F.struct(
            "lang", F.ceil(F.log("perplexity") / PERPLEXITY_STEP).alias("step")
        ).alias("level")
        scored = rows.select(
            "doc_id",
            F.when(F.col("trusted"), F.col("role")).alias("role"),
            "perplexity",
            bin_key,
        )
        scored = materialize(scored, "perplexities")

    with_thresholds = salted_join(
        scored,
        _compute_percentiles(scored, quantile),
        "level",
        HotKeys.count(scored, "level"),
    )
    return with_thresholds.selectExpr(
        "doc_id",
        "level.lang",
        "role",
        "perplexity",
        "percentile",
        f"exp(last_step * {PERPLEXITY_STEP}D) AS threshold",
        "(level.step <= last_step) IS NOT FALSE AS kept",
    )


def _compute_percentiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute `percentile` and `last_step` (the highest bin to keep) per `level` (language and perplexity bin)."""
    bins = scored.groupBy("level").agg(
        F.count("*").alias("size"), F.expr("count_if(role = 'held_out') AS held_out")
    )
    lang_window = Window.partitionBy("level.lang")
    cumulative_window = lang_window.orderBy("level.step")
    percentile = F.sum("size").over(cumulative_window) / F.sum("size").over(lang_window)
    held_out_count = F.sum("held_out").over(lang_window)
    held_out_cdf = F.try_divide(
        F.sum("held_out").over(cumulative_window), held_out_count
    )
    shrinkage = F.greatest(1 - held_out_count / MIN_HELD_OUT, F.lit(0))
    bins = bins.select(
        "level",
        percentile.alias("percentile"),
        held_out_cdf.alias("standing"),
        shrinkage.alias("doubt"),
    )
    lang_step = F.min(F.when(F.col("standing") >= quantile, F.col("level.step"))).over(
        lang_window
    )
    pooled_step = F.lit(_pooled_threshold_step(scored, quantile)).cast("long")
    last_step = F.coalesce(
        lang_step
        + F.ceil(F.col("doubt") * F.greatest(pooled_step - lang_step, F.lit(0))),
        pooled_step,
    )
    return bins.select("level", "percentile", last_step.alias("last_step"))


def _pooled_threshold_step(scored: DataFrame, quantile: float) -> int | None:
    """Return the bin at the `quantile` of held-out documents across all languages, or None if there are none."""
    counts = dict(
        sorted(
            scored.filter("role = 'held_out'").groupBy("level.step").count().collect()
        )
    )
    total = sum(counts.values())
    return next(
        (
            step
            for step, cumulative in zip(counts, accumulate(counts.values()))
            if cumulative / total >= quantile
        ),
        None,
    )
