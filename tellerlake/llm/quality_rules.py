"""Document quality filtering on text statistics, using two heuristic base rules and an isolation forest.

The forest is trained on the statistics of good documents. Its anomaly score threshold is calibrated on both good
and bad labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import coalesce_empty
from tellerlake.llm.isolation_forest import IsolationForest
from tellerlake.llm.words import (
    GOLDEN_GAMMA,
    Words,
    slice_batches,
    split_words,
    utf8_bytes,
    window_hashes,
)
from tellerlake.sources.scratch import materialize, workspace

Counts = TypeVar("Counts", Column, np.ndarray)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

# Cap on good documents used for training. Each tree subsamples only a few hundred, so more rows would not help.
MAX_TRAINING_ROWS = 25_000
# Maximum fraction of documents labelled good that the forest may reject.
MAX_FALSE_REJECTIONS = 0.01
# Number of score bins for calibration. Bounds the size of the histogram collected to the driver.
SCORE_STEPS = 1_000

# Byte values counted by each statistic. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if not 0x80 <= byte <= 0xBF and not bytes([byte]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
}
STATISTICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_short_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Model features as (numerator, denominator) pairs. The base rules cover length and repeated words.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
# Ratios are smoothed with a prior of this many average words, so that short texts are not flagged due to noise.
PRIOR_WORDS = 20


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words, (data, offsets) = split_words(texts), utf8_bytes(texts)
    text_indices = words.owners
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    statistics = {
        "n_words": np.diff(words.offsets),
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "n_short_words": np.bincount(
            text_indices[words.byte_lengths <= SHORT_WORD_BYTES], minlength=len(texts)
        ),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": np.bincount(
            text_indices[_in_repeated_window(words, text_indices)], minlength=len(texts)
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(statistics[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def _in_repeated_window(words: Words, text_indices: np.ndarray) -> np.ndarray:
    ngram_hashes = window_hashes(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_hashes = (
        ngram_hashes[starts] + text_indices[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _compute_statistics_in_slices(texts: pa.Array) -> pa.StructArray:
    return pa.concat_arrays(
        [
            _compute_statistics(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
    )


def text_statistics() -> Column:
    """Return a struct column of `STATISTICS` computed over the full `text`, treating null as empty.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words`
    counts the words covered by repeated 5-grams, including the first occurrence.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return _compute_statistics_in_slices(texts)

    return statistics_udf(coalesce_empty("text")).alias("statistics")


def _fails_base_rules(n_words: Counts, n_repeat_words: Counts) -> Counts:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _base_failed() -> Column:
    return _fails_base_rules(
        F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    )


def _build_features(statistics: pa.StructArray, prior: dict[str, float]) -> np.ndarray:
    def smooth_counts(name: str) -> np.ndarray:
        return statistics.field(name).to_numpy() + prior[name]

    return np.column_stack(
        [
            smooth_counts(numerator) / smooth_counts(denominator)
            for numerator, denominator in RATIOS
        ]
    )


def _sample_statistics(statistics_df: DataFrame, max_rows: int) -> pa.StructArray:
    """Sample the statistics of up to `max_rows` rows. Pre-filtering keeps tasks from sorting many more than that."""
    uniform_hash = F.xxhash64("doc_id", "statistics") / 2.0**64 + 0.5
    sample_df = (
        statistics_df.filter(uniform_hash * statistics_df.count() <= max_rows)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
    return sample_df.select("statistics").toArrow()["statistics"].combine_chunks()


def _compute_anomaly_scores(
    statistics: pa.StructArray,
    forest: IsolationForest | None,
    prior: dict[str, float] | None,
) -> np.ndarray:
    return (
        np.zeros(len(statistics))
        if forest is None
        else forest.scores(_build_features(statistics, prior))
    )


@dataclass(frozen=True)
class AnomalyModel:
    """An isolation forest with its smoothing prior (`PRIOR_WORDS` average words) and maximum accepted score."""

    forest: IsolationForest | None = None
    prior: dict[str, float] | None = None
    threshold: float = 1.0

    @classmethod
    def fit(
        cls,
        statistics_df: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> AnomalyModel:
        """Fit on the labelled rows of `statistics_df` (`doc_id`, `statistics`) that pass the base rules."""
        doc_labels_df = (
            labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
        )
        labelled_df = statistics_df.filter(~_base_failed()).join(
            doc_labels_df, "doc_id"
        )
        sample = _sample_statistics(labelled_df.filter("good"), max_training_rows)
        if len(sample) < 2:
            return cls()
        totals = {
            name: float(sample.field(name).to_numpy().sum()) for name in STATISTICS
        }
        prior = {
            name: total * PRIOR_WORDS / totals["n_words"]
            for name, total in totals.items()
        }
        model = cls(IsolationForest.fit(_build_features(sample, prior)), prior)

        histogram = np.zeros((2, SCORE_STEPS + 1))
        for is_good, score_bin, count in (
            labelled_df.groupBy("good", F.ceil(model.score() * SCORE_STEPS))
            .count()
            .collect()
        ):
            histogram[int(is_good), score_bin] = count
        return cls(
            model.forest,
            prior,
            find_best_threshold(bad=histogram[0], good=histogram[1]) / SCORE_STEPS,
        )

    def score(self) -> Column:
        """Return the `anomaly_score` column computed from `statistics`."""

        @F.arrow_udf("double")
        def score_udf(statistics: pa.Array) -> pa.Array:
            return pa.array(_compute_anomaly_scores(statistics, forest, prior))

        forest, prior = self.forest, self.prior
        return score_udf("statistics").alias("anomaly_score")

    def keeps(self) -> Column:
        """Check `text` against the base rules and the anomaly threshold in a single Python worker round trip."""

        @F.arrow_udf("boolean")
        def passes_quality_udf(texts: pa.Array) -> pa.Array:
            statistics = _compute_statistics_in_slices(texts)
            base_failed = _fails_base_rules(
                *(
                    statistics.field(name).to_numpy()
                    for name in ("n_words", "n_repeat_words")
                )
            )
            return pa.array(
                ~base_failed
                & (_compute_anomaly_scores(statistics, forest, prior) <= threshold)
            )

        forest = self.forest
        prior = self.prior
        threshold = self.threshold
        return passes_quality_udf(coalesce_empty("text"))


def find_best_threshold(bad: np.ndarray, good: np.ndarray) -> int:
    """Return the highest score bin to accept, minimizing errors within `MAX_FALSE_REJECTIONS`.

    `bad` and `good` hold document counts per bin. Ties resolve to the middle of the tied bins.
    """
    good_rejected = good.sum() - np.cumsum(good)
    bad_accepted = np.cumsum(bad)
    errors = np.where(
        good_rejected <= MAX_FALSE_REJECTIONS * good.sum(),
        good_rejected + bad_accepted,
        np.inf,
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2])


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return `doc_id`, the `STATISTICS`, `base_failed`, `anomaly_score`, `threshold` and `kept` for each input row.

    A text fails the base rules if it has fewer than ten words (including null and empty texts) or if more than 20% of
    its words are in repeated 5-grams. `labels` has `doc_id` and `quality`, where 1 is good. Labels with a null
    quality or id are ignored, and conflicts resolve to the lowest quality. With fewer than two good examples, only
    the base rules apply. Rows with null or duplicate ids are evaluated independently. Empty input gives an empty
    result.
    """
    statistics_df = materialize(
        docs.select("doc_id", text_statistics()), "text-statistics"
    )
    model = AnomalyModel.fit(statistics_df, labels, max_training_rows)
    scored_df = statistics_df.select(
        "doc_id", "statistics.*", _base_failed().alias("base_failed"), model.score()
    )
    scored_df = scored_df.withColumn("threshold", F.lit(model.threshold))
    return scored_df.withColumn(
        "kept", F.expr("NOT base_failed AND anomaly_score <= threshold")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Statistics are recomputed to avoid shuffling text."""
    with workspace(docs.sparkSession, "text-statistics") as store:
        model = AnomalyModel.fit(
            store(docs.select("doc_id", text_statistics())), labels, max_training_rows
        )
    return docs.filter(model.keeps())
