"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a Spark session, the previous stage's output, and the input data directory. Its result is written
to Parquet and read back for the next stage. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.llm.corpus import read_table
from tellerlake.llm.exact_dedup import drop_exact_duplicates
from tellerlake.llm.jobs import default_piece_model
from tellerlake.llm.mixing import compute_damped_weights, mix_sources
from tellerlake.llm.near_dedup import drop_near_duplicates
from tellerlake.llm.pieces import encode_documents, load_model
from tellerlake.llm.quality_rules import drop_low_quality
from tellerlake.sources.scratch import scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or anomalous, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping exactly one row with the lowest id per group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null ids sort last."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to their target weights and interleave all sources. Null counts as a source."""
    return mix_sources(docs, compute_damped_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document's full text as SentencePiece ids and verify them with a round-trip decode."""
    return encode_documents(docs, load_model(spark, default_piece_model()))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final table. Empty input gives an empty result.

    Stage outputs are written under `output_path`, or by default to a new directory under `spark.checkpoint.dir`.
    Rerunning with the same `output_path` resumes after the last completed stage.
    """
    output_dir = scratch(spark, "corpus", output_path)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = output_dir / name
        if not table_path.exists():
            with output_dir.temporary_subfolder("_draft") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet((staging_dir / name).uri)
                (staging_dir / name).move_to(table_path)
        docs = spark.read.parquet(table_path.uri)
    return docs
