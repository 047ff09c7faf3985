"""Jobs that run each corpus operator with production settings, given a session and a directory of Parquet tables.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `labels.parquet` (`doc_id`, `quality`,
`toxic`), `pages.parquet` (`page_id`, `url`, `html`), `url_rules.parquet` (`host`, `path`, `verdict`) and
`blocked_urls.parquet` (`url`). Each job requires only the tables it reads.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.corpus import read_table
from tellerlake.llm.exact_dedup import exact_duplicate_groups
from tellerlake.llm.line_dedup import remove_boilerplate
from tellerlake.llm.mixing import compute_damped_weights, schedule_sources
from tellerlake.llm.near_dedup import near_duplicate_classes
from tellerlake.llm.perplexity_filter import evaluate_perplexity
from tellerlake.llm.pieces import encode_documents, load_model
from tellerlake.llm.quality_rules import evaluate_quality
from tellerlake.llm.secret_scan import BASE_RULES, find_secrets
from tellerlake.llm.url_filter import evaluate_urls
from tellerlake.llm.warc import index_archives, read_archives, write_archives
from tellerlake.sources.scratch import temporary_folder

PIECE_MODEL_NAME = "piece_bpe_32k.model"


def default_piece_model() -> str:
    """Return the URI of the SentencePiece model in the local directory set by the `TOKENIZER_DIR` env variable."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], PIECE_MODEL_NAME).absolute()}"


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end` spans, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the directory's URL rules and blocklist."""
    return evaluate_urls(
        *(
            read_table(spark, data_dir, name)
            for name in ("pages", "url_rules", "blocked_urls")
        )
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, verified against the reference library and by round-trip decoding."""
    model = load_model(spark, model_path or default_piece_model())
    return encode_documents(read_table(spark, data_dir, "documents"), model)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back and index them. Files are kept only if `archive_path` is set."""
    with temporary_folder(spark, "archives") as temp_dir:
        archive_path = archive_path or (temp_dir / "pages").uri
        write_archives(read_table(spark, data_dir, "pages"), archive_path)
        captures, corrupt_ranges = index_archives(read_archives(spark, archive_path))
    if not corrupt_ranges.isEmpty():
        raise OSError(
            f"the archives were damaged as soon as they were written: {corrupt_ranges.first()}"
        )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and identify the one to keep in each cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the isolation forest."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading, *(name for name in quality_df.columns if name not in leading)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights the largest sources and interleaves all evenly."""
    docs = read_table(spark, data_dir, "documents")
    return schedule_sources(docs, compute_damped_weights(docs))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip each document of boilerplate lines, defined as lines that appear in five or more sources."""
    return remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and threshold each document's perplexity, using a model trained on those labelled good and not toxic."""
    reference_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return evaluate_perplexity(
        read_table(spark, data_dir, "documents"), reference_labels
    )
