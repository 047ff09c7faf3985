"""Write WARC archives, deduplicating payloads with revisit records, and read them with corruption recovery."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tellerlake.llm.corpus import coalesce_empty
from tellerlake.llm.exact_dedup import mark_duplicates
from tellerlake.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    gzip_member,
    serialize_record,
    recover_records,
)
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import materialize, workspace

T = TypeVar("T")

# Below this size, a revisit's extra fields would be longer than the payload it saves.
MIN_REVISIT_BYTES = 100
# Approximate size of the record bundles that tasks return to Spark, and the maximum bundles per archive file.
BUNDLE_BYTES = 2**20
BUNDLES_PER_ARCHIVE = 64

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class ArchiveIndex(NamedTuple):
    captures: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the
    lowest `page_id` (nulls last) becomes a response record and the others become revisit records that refer to it.
    The id is stored in the `Page-ID` header field.

    Null HTML is written as an empty payload, and a null or empty URL as `about:blank`. Duplicate rows produce
    duplicate records. Empty input gives an archive with no records.
    """
    spark = pages.sparkSession
    payloads_df = pages.select(
        "page_id", "url", coalesce_empty("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn(
        "key", F.struct("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    dedup_groups_df = mark_duplicates(
        payloads_df.where(F.length("payload") >= MIN_REVISIT_BYTES).select("key.*")
    )
    revisits_df = dedup_groups_df.where("NOT id <=> keep_id").selectExpr(
        "struct(id AS page_id, digest) AS key", "keep_id"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with workspace(spark, "revisits") as store:
        captures_df = payloads_df.join(
            store(revisits_df.distinct()), "key", "left"
        ).select("key.*", "url", "payload", "keep_id")
        bundles_df = captures_df.mapInArrow(
            partial(_write_bundles, date=date), "bundle binary"
        )
        # Spark has no raw binary writer, but its text writer preserves bytes, commits each task's files exactly
        # once and supports every file system. The line separator restores the zero byte stripped from each bundle.
        writer = bundles_df.select(F.col("bundle").cast("string")).write.option(
            "maxRecordsPerFile", BUNDLES_PER_ARCHIVE
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    for part_file in Location(spark, output_dir).children("part-*.txt"):
        part_file.move_to(
            Location(spark, part_file.uri.removesuffix(".txt") + ".warc.gz")
        )


def _iter_bundles(items: Iterable[T], size_of: Callable[[T], int]) -> Iterator[list[T]]:
    bundle, size = [], 0
    for item in items:
        bundle.append(item)
        size += size_of(item)
        if size >= BUNDLE_BYTES:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


def _write_bundles(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    members = (
        gzip_member(_serialize_capture(date=date, **page))
        for batch in batches
        for page in batch.to_pylist()
    )
    for bundle in _iter_bundles(members, len):
        # A gzip member ends with the high byte of its uncompressed size. If that is nonzero, append an empty member
        # so that the bundle ends in a zero byte.
        content = b"".join(
            bundle if bundle[-1].endswith(b"\0") else [*bundle, gzip_member(b"")]
        )
        yield pa.record_batch({"bundle": [content[:-1]]})


def _serialize_capture(
    page_id: int | None,
    digest: bytes,
    url: str | None,
    payload: bytes,
    keep_id: int | None,
    date: str,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id}/{digest.hex()}').urn}>"

    is_revisit = keep_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(keep_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def read_archives(
    spark: SparkSession,
    path: str,
    streamed: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives at `path` into one row per valid record or quarantined gap, with `file`, `start` and `end`.

    Records have `fields` (a map with lowercase keys) and `payload`. Gaps are corrupt byte ranges, with the validation
    error in `damage`. Reading resumes after each gap. Files may be uncompressed, gzipped per record, or empty.

    By default Spark reads the files from any file system, and tasks load each file fully into memory. For
    gigabyte-scale archives, set `streamed` to read record by record, which requires a file system pyarrow supports.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", *([] if streamed else ["content"]))
    )
    return files_df.mapInArrow(
        partial(_read_entries, max_bytes=max_record_bytes),
        from_arrow_schema(_ENTRY_SCHEMA),
    )


def _read_entries(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_file_entries(path: str, content: pa.BinaryScalar | None) -> Iterator[dict]:
        with (
            _open_input_file(path)
            if content is None
            else pa.BufferReader(content.as_buffer())
        ) as file:
            for item in recover_records(file, max_bytes):
                location = {"file": path, "start": item.start, "end": item.end}
                if isinstance(item, Gap):
                    logging.getLogger(__name__).warning(
                        "%s: quarantined bytes %d to %d: %s", path, *item
                    )
                    yield {**location, "damage": item.damage}
                else:
                    yield {**location, "fields": item.fields, "payload": item.payload}

    for batch in batches:
        for i, path in enumerate(batch["path"].to_pylist()):
            entries = iter_file_entries(
                path, batch["content"][i] if "content" in batch.schema.names else None
            )
            for bundle in _iter_bundles(
                entries, lambda entry: len(entry.get("payload", b"")) + 512
            ):
                yield pa.RecordBatch.from_pylist(bundle, _ENTRY_SCHEMA)


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, file_path = fs.FileSystem.from_uri(
        quote(path.replace("s3a:", "s3:", 1), ":/@")
    )
    return file_system.open_input_file(file_path)


def index_archives(entries: DataFrame) -> ArchiveIndex:
    """Build a captures table and a gaps table in a single pass over the output of `read_archives`.

    A capture is a response or revisit record with `page_id`, `payload_bytes`, `payload_digest` (SHA-256),
    `record_type`, `refers_to`, `url`, `file`, `start` and `end`. A revisit's size, digest and `refers_to` come from
    the referenced response as actually read, and are null if that response is missing.
    """
    entries = entries.selectExpr(
        "file",
        "start",
        "end",
        "damage",
        "try_cast(fields['page-id'] AS long) AS page_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        "fields[if(fields['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id",
        "CAST(length(payload) AS long) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    entries = materialize(entries, "archive-index")
    payload_columns = ["payload_bytes", "payload_digest"]
    responses_df = entries.where("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "response_id", "page_id AS refers_to", *payload_columns
    ).distinct()
    revisits_df = entries.where("record_type = 'revisit'").drop(*payload_columns)
    revisits_df = salted_join(
        revisits_df,
        originals_df,
        "response_id",
        HotKeys.count(revisits_df, "response_id"),
    )
    captures_df = revisits_df.unionByName(responses_df, allowMissingColumns=True)
    return ArchiveIndex(
        captures_df.select(
            "page_id",
            *payload_columns,
            "record_type",
            "refers_to",
            "url",
            "file",
            "start",
            "end",
        ),
        entries.where("damage IS NOT NULL").select("file", "start", "end", "damage"),
    )
