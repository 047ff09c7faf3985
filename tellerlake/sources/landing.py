"""Stream a feed's CSV files from its landing folder as lines of text.

Files are read as text, so large files are split across tasks and no schema is assumed. By default, a file is identified
by its base name, and its arrival time is its modification time. A producer can override both, and split a large file
into chunks, with the folder layout `arrived=<epoch microseconds>/piece=<number>_<label>/`. Each chunk starts with the
header, prefixed with the URL-encoded file name and a comma. This lets the name exceed file system length limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.sources.location import Location
from tellerlake.sources.tables import file_stream_reader

ARRIVAL_FOLDER = "arrived"
CHUNK_FOLDER = "piece"
FILES_PER_BATCH = 10_000

_LINE_COLUMNS = (
    "value AS line",
    "_metadata.file_path AS file_path",
    "_metadata.file_modification_time AS modified_at",
    "_metadata.file_block_start AS block_start",
)


def read_landing_stream(
    landing_dir: Location, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from files not yet recorded in the checkpoint. A file never spans micro-batches."""
    return (
        file_stream_reader(landing_dir)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(landing_dir.uri)
        .selectExpr(*_LINE_COLUMNS)
    )


def read_landing_lines(landing_dir: Location) -> DataFrame:
    """Batch-read the lines of all files currently in the landing folder."""
    return landing_dir.spark.read.text(
        landing_dir.uri, recursiveFileLookup=True
    ).selectExpr(*_LINE_COLUMNS)


def list_hidden_files(landing_dir: Location) -> list[Location]:
    """List paths that Spark skips due to a leading underscore or dot, up to four levels deep, except `_SUCCESS`."""
    hidden_entries = (
        entry
        for depth in range(4)
        for entry in landing_dir.children("*/" * depth + "[_.]*")
    )
    return [entry for entry in hidden_entries if entry.name != "_SUCCESS"]


def with_positions(batch_df: DataFrame) -> DataFrame:
    """Add a `position` column that orders the lines within a file.

    Each file split is read sequentially by one task, so the values are stable across recomputation and task retries.
    """
    return batch_df.withColumn(
        "position",
        F.struct("block_start", F.monotonically_increasing_id().alias("line_id")),
    )


def chunk_label(chunk_index: Column, file_name: Column) -> Column:
    return F.concat(chunk_index.cast("string"), F.lit("_"), F.sha2(file_name, 256))


def chunk_header(file_name: Column, header: Column) -> Column:
    return F.concat(F.url_encode(file_name), F.lit(","), header)


def with_file_names(first_lines_df: DataFrame) -> DataFrame:
    """Add `file_name`, using the prefix stripped from the first `line` for chunks and the base name otherwise."""
    is_chunk = rf"file_path RLIKE r'/{CHUNK_FOLDER}=\d+_[^/]*/[^/]+$'"
    base_name = "substring_index(file_path, '/', -1)"
    encoded_name = f"if({is_chunk}, substring_index(line, ',', 1), replace({base_name}, '+', '%2B'))"
    return first_lines_df.withColumns(
        {
            "file_name": F.expr(
                f"coalesce(try_url_decode({encoded_name}), {base_name})"
            ),
            "line": F.expr(f"if({is_chunk}, substr(line, instr(line, ',') + 1), line)"),
        }
    )


def arrival_time_of(path: Column, modified_at: Column) -> Column:
    """Parse the arrival time from a file's path, falling back to its modification time."""
    micros = F.regexp_extract(path, rf"/{ARRIVAL_FOLDER}=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    return F.coalesce(F.timestamp_micros(micros), modified_at)
