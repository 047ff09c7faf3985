"""Read line archives (CSV files stored as a table with one row per line) and restore them to a landing folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.text import is_blank
from tellerlake.session import configure
from tellerlake.sources.landing import (
    ARRIVAL_FOLDER,
    CHUNK_FOLDER,
    chunk_label,
    chunk_header,
)
from tellerlake.sources.location import Location
from tellerlake.sources.scratch import temporary_folder

ARCHIVE_SCHEMA = "dataset string, file_name string, line_no bigint, line_text string, arrived_at timestamp"
ARCHIVE_FILE_KEY = ("dataset", "file_name")
LINES_PER_CHUNK = 250_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def read_archive(
    spark: SparkSession, data_dir: str, name: str = "landing_lines"
) -> DataFrame:
    """Read a line archive from `data_dir`, with columns dataset, file_name, position, line and arrived_at."""
    lines_df = (
        configure(spark)
        .read.schema(ARCHIVE_SCHEMA)
        .parquet(f"{data_dir}/{name}.parquet")
    )
    return lines_df.withColumnsRenamed({"line_no": "position", "line_text": "line"})


@dataclass(frozen=True)
class Delivery:
    """Restored files with the same dataset and arrival time, staged outside the landing folder."""

    dataset: str
    arrived_at: datetime
    waiting: Location
    destination: Location


def land_deliveries(deliveries: Iterable[Delivery]) -> None:
    """Atomically move each delivery into its landing folder."""
    for delivery in deliveries:
        delivery.waiting.move_to(delivery.destination)


@contextmanager
def restored_files(
    archive: DataFrame, datasets: Sequence[str], lines_per_piece: int = LINES_PER_CHUNK
) -> Iterator[tuple[str, list[Delivery]]]:
    """Restore the datasets' archived files as CSV for the duration of a `with` block.

    Yields an initially empty base path for the per-dataset landing folders, and the deliveries to pass to
    `land_deliveries`, oldest first.
    """
    with temporary_folder(archive.sparkSession, "landing") as root:
        staging_dir = root / "waiting"
        landing_dir = root / "landed"
        chunks_df = _split_into_chunks(
            archive.filter(F.col("dataset").isin(*datasets)), lines_per_piece
        )
        # Override any session-level file size limit, which would separate a chunk's records from its header.
        writer = chunks_df.write.option("maxRecordsPerFile", 0)
        writer.partitionBy("dataset", ARRIVAL_FOLDER, CHUNK_FOLDER).text(
            staging_dir.uri
        )
        deliveries = [
            Delivery(
                dataset,
                arrived_at=_EPOCH + timedelta(microseconds=int(micros)),
                waiting=partition_dir,
                destination=landing_dir / dataset / f"{ARRIVAL_FOLDER}={micros}",
            )
            for dataset in datasets
            for micros, partition_dir in (staging_dir / f"dataset={dataset}")
            .partitions(ARRIVAL_FOLDER)
            .items()
        ]
        yield landing_dir.uri, sorted(
            deliveries, key=lambda delivery: delivery.arrived_at
        )


def _split_into_chunks(archive: DataFrame, lines_per_piece: int) -> DataFrame:
    """Split each file into chunks that start with its header, so that large files are written in parallel."""
    chunk_key = [*ARCHIVE_FILE_KEY, "piece_no"]
    partition_cols = ["dataset", ARRIVAL_FOLDER, CHUNK_FOLDER]
    lines_df = archive.withColumn("piece_no", F.expr(f"position DIV {lines_per_piece}"))
    has_text = ~is_blank(F.col("line"))
    file_window = Window.partitionBy(*ARCHIVE_FILE_KEY)
    # collect_set makes Spark use hash-based aggregation. On its own, min(struct) would sort all lines.
    last_arrival = F.array_max(F.collect_set("arrived_at"))
    chunk_metadata_df = (
        lines_df.groupBy(*chunk_key)
        .agg(
            F.min(F.when(has_text, F.struct("position", "line"))).alias("first"),
            last_arrival.alias("last"),
        )
        .select(
            *chunk_key,
            F.col("first.position").alias("first_position"),
            F.min("first").over(file_window).alias("header"),
            F.unix_micros(F.max("last").over(file_window)).alias(ARRIVAL_FOLDER),
            chunk_label(F.col("piece_no"), F.col("file_name")).alias(CHUNK_FOLDER),
        )
    )
    header_line = F.when(
        F.expr("position = first_position"),
        chunk_header(F.col("file_name"), F.col("header.line")),
    )
    text = F.concat_ws(
        "\n", header_line, F.expr("if(position = header.position, NULL, line)")
    )
    return (
        lines_df.filter(has_text)
        .repartition(*chunk_key)
        .join(chunk_metadata_df, chunk_key)
        .select(*partition_cols, "position", text.alias("text"))
        .sortWithinPartitions(*partition_cols, "position")
        .drop("position")
    )
