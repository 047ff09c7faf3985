"""Detect files that duplicate earlier records. Ingestion tracks files by path, so it loads such records twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.jobs import job
from tellerlake.operators.records import extract_file_headers, extract_file_records
from tellerlake.plans.feeds import FEEDS
from tellerlake.sources.archive import ARCHIVE_FILE_KEY, read_archive
from tellerlake.sources.scratch import materialize, workspace

# SHA-256 hash of a record's non-empty fields as (column name, value) pairs, sorted by column name.
_RECORD_HASH_SQL = """
    unhex(sha2(to_json(sort_array(
        filter(arrays_zip(header, fields), it -> it.header IS NOT NULL AND it.fields != '')
    )), 256)) AS record"""


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Return the archived files that share a record with an earlier file of their dataset, regardless of layout.

    `original_file` is the earliest file with the same multiset of records. To avoid pairwise file comparisons, each
    record is attributed to the first file that contains it, and a file's record hashes are summed into a fingerprint.
    """
    with workspace(lines.sparkSession, "redelivery") as persist:
        arrival_times = lines.groupBy(*ARCHIVE_FILE_KEY).agg(
            F.max("arrived_at").alias("arrived_at")
        )
        headers = persist(
            extract_file_headers(lines, ARCHIVE_FILE_KEY).join(
                arrival_times, [*ARCHIVE_FILE_KEY]
            )
        )
        records = extract_file_records(
            lines.drop("arrived_at"), headers, ARCHIVE_FILE_KEY
        )
        records = records.selectExpr(
            "dataset", "struct(arrived_at, file_name) AS file", _RECORD_HASH_SQL
        )
        records = persist(records.groupBy(*records.columns).count())

        first_seen = records.groupBy("dataset", "record").agg(
            F.min(F.struct("file", "count")).alias("first")
        )
        new_record_counts = first_seen.groupBy("dataset", "first.file").agg(
            F.sum("first.count").alias("new_records")
        )
        sums = (
            f"sum(count * CAST(conv(hex(substr(record, {pos}, 7)), 16, 10) AS DECIMAL(17)))"
            for pos in (1, 8, 15)
        )
        fingerprint = F.expr(f"array({', '.join(sums)}) AS fingerprint")
        files = persist(
            records.groupBy("dataset", "file").agg(
                F.sum("count").alias("record_count"), fingerprint
            )
        )
        originals = files.groupBy("dataset", "fingerprint").agg(
            F.min("file").alias("original")
        )

        report = files.join(originals, ["dataset", "fingerprint"]).join(
            new_record_counts, ["dataset", "file"], "left"
        )
        report = report.selectExpr(
            "dataset",
            "file.file_name",
            "file.arrived_at",
            "record_count",
            "record_count - coalesce(new_records, 0) AS repeated_records",
            "nullif(original.file_name, file.file_name) AS original_file",
        )
        return materialize(report.filter("repeated_records > 0"), "redelivered")


@job
def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that fully or partially duplicate an earlier file with a different name.

    Reads the `landing_lines` and `later_landing_lines` archives. If a file is in both, the first takes precedence.
    """
    first, later = (
        read_archive(spark, data_dir, name)
        for name in ("landing_lines", "later_landing_lines")
    )
    lines = first.unionByName(
        later.join(
            first.select(*ARCHIVE_FILE_KEY).distinct(), [*ARCHIVE_FILE_KEY], "left_anti"
        )
    )
    return find_redelivered_files(
        lines.filter(F.col("dataset").isin(*(feed.name for feed in FEEDS)))
    )
