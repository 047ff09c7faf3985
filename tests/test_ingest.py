"""Test incremental ingestion of real CSV files. The phone numbers and malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tellerlake.plans.bronze.ingest import ingest_datasets
from tellerlake.plans.feeds import TRANSACTIONS
from tellerlake.sources.archive import land_deliveries, read_archive, restored_files
from tellerlake.sources.landing import read_landing_stream
from tellerlake.streaming.ingest import IngestFlow
from tests.support import assert_same_rows, interrupt_before_checkpoint, run_spec

SCHEMA = {"id": "bigint", "name": "string"}


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create the landing directory for the `things` dataset."""
    (tmp_path / "things").mkdir()
    return tmp_path / "things"


@pytest.fixture
def load(spark, tmp_path):
    return lambda schema: ingest_datasets(
        spark, str(tmp_path), str(tmp_path / "lake"), {"things": schema}
    )["things"]


def test_ingests_only_new_files_regardless_of_modification_time(inbox, load):
    def write_landing_file(name: str, text: str, year: int) -> None:
        (inbox / name).write_text(text)
        os.utime(inbox / name, (0, datetime(year, 1, 1, tzinfo=UTC).timestamp()))

    assert load(SCHEMA).read().isEmpty()
    write_landing_file("a.csv", "id,name\n1,x\n1,x\n", 2025)
    load(SCHEMA)
    write_landing_file("b c+%.csv", "id,name\n2,y\n", 2020)
    load(SCHEMA)
    first_row = (1, "x", None, None, "a.csv", datetime(2025, 1, 1))
    assert_same_rows(
        load(SCHEMA).read(),
        [first_row, first_row, (2, "y", None, None, "b c+%.csv", datetime(2020, 1, 1))],
    )


def test_schema_drift_is_rescued_without_changing_inferred_schema(inbox, load):
    (inbox / "a.csv").write_text("id,day,phone_number\n1,2024-01-01,0555\n")
    inferred_schema = load(None).stored_schema()
    assert inferred_schema == {"id": "int", "day": "date", "phone_number": "string"}

    (inbox / "b.csv").write_text(
        '\n Phone_Number ,zone,ID\n+91,"é, ""east""",A7\n1\n2,,3,surplus\n'
    )
    flow = load(SCHEMA)
    assert flow.stored_schema() == inferred_schema
    assert_same_rows(
        flow.read().select("id", "phone_number", "rescued_data", "ragged_line"),
        [
            (1, "0555", None, None),
            (None, "+91", '{"id":"A7","zone":"é, \\"east\\""}', None),
            (None, "1", None, "1"),
            (3, "2", None, "2,,3,surplus"),
        ],
    )


def test_ingests_gzip_utf8_bom_and_empty_files(inbox, load):
    (inbox / "a.csv.gz").write_bytes(gzip.compress(b"id,name\n1,x\n"))
    (inbox / "b.csv").write_bytes("id,name\r\n2,y\r\n".encode("utf-8-sig"))
    (inbox / "empty.csv").touch()
    assert_same_rows(
        load(SCHEMA).read().select("id", "name", "rescued_data"),
        [(1, "x", None), (2, "y", None)],
    )


def test_header_applies_to_all_partitions_of_split_file(spark, inbox, load):
    records = "".join(f"n{i},{i}\n" for i in range(900))
    (inbox / "large.csv").write_text("\n" * 700 + "name,id\n" + records)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        df = load(SCHEMA).read()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(df.inputFiles()) > 10
    assert_same_rows(df.select("id", "name"), [(i, f"n{i}") for i in range(900)])


def test_batch_replay_after_interruption_is_idempotent(folder, inbox):
    (inbox / "a.csv").write_text("id,name\n1,x\n")
    flow = IngestFlow(folder / "bronze", SCHEMA, wall_clock=True)
    stream = read_landing_stream(folder / "things")
    interrupt_before_checkpoint(flow, stream)
    written = flow.read().toArrow()
    assert_same_rows(flow.run(stream).read(), written)
    assert written.num_rows == flow.files.read().count() == 1


def test_archived_file_restored_in_chunks_loads_as_one_file(spark, tmp_path, odd_bank):
    with restored_files(
        read_archive(spark, odd_bank), ["transactions"], lines_per_piece=40
    ) as (base_path, deliveries):
        land_deliveries(deliveries)
        flow = ingest_datasets(
            spark, base_path, str(tmp_path), {"transactions": TRANSACTIONS.schema}
        )["transactions"]
    assert not Path(base_path).exists()
    assert flow.files.read().count() > 30
    assert_same_rows(flow.read(), run_spec("ingest_transactions", odd_bank))


def test_schema_inference_uses_all_first_run_files_across_batches(folder, inbox):
    for i, text in enumerate(["id\n1\n", "id\n2\n", "id,extra\n70000000000,x\n"]):
        (inbox / f"{i}.csv").write_text(text)
        os.utime(inbox / f"{i}.csv", (0, 1000 + i))
    flow = IngestFlow(folder / "bronze")
    flow.run(flow.watch(folder / "things", files_per_batch=2))
    assert flow.table.version() == 2 and flow.stored_schema() == {
        "id": "bigint",
        "extra": "string",
    }
    assert_same_rows(
        flow.read().select("id", "rescued_data"),
        [(1, None), (2, None), (70_000_000_000, None)],
    )


def test_warns_when_spark_skips_hidden_file(inbox, load):
    (inbox / "_x.csv").write_text("id,name\n1,x\n")
    (inbox / "_SUCCESS").touch()
    with pytest.warns(UserWarning, match=r"^1 not loaded.*_x\.csv"):
        load(SCHEMA)
