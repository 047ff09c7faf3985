"""Tests for table storage, including atomic and idempotent commits."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tellerlake.operators.totals import add_up
from tellerlake.sources.catalog import TableDescription, declare_table
from tellerlake.sources.location import Location, reported_path
from tellerlake.sources.scratch import materialize, get_scratch_root
from tellerlake.sources.tables import (
    PARTITION_COUNT,
    MATCH_FLAG,
    AppendTable,
    KeyedTable,
    SnapshotTable,
    id_partition_expr,
)
from tellerlake.streaming.backlog import CommitBacklog
from tellerlake.streaming.dedup import unseen
from tellerlake.streaming.flow import AppendFlow
from tests.support import assert_same_rows, make_df, to_tuples

KEY_PARTITION_EXPR = id_partition_expr("key", ids_per_block=10)


def corrupt_partition(table_dir: Location, partition_id: int) -> None:
    """Overwrite a partition's Parquet files with invalid data so that reading them fails."""
    files = list(
        Path(table_dir.uri).glob(f"commit=*/key_block={partition_id}/*.parquet")
    )
    assert files
    for file in files:
        file.write_text("spoiled")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key bigint, value bigint", values)


def test_append_is_idempotent_per_commit(folder, rows):
    table = AppendTable(folder)
    assert table.before(0) is None
    for commit, row in ((0, (1, 10)), (1, (2, 20)), (1, (2, 99))):
        table.append(commit, rows(row))
    assert_same_rows(AppendTable(folder).read(), [(1, 10), (2, 20)])
    assert_same_rows(table.before(1), [(1, 10)])


def test_failed_write_is_not_visible_to_readers(spark, folder, rows):
    table = AppendTable(folder)
    table.append(0, rows((1, 10)))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "id AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )
    with pytest.raises(PySparkException):
        table.append(1, failing_df)
    assert_same_rows(table.read(), [(1, 10)])
    table.append(1, rows((2, 20)))
    assert spark.read.parquet(folder.uri).count() == 2


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_read_raises_when_table_has_no_commits(folder, kind):
    with pytest.raises(FileNotFoundError):
        kind(folder / "missing").read()


def test_refresh_keeps_previous_snapshots_readable(folder, rows):
    table = SnapshotTable(folder)
    first_df, _, third_df = (table.refresh(rows((1, value))) for value in (10, 20, 30))
    assert_same_rows(first_df, [(1, 10)])
    assert_same_rows(third_df, [(1, 30)])
    assert table.superseded() == [folder / "snapshot=0"]


@pytest.mark.parametrize("ids_per_block", [1, 100])
def test_keyed_table_results_are_independent_of_partitioning(
    folder, rows, ids_per_block
):
    table = KeyedTable(folder, ["key"], id_partition_expr("key", ids_per_block))
    sum_by_key = partial(add_up, keys=["key"])

    table.merge(0, rows((1, 1), (1, 1), (None, 5), (3, 3)), sum_by_key)
    for _ in range(2):
        table.merge(1, rows((1, 10), (None, 1)), sum_by_key)
    table.upsert(2, rows((4, 4)), keys=rows((3, None), (4, None)))
    assert_same_rows(table.read(), [(1, 12), (None, 6), (4, 4)])
    assert_same_rows(table.before(2), [(1, 12), (None, 6), (3, 3)])

    table.merge(3, rows((3, 7)), sum_by_key)
    table.merge(4, rows(), sum_by_key)
    assert_same_rows(table.read(), [(1, 12), (None, 6), (3, 7), (4, 4)])
    assert_same_rows(folder.spark.read.parquet(table.pattern()), table.read())


def test_merge_does_not_read_or_rewrite_unaffected_partitions(folder, rows):
    table = KeyedTable(folder, ["key"], KEY_PARTITION_EXPR)
    table.upsert(0, rows((11, 1), (12, 1), (25, 1)))
    corrupt_partition(folder, 2)
    for commit in (1, 2):
        table.merge(commit, rows((11, 1)), partial(add_up, keys=["key"]))
    assert list((folder / "commit=2.0").partitions("key_block")) == ["1"]
    assert_same_rows(table.near(rows((19, None))), [(11, 3), (12, 1)])
    assert table.superseded() == [folder / "commit=0.0/key_block=1"]


def test_keyed_table_rejects_out_of_order_commit(folder, rows):
    table = KeyedTable(folder, ["key"])
    table.upsert(5, rows((1, 1)))
    with pytest.raises(ValueError, match="older"):
        table.upsert(4, rows((1, 2)))


@pytest.mark.parametrize(
    "keys",
    [[2, 3, 4], [2, 3, 15, 10 * PARTITION_COUNT, 10**12, -7], [None]],
    ids=["narrow", "wide", "keyless"],
)
def test_dedup_drops_seen_keys_for_any_batch_key_range(folder, rows, keys):
    state_table = AppendTable(folder, KEY_PARTITION_EXPR)
    batch_df = rows(*((key, 0) for key in keys))
    state_table.append(
        0, rows((1, 0), (2, 0), (9, 0), (15, 0), (10 * PARTITION_COUNT, 0))
    )
    unseen_df = unseen(batch_df, state_table, 1, batch_df.select("key"))
    assert_same_rows(
        unseen_df,
        [(key, 0) for key in keys if key not in (2, 15, 10 * PARTITION_COUNT)],
    )


def test_dedup_prunes_intermediate_partitions_when_batch_has_old_duplicate(
    folder, rows
):
    state_table = AppendTable(folder, KEY_PARTITION_EXPR)
    batch_df = rows((3, 0), (39, 0), (40, 0), (41, 0))
    state_table.append(0, rows(*((key, 0) for key in range(40))))
    for partition_id in (1, 2):
        corrupt_partition(folder, partition_id)
    assert_same_rows(
        unseen(batch_df, state_table, 1, batch_df.select("key")), [(40, 0), (41, 0)]
    )


def test_rewrite_replaces_only_files_with_matches_and_is_resumable(
    folder, rows, monkeypatch
):
    source_dir = folder / "given [1], é"
    source_df = (
        rows((1, 1), (1, 2), (2, 1)).coalesce(1).withColumn("part", F.col("key"))
    )
    source_df.write.parquet(source_dir.uri, partitionBy="part")
    files = sorted(f"file:{file}" for file in Path(source_dir.uri).rglob("*.parquet"))
    table = AppendTable(folder / "table")
    table.append(0, rows((3, 2)))
    table.append(1, rows((4, 1)))
    table.adopt(files)

    with monkeypatch.context() as patch:
        patch.setattr(table, "finish_rewrite", lambda: None)
        table.rewrite(lambda df: df.withColumn(MATCH_FLAG, df.value == 2))
    assert table.read().count() == 5
    table.finish_rewrite()
    assert_same_rows(table.read(), [(1, 1), (2, 1), (4, 1)])
    assert set(files) & set(map(reported_path, table.read().inputFiles())) == {files[1]}
    assert (
        len(table.superseded()) == 2
        and len(list(Path(source_dir.uri).rglob("*.parquet"))) == 2
    )


def delete_rows_with_value_two(table: AppendTable) -> None:
    table.rewrite(lambda df: df.withColumn(MATCH_FLAG, df.value == 2))


def file_names(table: AppendTable) -> set[str]:
    return {file.rpartition("/commit=")[2] for file in table.read().inputFiles()}


def test_rewrite_preserves_unaffected_files_when_interrupted_while_moving_them(
    folder, rows, monkeypatch
):
    table = AppendTable(folder, KEY_PARTITION_EXPR)
    table.append(0, rows((1, 1), (2, 2), (11, 1), (21, 1)).coalesce(1))
    unaffected_files = {name for name in file_names(table) if "key_block=0" not in name}
    original_move_to = Location.move_to

    def fail_on_last_partition(source: Location, target: Location) -> None:
        if "key_block=2" in source.uri:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_last_partition)
        delete_rows_with_value_two(table)
    table.finish_rewrite()
    assert_same_rows(table.read(), [(1, 1), (11, 1), (21, 1)])
    assert len(unaffected_files) == 2 and unaffected_files < file_names(table)


def test_files_retained_from_previous_run_never_become_removable(folder, rows):
    table = AppendTable(folder)
    previous_run_df = rows((1, 2), (2, 1)).coalesce(1)
    previous_run_df.write.option("maxRecordsPerFile", 1).parquet(
        (folder / "commit=0").uri
    )
    table.widen(previous_run_df.schema)
    delete_rows_with_value_two(table)
    table.rewrite(lambda df: df.withColumn(MATCH_FLAG, F.lit(True)))
    assert [location.remove_if_own() for location in table.superseded()] == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("loads", "batches"), [(2, [[0, 1]]), (6, [[0, 1], [2, 3], [4, 5]])]
)
def test_backlog_batch_count_scales_with_rows_without_splitting_loads(
    spark, folder, loads, batches
):
    load_rows = [(load_id, datetime(2025, 1, load_id + 1)) for load_id in range(loads)]
    source_df = make_df(spark, "load int, ingest_datetime timestamp", load_rows * 3)
    source_df.repartition(2).write.parquet((folder / "table").uri)
    files = set(
        map(reported_path, spark.read.parquet((folder / "table").uri).inputFiles())
    )
    backlog = CommitBacklog(
        folder / "backlog", lambda paths: spark.read.parquet(*paths), rows_per_notice=6
    )
    flow = AppendFlow(folder / "flow").run(
        backlog.announce_new(files).announce_new(files)
    )
    actual = [
        to_tuples(flow.table.read_commit(commit).select("load"))
        for commit in range(flow.table.version())
    ]
    assert [sorted(batch) for batch in actual] == [
        sorted(zip(batch * 3)) for batch in batches
    ]
    assert not list(Path(backlog.folder.uri).rglob("*.parquet"))


def test_declare_table_rejects_name_registered_by_another_owner(spark, folder, rows):
    declare_table("contested", rows().schema, TableDescription(), folder, keeper="one")
    with pytest.raises(ValueError, match="another table"):
        declare_table(
            "contested", rows().schema, TableDescription(), folder, keeper="other"
        )


def test_write_text_does_not_overwrite_existing_file(folder):
    (folder / "a.txt").write_text("é")
    with pytest.raises(FileExistsError):
        (folder / "a.txt").write_text("other")
    assert (folder / "a.txt").read_text() == "é"


def test_temporary_subfolder_is_removed_on_error_and_preserves_siblings(
    folder, tmp_path
):
    (tmp_path / "kept.txt").touch()
    with pytest.raises(InterruptedError), folder.temporary_subfolder(
        "trial"
    ) as temp_dir:
        (temp_dir / "a.txt").write_text("a")
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark, rows):
    files = materialize(rows((1, 1)), "trial").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
