"""Jobs that hold a task's rows in memory take more tasks for a larger table, whatever the session's settings."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from tellerlake import session
from tellerlake.plans.audits.deliveries import bronze_column_profile
from tellerlake.plans.changes.corrections import transactions_latest_status
from tellerlake.plans.feeds import TRANSACTIONS
from tests.odd_bank import write_tables
from tests.support import assert_same_rows, make_bronze_df, run_spec

ROWS, ROWS_PER_TASK = 400, 10


@pytest.fixture
def large_bank(spark, tmp_path, monkeypatch) -> str:
    """One file that holds the rows of many tasks."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK)
    folder = write_tables(tmp_path)
    file = tmp_path / "raw_transactions.parquet"
    statuses = ["PENDING", "SUCCESS", "FAILED"]
    deliveries = (
        {"txn_id": at % 151, "amount": str(at + 1), "status": statuses[at % 3]}
        for at in range(ROWS)
    )
    rows = (
        make_bronze_df(spark, TRANSACTIONS, *deliveries)
        .toArrow()
        .cast(pq.read_schema(file))
    )
    pq.write_table(rows, file, row_group_size=ROWS_PER_TASK)
    return folder


def assert_correct_with_small_tasks(spark, job: Callable, folder: str) -> None:
    context = spark.sparkContext
    group = uuid.uuid4().hex
    settings = spark.conf.getAll
    tracker = context.statusTracker()

    def next_stage() -> int:
        context.setLocalProperty("spark.jobGroup.id", group)
        spark.range(1).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup(group))).stageIds)

    first, result = next_stage(), job(spark, folder)
    assert_same_rows(result, run_spec(job.__name__, folder))
    stages = filter(None, map(tracker.getStageInfo, range(first, next_stage())))
    assert max(stage.numTasks for stage in stages) >= ROWS // ROWS_PER_TASK
    assert result.sparkSession is spark and spark.conf.getAll == settings


def test_corrections_are_sorted_in_tasks_of_bounded_size(spark, large_bank):
    assert_correct_with_small_tasks(spark, transactions_latest_status, large_bank)


def test_columns_are_profiled_in_tasks_of_bounded_size(spark, large_bank):
    assert_correct_with_small_tasks(spark, bronze_column_profile, large_bank)


def test_a_sized_session_widens_shuffles_and_keeps_other_and_finer_settings(
    spark, like_a_cluster
):
    sized = session.create_sized_session(spark, 500 * session.ROWS_PER_TASK, 500 * 1024)
    for it in (
        sized,
        session.create_sized_session(sized, 2 * session.ROWS_PER_TASK, 2**30),
    ):
        assert (
            it.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "500"
        )
        assert it.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert it.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
