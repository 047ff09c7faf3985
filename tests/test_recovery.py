"""Test that streaming jobs produce the same tables regardless of batch boundaries and interruptions.

Each job resumes from the same table path as the `odd_bank` data arrives incrementally. Every batch is written twice,
because the first attempt is interrupted before Spark commits it to the checkpoint.
"""

from __future__ import annotations

import contextlib
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tellerlake.jobs import all_jobs
from tellerlake.plans.feeds import FEEDS, TRANSACTIONS
from tellerlake.streaming.flow import Flow
from tests.odd_bank import LOAD_TIMES
from tests.support import (
    assert_same_rows,
    precompute_in_parallel,
    run_spec,
    stop_after_writing,
)

IN_ORDER = (LOAD_TIMES[:4], LOAD_TIMES[4:6], LOAD_TIMES[6:])
OUT_OF_ORDER = (LOAD_TIMES[2::3], LOAD_TIMES[0::3], LOAD_TIMES[1::3])

ARRIVALS = {
    "clean_transactions": IN_ORDER,
    "clean_accounts": OUT_OF_ORDER,
    "clean_customers": OUT_OF_ORDER,
    "clean_branches": OUT_OF_ORDER,
    "stage_accounts": OUT_OF_ORDER,
    "customer_history_tracked": OUT_OF_ORDER,
    "transactions_latest_status": OUT_OF_ORDER,
    "source_quality_by_load": OUT_OF_ORDER,
    "transaction_quarantine": OUT_OF_ORDER,
    "account_change_feed": IN_ORDER,
    "customer_change_feed": IN_ORDER,
    "stream_transaction_summary": IN_ORDER,
    "stream_customer_360": IN_ORDER,
    "stream_enriched_transactions": IN_ORDER,
    "stream_channel_health": IN_ORDER,
    "stream_debit_bursts": IN_ORDER,
    "stream_bounded_dedup": IN_ORDER,
    "stream_pending_settlement": IN_ORDER,
}


def append_bronze_loads(
    source_dir: str, target_dir: Path, table_name: str, load_times: list[datetime]
) -> None:
    """Append the rows ingested at `load_times` as a new file in the bronze table's directory under `target_dir`."""
    table = pq.read_table(
        f"{source_dir}/{table_name}.parquet",
        filters=pc.field("ingest_datetime").isin(load_times),
    )
    table_dir = target_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(table, table_dir / f"{load_times[0]:%Y%m%d}.parquet")


@pytest.fixture(scope="module")
def unreliable_runs():
    original_run = Flow.run

    def interrupt_and_rerun(flow: Flow, stream):
        with contextlib.suppress(StreamingQueryException):
            original_run(flow, stream, stop_after_writing)
        return original_run(flow, stream)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Flow, "run", interrupt_and_rerun)
        yield


@pytest.fixture(scope="module")
def resumed(request, spark, odd_bank, tmp_path_factory, unreliable_runs):
    root = tmp_path_factory.mktemp("resumed")
    jobs = all_jobs()

    def run_job(name: str):
        data_dir = root / name
        data_dir.mkdir()
        for load_times in ARRIVALS[name]:
            for feed in FEEDS:
                is_preloaded = (
                    name == "stream_enriched_transactions" and feed is not TRANSACTIONS
                )
                append_bronze_loads(
                    odd_bank,
                    data_dir,
                    feed.bronze_name,
                    LOAD_TIMES if is_preloaded else load_times,
                )
            result_df = jobs[name](
                spark, str(data_dir), table_path=str(data_dir / "result")
            )
        return result_df.toArrow()

    yield from precompute_in_parallel(request, run_job)


@pytest.mark.parametrize("name", ARRIVALS)
def test_resumed_job_matches_spec(resumed, odd_bank, name):
    assert_same_rows(resumed(name=name), run_spec(name, odd_bank))
