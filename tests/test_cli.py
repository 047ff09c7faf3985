"""End-to-end CLI tests, from initial load to reporting. The customer and tax ID are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tellerlake.cli import main
from tellerlake.jobs import all_jobs
from tellerlake.plans.medallion.lake import Lake
from tests.support import to_tuples

FILES = {
    "branches": "branch_code,branch_name,city,state,region\nBR1,main road,elhul,north mark,north\n",
    "customers": (
        "customer_id,first_name,last_name,date_of_birth,pan_number,kyc_status,branch_code,email,phone_number,tier\n"
        "7,asha,rao,1990-05-01,ABCDE1234F,verified,BR1,a@post.example,+910555001234,gold\n"
    ),
    "accounts": (
        "account_id,customer_id,balance,opened_date,account_type,currency,branch_code,status\n"
        "10,7,12345678.91,2020-01-01,savings,inr,br1,active\n"
    ),
    "transactions": (
        "txn_id,account_id,amount,txn_timestamp,txn_type,channel,status\n"
        "1,10,25.50,2025-01-01 10:00:00,debit,upi,success\n"
    ),
}


@pytest.fixture
def landing(spark, tmp_path) -> Path:
    for feed_name, content in FILES.items():
        (tmp_path / feed_name).mkdir()
        (tmp_path / feed_name / "first.csv").write_text(content)
    return tmp_path


def test_load_status_and_run_with_inferred_schemas(landing, tmp_path, capsys):
    lake_path = str(tmp_path / "lake")
    report_path = str(tmp_path / "report")
    main(
        [
            "load",
            str(landing),
            lake_path,
            "--as-of",
            "2025-06-30",
            "--infer-schemas",
            "--marts",
            "customer_360_current",
        ]
    )
    main(["status", lake_path])
    stdout = capsys.readouterr().out
    assert (
        "customer_360_current" in stdout
        and "PAN format is valid" in stdout
        and "branch_summary" not in stdout
    )

    main(["run", "customer_360", lake_path, "--output", report_path])
    ((_, name, age, _, _, balance, *_, amount, _),) = to_tuples(
        pq.read_table(report_path)
    )
    assert (name, age, str(balance), str(amount)) == (
        "Asha Rao",
        35,
        "12345678.91",
        "25.50",
    )


def test_strict_load_fails_on_unparseable_value_and_lenient_load_resumes(
    spark, landing, tmp_path
):
    (landing / "transactions" / "second.csv").write_text(
        "txn_id,account_id,amount,status\n2,10,n/a,success\n"
    )
    load_args = ["load", str(landing), str(tmp_path / "lake"), "--redact"]
    with pytest.raises(StreamingQueryException, match="unreadable value in amount"):
        main([*load_args, "--strict"])
    main(load_args)
    silver = Lake.existing(spark, str(tmp_path / "lake")).layers()["silver"]
    assert to_tuples(silver["clean_transactions"].select("txn_id")) == [(1,)]
    assert to_tuples(
        silver["clean_customers"].select("pan_number", "phone_number")
    ) == [("ABC******F", "REDACTED")]


def test_add_columns_erase_withdraw_and_replicate_with_catalog_tables(
    spark, landing, tmp_path
):
    lake_path = str(tmp_path / "lake")
    requests_path = str(tmp_path / "requests")
    main(
        [
            "load",
            str(landing),
            lake_path,
            "--prefix",
            "typed_",
            "--marts",
            "account_summary",
        ]
    )
    main(["add-columns", lake_path, "customers", "tier", "rating:int"])
    assert to_tuples(
        spark.table("typed_silver.clean_customers").select("tier", "rating")
    ) == [("gold", None)]

    spark.sql("SELECT 7 AS customer_id").write.parquet(requests_path)
    main(["erase", lake_path, requests_path])
    main(["withdraw", lake_path, "2000-01-01", "2999-12-31", "--feeds", "accounts"])
    assert (
        spark.table("typed_silver.clean_customers").isEmpty()
        and spark.table("typed_gold.account_summary").isEmpty()
    )

    main(["replicate", lake_path, str(tmp_path / "replica")])
    assert (
        pq.read_table(tmp_path / "replica" / "clean_transactions" / "data").num_rows
        == 1
    )


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_jobs() if f"| `{name}` |" not in jobs_doc] == []
