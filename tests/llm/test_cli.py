from __future__ import annotations

import pytest

from tellerlake.llm.cli import JOBS, main
from tests.support import assert_same_rows, make_df


@pytest.fixture
def crawl(spark, tmp_path):
    pages = [
        (page_id, f"https://{host}.example/a", "<p>")
        for page_id, host in enumerate(["ruled", "www.listed", "other"])
    ]
    tables = {
        "pages": make_df(spark, "page_id long, url string, html string", pages),
        "url_rules": make_df(
            spark,
            "host string, path string, verdict string",
            [("ruled.example", "/", "block")],
        ),
        "blocked_urls": make_df(spark, "url string", [("http://listed.example/a/",)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return tmp_path


def test_job_writes_output_and_refuses_to_overwrite(spark, crawl, capsys):
    command = ["url_verdicts", str(crawl), str(crawl / "verdicts")]
    main(command)
    with pytest.raises(SystemExit):
        main(command)
    assert "already exists" in capsys.readouterr().err
    verdicts = spark.read.parquet(str(crawl / "verdicts")).select("page_id", "verdict")
    assert_same_rows(verdicts, [(0, "block"), (1, "block"), (2, "allow")])


def test_options_are_passed_to_job(crawl):
    main(
        [
            "archived_pages",
            str(crawl),
            str(crawl / "index"),
            "--archive-path",
            str(crawl / "archives"),
        ]
    )
    assert any((crawl / "archives").glob("*.warc.gz"))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
