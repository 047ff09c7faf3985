"""Command-line interface for running one corpus operator on a directory of tables and writing its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tellerlake.llm import jobs
from tellerlake.session import build_session
from tellerlake.sources.location import Location

JOBS = (
    jobs.document_secrets,
    jobs.url_verdicts,
    jobs.document_pieces,
    jobs.archived_pages,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.document_quality,
    jobs.source_mixture,
    jobs.documents_without_boilerplate,
    jobs.document_perplexity,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tellerlake.llm", description="Prepare a training corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("data_dir", help="the folder of Parquet tables")
        command.add_argument("output", help="a new folder for the result, as Parquet")
        command.set_defaults(job=job)
        if job is jobs.document_pieces:
            command.add_argument(
                "--model-path",
                help="a SentencePiece model, instead of the one in TOKENIZER_DIR",
            )
        if job is jobs.archived_pages:
            command.add_argument(
                "--archive-path", help="a new folder in which to keep the archives"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    spark = build_session(options.pop("master"))
    job = options.pop("job")
    output = options.pop("output")
    # Fail fast: most jobs do their work before writing any rows, so Spark's own path check could come hours later.
    if Location(spark, output).exists():
        parser.error(f"{output} already exists")
    job(spark, **options).write.parquet(output)
