"""Command-line interface for loading, inspecting, repairing and replicating a lake, and for running jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from tellerlake.jobs import all_jobs
from tellerlake.plans.feeds import CUSTOMERS, FEEDS, Feed
from tellerlake.plans.feeds.customers import REDACTED_CUSTOMERS
from tellerlake.plans.gold.marts import CURRENT_MARTS, MARTS
from tellerlake.plans.medallion.continuous import ContinuousLoad
from tellerlake.plans.medallion.lake import Lake
from tellerlake.plans.medallion.repairs import (
    promote_rescued_columns,
    erase_customers,
    loaded_between,
    roll_back_loads,
)
from tellerlake.plans.medallion.replication import Replica
from tellerlake.session import build_session

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    options = {name: getattr(arguments, name) for name in arguments.option_names}
    result_df = arguments.job(
        build_session(arguments.master), arguments.data_dir, **options
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _configured_feeds(arguments: argparse.Namespace) -> list[Feed]:
    feeds = [
        REDACTED_CUSTOMERS if arguments.redact and feed is CUSTOMERS else feed
        for feed in FEEDS
    ]
    return [replace(feed, strict=arguments.strict) for feed in feeds]


def _load(arguments: argparse.Namespace) -> None:
    lake = Lake(
        build_session(arguments.master),
        arguments.lake,
        as_of=arguments.as_of,
        wall_clock=arguments.wall_clock or arguments.every is not None,
        infer_schemas=arguments.infer_schemas,
        marts=arguments.marts,
        variants=_configured_feeds(arguments),
        prefix=arguments.prefix,
    )
    if arguments.every is None:
        lake.load(arguments.base_path)
        return
    with ContinuousLoad(
        lake, arguments.base_path, timedelta(seconds=arguments.every)
    ) as continuous_load:
        continuous_load.wait()


def _open_lake_for_repair(arguments: argparse.Namespace) -> Lake:
    return Lake.existing(
        build_session(arguments.master),
        arguments.lake,
        arguments.as_of,
        _configured_feeds(arguments),
    )


def _withdraw(arguments: argparse.Namespace) -> None:
    feeds = [_FEEDS_BY_NAME[name] for name in arguments.feeds]
    roll_back_loads(
        _open_lake_for_repair(arguments),
        loaded_between(arguments.first_day, arguments.last_day),
        feeds,
    )


def _add_columns(arguments: argparse.Namespace) -> None:
    columns = {
        name: data_type or "string"
        for name, _, data_type in (arg.partition(":") for arg in arguments.columns)
    }
    promote_rescued_columns(
        _open_lake_for_repair(arguments), {_FEEDS_BY_NAME[arguments.feed]: columns}
    )


def _erase(arguments: argparse.Namespace) -> None:
    lake = _open_lake_for_repair(arguments)
    for folder in erase_customers(lake, lake.spark.read.parquet(arguments.requests)):
        print(folder.uri)


def _replicate(arguments: argparse.Namespace) -> None:
    Replica(
        Lake.existing(build_session(arguments.master), arguments.lake),
        arguments.replica,
    ).poll()


def _status(arguments: argparse.Namespace) -> None:
    lake = Lake.existing(build_session(arguments.master), arguments.lake)
    lake.control_totals().show(truncate=False)
    lake.rule_counts().show(truncate=False)


def _list_superseded(arguments: argparse.Namespace) -> None:
    for folder in Lake.existing(
        build_session(arguments.master), arguments.lake
    ).superseded():
        print(folder.uri)


def _add_job_parsers(run_parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per job, with an option for each of its date, number and path parameters."""
    converters = {date: date.fromisoformat, int: int, float: float, type(None): str}
    subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        parser.add_argument("data_dir", help="a lake, or a folder of source tables")
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        params = [
            param
            for param in inspect.signature(job).parameters.values()
            if type(param.default) in converters
        ]
        for param in params:
            flag = "--" + param.name.replace("_", "-")
            parser.add_argument(
                flag,
                type=converters[type(param.default)],
                default=param.default,
                help="%(default)s",
            )
        parser.set_defaults(
            command=_run_job, job=job, option_names=[param.name for param in params]
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tellerlake", description="Bronze, silver and gold tables for bank feeds."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    commands = parser.add_subparsers(required=True)

    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="take ages on this date instead of today",
    )
    rules.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable value instead of making it null",
    )
    rules.add_argument(
        "--redact",
        action="store_true",
        help="redact tax ids and phone numbers that fit no mask",
    )

    load = commands.add_parser(
        "load",
        parents=[rules],
        help="carry new CSV files through bronze, silver and gold",
    )
    load.add_argument(
        "base_path", help="the folder that has a subfolder of CSV files per feed"
    )
    load.add_argument(
        "lake", help="the folder of the tables; created if it does not exist"
    )
    load.add_argument(
        "--wall-clock",
        action="store_true",
        help="stamp rows with the load's time, not their file's",
    )
    load.add_argument(
        "--infer-schemas",
        action="store_true",
        help="type bronze columns by each feed's first files",
    )
    load.add_argument(
        "--marts", nargs="+", choices=[*MARTS, *CURRENT_MARTS], default=list(MARTS)
    )
    load.add_argument(
        "--prefix",
        help="keep the tables current in the namespaces <prefix>bronze, silver and gold",
    )
    load.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running, on the wall clock"
    )
    load.set_defaults(command=_load)

    lake_parsers = {}
    for name, command, parents, help_text in (
        (
            "status",
            _status,
            [],
            "show a lake's row counts, control totals and quality results",
        ),
        (
            "superseded",
            _list_superseded,
            [],
            "list the folders of a lake that are no longer needed",
        ),
        (
            "replicate",
            _replicate,
            [],
            "bring copies of the bronze and silver tables up to date",
        ),
        ("withdraw", _withdraw, [rules], "undo the loads of some days in all layers"),
        (
            "add-columns",
            _add_columns,
            [rules],
            "widen a feed's schema and fill the new columns from rescued data",
        ),
        (
            "erase",
            _erase,
            [rules],
            "erase customers, and list the superseded folders that still hold their rows",
        ),
    ):
        lake_parsers[name] = commands.add_parser(name, parents=parents, help=help_text)
        lake_parsers[name].add_argument("lake")
        lake_parsers[name].set_defaults(command=command)
    lake_parsers["replicate"].add_argument("replica", help="the folder of the copies")
    lake_parsers["withdraw"].add_argument("first_day", type=date.fromisoformat)
    lake_parsers["withdraw"].add_argument("last_day", type=date.fromisoformat)
    lake_parsers["withdraw"].add_argument(
        "--feeds", nargs="+", choices=_FEEDS_BY_NAME, default=list(_FEEDS_BY_NAME)
    )
    lake_parsers["add-columns"].add_argument("feed", choices=_FEEDS_BY_NAME)
    lake_parsers["add-columns"].add_argument(
        "columns", nargs="+", metavar="NAME[:TYPE]"
    )
    lake_parsers["erase"].add_argument(
        "requests", help="a Parquet table with the column customer_id"
    )

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    _add_job_parsers(commands.add_parser("run", help="run one job"))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
