"""Generate a small banking dataset that covers the edge cases the feeds allow.

All names, tax IDs, addresses, phone numbers and malformed values are synthetic. Values are sampled from short lists
to produce duplicate keys, ties, and amounts and timestamps that fall exactly on the thresholds the jobs use.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tellerlake.plans.feeds import FEEDS

LOAD_TIMES = [
    datetime.fromisoformat(timestamp)
    for timestamp in (
        "2023-12-30 01:00:00",
        "2024-02-28 01:00:00",
        "2024-07-01 00:00:00",
        "2024-12-25 00:00:00",
        "2025-01-01 00:00:00",
        "2025-01-03 00:00:00",
        "2025-01-08 00:00:00.000001",
        "2025-02-28 01:00:00",
        "2025-06-28 01:00:00",
        "2025-07-01 00:00:00",
    )
]
BURST_TIMES = [
    datetime(2024, 2, 29, 5, 50),
    datetime(2024, 12, 31, 23, 45),
    datetime(2025, 6, 30, 23, 50),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "n/a",
    "12:30:00",
    "2024-02-30 10:00:00",
    "2024-08-09 25:61:00",
    "0000-00-00 00:00:00",
    "1970-01-01 00:00:00",
    "1969-12-31 23:58:00",
    "2035-01-01",
    " 2024-07-01T05:30:00+05:30 ",
    "2024-12-31T20:00:00-04:00",
    "2025-02-15T12:00:00.123456Z",
    "2024-12-31 23:50:00.000001",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    "n/a",
    "1,250.00",
    "INR 40.00",
    "0",
    "-5.00",
    "-0.004",
    "0.004",
    "0.005",
    "+7.",
    ".5",
    "1.5E3",
    " 12.345 ",
    "500.01",
    "2500",
    "10000",
    "50000.00",
    "50000.01",
    "249999.995",
    "500000",
    "99999999.99",
    "99999999.995",
    "-99999999999999999.99",
    "1e400",
    "NaN",
    "1d",
]
DATES = [
    None,
    "",
    "31/12/2019",
    "2023-02-30",
    "2000-02-29",
    "1959-06-30",
    "1959-07-01",
    "1974-07-01",
    "1994-06-30",
    "2007-06-30",
    "2007-07-01",
    "2024-02-01",
    "2024-12-31T23:00:00-05:00",
    " 2025-01-01 ",
    "2061-04-18",
    "0001-01-01",
    "9999-12-31",
]
NAMES = [
    None,
    "",
    "  ",
    " asha ",
    "RAVI",
    "mary-ANN",
    'zoé "mi", jr',
    "öla\t",
    "रोज़",
    "o'el  van dam",
    "x" * 3000,
]
BRANCH_CODES = ["BR1", "BR1", "BR1", " BR2 ", "br3", "BR4", "", None]
CUSTOMER_IDS = [5_000_000_000] * 12 + [None, -3, 0, *range(7, 31)]
ACCOUNT_IDS = [310_000_000_000] * 25 + [None, -1, 0, *range(95, 145)]


def _generate_transaction(pick: random.Random) -> list:
    burst_time = pick.choice(BURST_TIMES) + timedelta(
        seconds=pick.choice([0, 0, 150, 300, 600, 900, 1201, 1500])
    )
    random_time = datetime(2024, 1, 1) + timedelta(hours=pick.randrange(550 * 24))
    return [
        (
            pick.choice([None, 70_000_000_000, 70_000_000_000])
            if pick.random() < 0.15
            else pick.randrange(900)
        ),
        pick.choice([*ACCOUNT_IDS, 999]),
        (
            pick.choice(EDGE_CASE_NUMBERS)
            if pick.random() < 0.3
            else pick.choice(["50.00", "50", "500", "20.10"])
        ),
        pick.choice(
            [
                pick.choice(EDGE_CASE_TIMES),
                str(burst_time),
                str(burst_time),
                str(random_time),
                str(random_time),
            ]
        ),
        pick.choice(["DEBIT", " debit", "DEBIT", "Credit ", "REVERSAL", None]),
        pick.choice(
            [
                "UPI",
                "upi ",
                "UPI",
                "NET_BANKING",
                "net banking",
                "NEFT",
                "POS",
                "ATM",
                "",
                None,
                None,
            ]
        ),
        pick.choice(
            ["SUCCESS"] * 6
            + [" success ", "FAILED", "failed", "PENDING", "Pending", "SUCCESS\t", None]
        ),
    ]


def _generate_account(pick: random.Random) -> list:
    return [
        pick.choice(ACCOUNT_IDS),
        pick.choice([*CUSTOMER_IDS, 888]),
        (
            pick.choice(EDGE_CASE_NUMBERS)
            if pick.random() < 0.5
            else pick.choice(["100.00", "100.00", "0.01", "0"])
        ),
        pick.choice(DATES),
        pick.choice(
            [
                " savings",
                "SALARY",
                "Current",
                "fixed DEPOSIT",
                "fixed  deposit",
                "",
                None,
            ]
        ),
        pick.choice(["INR", " inr", "INR", "INR", "USD", "₹", None]),
        pick.choice([*BRANCH_CODES, "br1", "BR9"]),
        pick.choice(
            [
                "ACTIVE",
                " active",
                "ACTIVE",
                "DORMANT",
                "CLOSED",
                "closed",
                "FROZEN",
                None,
            ]
        ),
    ]


def _generate_customer(pick: random.Random) -> list:
    number = pick.randrange(60)
    return [
        pick.choice([*CUSTOMER_IDS, 777]),
        pick.choice(NAMES),
        pick.choice(NAMES[:5]),
        pick.choice(DATES),
        pick.choice(
            [f" abcde{number:04}f", "ABC123456F", "AB123", "ABC******F", "", None]
        ),
        pick.choice(["VERIFIED", "verified ", "PENDING", "REJECTED", "EXPIRED", None]),
        pick.choice(BRANCH_CODES),
        pick.choice([f" <A{number}+x@Post.example>", "none", "é", "", None]),
        pick.choice(
            [
                f"(555) 010-{number:04}",
                "+91 55500-01234",
                "0000000000",
                "none",
                "123",
                None,
            ]
        ),
    ]


def _generate_branch(pick: random.Random) -> list:
    return [
        pick.choice([*BRANCH_CODES, "BR5"]),
        pick.choice(
            [
                "central main",
                "CENTRAL",
                "corporate hub",
                "east tech park",
                "marine, quay",
                "domain",
                None,
            ]
        ),
        pick.choice(["elhul", " ELHUL", None]),
        pick.choice(["north mark", None]),
        pick.choice(["north", "NORTH ", "south", None]),
    ]


ROW_GENERATORS = {
    "transactions": _generate_transaction,
    "accounts": _generate_account,
    "customers": _generate_customer,
    "branches": _generate_branch,
}
ROW_COUNTS = {"transactions": 2500, "accounts": 400, "customers": 140, "branches": 30}


def _generate_bronze_rows(pick: random.Random, feed_name: str) -> list[list]:
    rows = []
    for _ in range(ROW_COUNTS[feed_name]):
        values = ROW_GENERATORS[feed_name](pick)
        for _ in range(pick.choice([1, 1, 1, 2])):
            rows += [
                [
                    *values,
                    f"{feed_name}_{pick.randrange(3)}.csv",
                    pick.choice(LOAD_TIMES),
                ]
            ] * pick.choice([1, 1, 1, 2])
    return rows


def format_csv_line(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_file_lines(
    pick: random.Random,
    feed_name: str,
    columns: list[str],
    header: list[str],
    is_tidy: bool,
) -> list[str]:
    lines = [
        "",
        "   ",
        format_csv_line([pick.choice([name, f" {name.upper()} "]) for name in header]),
    ]
    for _ in range(ROW_COUNTS[feed_name] // 10 + 5):
        record = dict(zip(columns, ROW_GENERATORS[feed_name](pick)))
        record |= {
            "txn_amount": record.get("amount"),
            "note": pick.choice([None, 'say "hé",\t\\ 😀']),
            "a.flag": "TRUE",
        }
        if is_tidy:
            record |= {
                "amount": "1e2",
                "balance": "7",
                "opened_date": "2024-02-29",
                "txn_timestamp": "2025-01-01",
            }
        fields = [record[name] for name in header]
        if not is_tidy and pick.random() < 0.3:
            fields[0] = pick.choice(
                ["A7", "007", " +12 ", "7.0", "9" * 20, " ", "2147483648"]
            )
            fields = pick.choice(
                [fields, fields, fields[:2], [*fields, "surplus"], header]
            )
        lines.append(
            format_csv_line(fields, pick.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        )
    return lines if is_tidy else [*lines, "", lines[2]]


def _generate_landing_lines(pick: random.Random) -> list[list]:
    loan_lines = [
        "id,rate,ok,day,nothing",
        "1,2.5,true,2024-01-01,",
        "2,3, FALSE ,2024-01-02,",
    ]
    files = {("loans", "loans_1.csv", 2): loan_lines}
    for feed in FEEDS:
        columns = list(feed.schema)
        headers = {
            ("first.csv", 2): [*columns, "a.flag"],
            ("_second é 100%+.csv", 4): ["note", *reversed(columns), "a.flag"],
            ("third.csv", 5): [
                name.replace("amount", "txn_amount") for name in columns
            ],
            ("fourth.csv", 5): columns[:-1],
            ("fifth.csv", 6): columns,
        }
        for (file_name, day), header in headers.items():
            files[feed.name, file_name, day] = _generate_file_lines(
                pick, feed.name, columns, header, is_tidy=day == 2
            )
        files[feed.name, "only_header.csv", 6] = [format_csv_line([*columns, "unused"])]
        files[feed.name, "only_blanks.csv", 7] = ["", " "]
    rows = [
        [
            file_name,
            dataset,
            line_no,
            line,
            datetime(2025, 7, day, microsecond=min(line_no, 3)),
        ]
        for (dataset, file_name, day), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    pick.shuffle(rows)
    return rows


def _generate_redelivered_lines(landing_rows: list[list]) -> list[list]:
    """Generate redeliveries of a file: reordered rows or columns, truncated, with a duplicate row, and same-named."""
    lines = [
        row[3]
        for row in sorted(landing_rows)
        if row[:2] == ["first.csv", "accounts"] and row[3].strip()
    ]
    header, *records = lines
    files = {
        "shuffled.csv": [header.upper(), *reversed(records)],
        "mirrored.csv": [
            format_csv_line(fields[::-1], csv.QUOTE_ALL) for fields in csv.reader(lines)
        ],
        "short.csv": [header, *records[:2]],
        "doubled.csv": [*lines, records[0]],
        "first.csv": lines,
    }
    return [
        [file_name, "accounts", line_no, line, datetime(2025, 7, 20)]
        for file_name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the source tables to Parquet from lists of rows. Omitted tables are written empty."""
    arrow_types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "timestamp": pa.timestamp("us"),
    }
    lineage_columns = {"file_name": "string", "ingest_datetime": "timestamp"}
    schemas = {feed.bronze_name: {**feed.schema, **lineage_columns} for feed in FEEDS}
    schemas["erasure_requests"] = {"customer_id": "bigint", "requested_at": "timestamp"}
    schemas["landing_lines"] = schemas["later_landing_lines"] = {
        "file_name": "string",
        "dataset": "string",
        "line_no": "bigint",
        "line_text": "string",
        "arrived_at": "timestamp",
    }
    for name, columns in schemas.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        schema = pa.schema(
            {column: arrow_types[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_bank(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    bronze_tables = {
        feed.bronze_name: _generate_bronze_rows(rng, feed.name) for feed in FEEDS
    }
    lines = _generate_landing_lines(rng)
    return write_tables(
        data_dir,
        landing_lines=lines,
        later_landing_lines=_generate_redelivered_lines(lines),
        **bronze_tables,
    )
