"""Small input tables covering edge cases. All data, including the corrupt lines and response bodies, is synthetic.

Timestamps fall on a coarse grid with a microsecond of jitter, so ties and boundary values are common. The data is
skewed: one user, one ID and one tick each account for a large share of their table.
"""

import csv
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SPEC_FILE = Path(__file__).parents[1] / "conf" / "cleaning_specs.csv"
EDGE_CASE_STRINGS = [
    "",
    " ",
    "u1 ",
    "U1",
    "ü1",
    "\U0001f600",
    "～",
    "null",
    'say "hi", \\',
    "two\nlines",
    "a\r\nb",
    "#x",
]
USERS = [f"u{number}" for number in range(40)] + EDGE_CASE_STRINGS
AMOUNTS = ["0", "-1", "0.00000001", "1", "2.5", "40", "99999999999999999999.99999999"]
# Each burst of activity spans a date boundary that at least one job depends on.
BURST_DATES = "2020-01-01 2020-02-11 2020-10-12 2020-11-01 2021-01-01 2021-06-01 2021-09-01 2021-10-13".split()
ARROW_TYPES = {
    "seq": pa.int64(),
    "id": pa.int64(),
    "member_id": pa.int64(),
    "withdrawal_id": pa.int64(),
    "reviewed_at": pa.timestamp("us", "UTC"),
    "status": pa.int32(),
    "load_date": pa.date32(),
    "amount": pa.decimal128(28, 8),
    "event_timestamp": pa.timestamp("us", "UTC"),
    "captured_at": pa.timestamp("us", "UTC"),
}
CSV_FIELD_VALUES = {
    "id": [
        *map(str, range(40)),
        '"7"',
        "+8",
        "007",
        "NA",
        "1.0",
        " 3",
        "12x",
        "9223372036854775808",
    ],
    "event_timestamp": [
        *[
            "2020-02-10 20:00:00-06:00",
            "2020-02-10T20:00:00.000001Z",
            '"2020-11-01 01:30:00.5"',
        ]
        * 5,
        *[
            "2020-02-10T00:00:00+05:30",
            "",
            "2020-02-30 10:15:00",
            "2020-02-10",
            "2020-02-10 24:00:00",
        ],
    ],
    "amount": [
        *["1", "2.50", ".5", "0.000000005", "-3", '"N/A"'] * 3,
        "1e3",
        '"1,250.50"',
        "1" + "0" * 20,
    ],
    "user_id": [
        *[
            "u1",
            "u2",
            "u3",
            '"u4"',
            " u5",
            "ü6",
            '""""',
            '"a,""b"""',
            "back\\",
            '"NULL"',
            "nan",
        ],
        *['ha"lf', '"open'],
    ],
    "event_name": ["login", "2falogin", '"login_api"', "login ", "logout", "null"],
    "currency": ["mxn", "btc", "MXN", "eth", "xrp", '""'],
    "tx_status": ["complete", "failed"],
    "interface": ["app", '"web, ""beta"""'],
    "note": ["", "7", '"' + 'long, ""text"" ' * 3000 + '"'],
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "raw_users": _add_load_metadata(
            rng,
            [{"user_id": rng.choice([*USERS[5:], "idle", None])} for _ in range(70)],
        ),
        "raw_deposits": _generate_activity(rng, 700, "amount", "currency", "tx_status"),
        "raw_withdrawals": _generate_activity(
            rng, 700, "amount", "interface", "currency", "tx_status"
        ),
        "raw_events": _generate_activity(rng, 700, "event_name"),
        "stored_users": [
            {"user_id": user} for user in ("u0", "u7", "closed", "", None)
        ],
        "stored_members": [
            {"member_id": member_id, "dim_name": dim_name, "member_name": name}
            for member_id, dim_name, name in [
                (9, "currency", "btc"),
                (4, "event_name", "login"),
                (2, "other", "mxn"),
            ]
        ],
        "cleaning_specs": [
            {name: value or None for name, value in row.items()}
            for row in csv.DictReader(SPEC_FILE.read_text().splitlines())
        ],
        "source_lines": _generate_source_lines(rng),
        "order_books": _generate_responses(rng),
        "withdrawal_reviews": [
            {
                "seq": seq,
                "reviewed_at": datetime(2021, 1, 1, tzinfo=UTC),
                "withdrawal_id": seq // 2,
                "verdict": verdict,
            }
            for seq, verdict in enumerate(
                ["fraud", "legitimate ", None, "legitimate", "undecided"] * 1_000
            )
        ],
        "partner_lines": _generate_partner_lines(random.Random(seed)),
        "partner_specs": [
            dict.fromkeys(["filter_columns", "event_name"])
            | {
                "file_name": "fee.csv",
                "table_name": "FEE",
                "staging_table_name": "RAW_FEE",
                "id_column_name": "a",
            }
            | {"conditions": "dedup", "rename_columns": "{}", "time_column": None}
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pa.schema(
            [(column, ARROW_TYPES.get(column, pa.string())) for column in rows[0]]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _add_load_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    load_dates = [
        date(2020, 6, 30),
        date(2020, 7, 1),
        date(2021, 6, 30),
        date(2021, 7, 1),
    ]
    return [
        {"seq": index**3 - 50, "load_date": rng.choice(load_dates)} | row
        for index, row in enumerate(rows)
    ]


def _generate_activity(rng: random.Random, num_rows: int, *columns: str) -> list[dict]:
    def generate_row() -> dict:
        user = "u0" if rng.random() < 0.35 else rng.choice(USERS)
        midnight = datetime.fromisoformat(
            rng.choice(BURST_DATES[: 4 if user > "u2" else None])
        ).replace(tzinfo=UTC)
        offset = timedelta(
            minutes=15 * rng.randint(-8, 8), microseconds=rng.choice([-1, 0, 0, 0, 1])
        )
        values = {
            "id": 0 if rng.random() < 0.1 else rng.randint(-3, 4 * num_rows),
            "event_timestamp": midnight + offset,
            "user_id": user,
            "amount": Decimal(rng.choice(AMOUNTS)),
            "interface": rng.choice(["app", "web", "api"] * 8 + EDGE_CASE_STRINGS),
            "currency": rng.choice(
                ["mxn", "btc", "btc", "btc", "usd", "MXN", "eth", ""]
            ),
            "tx_status": rng.choice(
                [
                    "complete",
                    "complete",
                    "complete",
                    "failed",
                    "COMPLETE",
                    f"in {len(columns)}",
                ]
            ),
            "event_name": rng.choice(
                ["login", "login", "2falogin", "login_api", "LOGIN", "logout"]
            ),
        }
        column_names = ("id", "event_timestamp", "user_id", *columns)
        return {
            name: None if rng.random() < 0.03 else values[name] for name in column_names
        }

    return _add_load_metadata(rng, [generate_row() for _ in range(num_rows)])


def _generate_source_lines(rng: random.Random) -> list[dict]:
    deposit_columns = [
        "id",
        "event_timestamp",
        "user_id",
        "amount",
        "currency",
        "tx_status",
    ]
    file_specs = [
        ("", "deposit.csv", deposit_columns, 80),
        ("a b/ü=%+", " deposit.csv ", [*reversed(deposit_columns), "note"], 40),
        ("late", "deposit.csv", deposit_columns[:-1], 5),
        ("late", "Deposit.csv", deposit_columns, 5),
        ("late", "withdrawal.csv", ["interface", *deposit_columns], 80),
        ("", "withdrawal.csv", deposit_columns, 0),
        ("", "event.csv", ["event_name", "id", "user_id", "event_timestamp"], 80),
        ("", "users.csv", ["user_id"], 8),
    ]
    lines = []
    for folder, file_name, header, num_rows in file_specs:
        file_lines = [",".join(rng.choice([name, f'"{name}"']) for name in header), ""]
        for _ in range(num_rows):
            fields = [rng.choice(CSV_FIELD_VALUES[name]) for name in header]
            file_lines.append(
                ",".join(rng.choice([fields] * 12 + [fields[:-1], [*fields, ""]]))
            )
        lines += [
            {"folder": folder, "file_name": file_name, "line_text": text}
            for text in file_lines
        ]
    return [{"seq": index * 1_000_003 - 5} | line for index, line in enumerate(lines)]


def _generate_partner_lines(rng: random.Random) -> list[dict]:
    """Generate random sequences of quotes, commas and letters to fuzz valid and malformed CSV quoting."""
    lines = []
    for folder, header_lines in enumerate(
        [["\ufeffa,b,c"], ["", "", '"c","two', 'lines",a'], ["\ufeff", "a,b"], ["a"]]
    ):
        data_lines = [
            "".join(rng.choices(['"', '"', ",", "x", "NA", '""'], k=rng.randrange(5)))
            for _ in range(150)
        ]
        lines += [
            {"folder": str(folder), "file_name": "fee.csv", "line_text": text}
            for text in header_lines + data_lines
        ]
    lines += [
        {"folder": "blank", "file_name": name, "line_text": ""}
        for name in ("fee.csv ", "Fee.csv")
    ]
    return [{"seq": index * 7 - 5} | line for index, line in enumerate(lines)]


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for day in ("2020-10-12", "2021-06-01"):
        tick = datetime.fromisoformat(day).replace(tzinfo=UTC) - timedelta(seconds=100)
        for _ in range(100):
            tick += timedelta(seconds=rng.choice([0, 1, 1, 1, 1, 1, 5, 6]))
            captured_at = tick + timedelta(microseconds=rng.choice([0] * 9 + [1]))
            books = [
                "btc_mxn",
                "usd_mxn",
                rng.choice(["btc_usd", "BTC_MXN", "mxn_mxn", "_mxn"]),
            ]
            rows += [{"captured_at": captured_at, "book": book} for book in books]
    rows += [dict(rows[90]) for _ in range(150)]
    rng.shuffle(rows)
    statuses = [200] * 20 + [None, 203]
    responses = [
        row | {"status": rng.choice(statuses), "body": _generate_response_body(rng)}
        for row in rows
    ]
    return [{"seq": 3 * index} | row for index, row in enumerate(responses)]


def _generate_response_body(rng: random.Random) -> str | None:
    def generate_price_levels(first_prices: list, other_prices: list) -> list[dict]:
        prices = [
            rng.choice(
                first_prices * 12
                + ["0", None, "n/a", "NaN", "inf", "1e999", "5d", True, "-1"]
            )
        ]
        prices += rng.choices([*other_prices, None, "x"], k=rng.randint(0, 4))
        return [
            {"price": price, "amount": rng.choice(["0.5", "300", 700, "0", "-1", None])}
            for price in prices
        ]

    payload = {
        "bids": generate_price_levels(
            ["99.9"] * 6 + [99.5, "99", "60", "101"],
            ["99.5", "99.49999999", 99.95, "1e1"],
        ),
        "asks": generate_price_levels(
            ["100.1", 100], ["100.5", "100.50000001", 100.05, "200"]
        ),
    }
    valid_body = json.dumps({"payload": payload, "note": "más"})
    invalid_bids_bodies = [
        json.dumps({"payload": payload | {"bids": bids}})
        for bids in ([], None, "[1]", {"price": "9"})
    ]
    invalid_asks_bodies = [
        json.dumps({"payload": payload | {"asks": asks}})
        for asks in ([*payload["asks"], 3, None], [7])
    ]
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "{}",
        "<html>",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body + "]x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
    ]
    return rng.choice(
        [valid_body] * 90
        + [
            f" {valid_body}\n",
            valid_body.replace('"', "'"),
            *invalid_bids_bodies,
            *invalid_asks_bodies,
            *malformed_bodies,
        ]
    )
