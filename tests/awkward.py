"""Generators for small source tables with edge cases and frequent key collisions.

All values are synthetic, including the deliberately corrupted ones. Many rows share a few IDs,
users, dates and times, so duplicates, ties and invalid latest versions are common.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tallyhouse.sources.extracts import EXTRACT_NAMES, extract_columns
from tallyhouse.sources.landing import LINE_COLUMNS
from tallyhouse.tables import ROSTER
from tests.support import write_parquet

ROSTER_USER_IDS = [
    "bot",
    "bot",
    "ann",
    "Ann",
    " ",
    "zoë",
    "\U0001f600",
    "￮",
    "idle",
    "",
    None,
]
DAYS = [
    date.fromisoformat(text)
    for text in (
        "1969-12-31 2019-12-31 2022-12-30 2022-12-31 2023-01-01 2023-01-01 2023-01-02 2023-01-02 "
        "2023-01-03 2023-01-08 2023-01-31 2023-03-12 2023-06-30 2023-08-23 2023-08-24"
    ).split()
]
# 02:30 does not exist in New York on 2023-03-12 (DST gap).
TIMES_OF_DAY = [
    time(0),
    time(0, 0, 0, 1),
    time(2, 30),
    time(2, 30, 0, 900000),
    time(23, 59, 59, 999999),
]
VALUES_BY_COLUMN = {
    "user_id": ["bot"] * 5
    + ["ann", "ann", "Ann", "ann ", " ", "zoë", "\U0001f600", "￮"],
    "event_name": ["login", "login", "2falogin", "login_api", "Login", "logout"],
    "amount": [
        Decimal(text)
        for text in "0 0.1 0.2 -0.3 5 5 0.00000001 98765432109876543210.12345678".split()
    ],
    "currency": ["EUR", "EUR", "eur", "BTC", "\U0001f4b0", "￥"],
    "tx_status": ["completed", "pending", "NULL", ' a "b", c\\\nd\r\ne\r ', "\\", "#"],
    "interface": ["web", "api", " "],
    "jurisdiction": ["north", "north", "south", "South"],
    "level": [0, 1, 1, 2, -1, 2**31 - 1],
}
TIME_FORMATS = [
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%d %H:%M:%S.%f999+00",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%dT%H:%M:%S-06:00",
    "%Y/%m/%d %H:%M:%S",
    "%m/%d/%Y %H:%M:%S",
    "%Y-%m-%d",
]
DIRTY_VALUES = [
    "",
    "NA",
    "NULL",
    "NaN",
    "nan",
    " 1",
    "1.0",
    "1e2",
    "+07",
    "2023-02-30",
    "9" * 25,
    "1,5",
]


def generate_edge_case_records(table, num_rows, seed=0):
    """Generate typed raw records for a source table, in random `seq` order."""
    if table == ROSTER:
        return [{"user_id": user_id} for user_id in ROSTER_USER_IDS[:num_rows]]
    rng = random.Random(f"{table.name}{seed}")
    records = []
    for seq in rng.sample(range(-num_rows, 9 * num_rows), num_rows):
        event_date = rng.choice(DAYS)
        record = {
            name: rng.choice(options) for name, options in VALUES_BY_COLUMN.items()
        }
        record["id"] = rng.choice([rng.randrange(-2, 6), rng.randrange(2 * num_rows)])
        record["event_timestamp"] = datetime.combine(
            event_date, rng.choice(TIMES_OF_DAY)
        )
        if rng.random() < 0.2:
            name = rng.choice(list(table.columns))
            record[name] = (
                rng.choice([None, ""]) if isinstance(record[name], str) else None
            )
        delay = timedelta(days=rng.choice([0, 0, 0, 1, 2, 3, -1]))
        records.append({**record, "seq": seq, "batch_date": event_date + delay})
    return records


def generate_edge_case_lines(rows_per_table, seed=0):
    """Generate edge-case records as CSV export lines, with some dirty values and malformed lines."""
    rng = random.Random(seed)
    lines = [("ledger", "1,2")] if rows_per_table else []
    for table in EXTRACT_NAMES:
        for record in generate_edge_case_records(table, rows_per_table, seed):
            fields = [_format_csv_field(record[name], rng) for name in table.columns]
            variants = [fields] * 30 + [
                fields[:-1],
                [*fields, ""],
                [],
                list(table.columns),
            ]
            variants.append([*fields[:-1], '"cut sho'])
            lines.append((table.name, ",".join(rng.choice(variants))))
    return [dict(zip(LINE_COLUMNS, (3 * i, *line))) for i, line in enumerate(lines)]


def write_edge_case_tables(output_dir, rows_per_table=300, seed=0):
    for table, name in EXTRACT_NAMES.items():
        records = generate_edge_case_records(table, rows_per_table, seed)
        write_parquet(output_dir / f"{name}.parquet", extract_columns(table), records)
    lines = generate_edge_case_lines(rows_per_table, seed)
    write_parquet(output_dir / "landing_lines.parquet", LINE_COLUMNS, lines)
    return str(output_dir)


def _format_csv_field(value, rng):
    if value is None or rng.random() < 0.05:
        text = rng.choice(DIRTY_VALUES)
    elif isinstance(value, datetime):
        text = value.strftime(rng.choice(TIME_FORMATS))
    else:
        text = str(value)
    needs_quotes = (
        any(character in text for character in ',"\r\n') or rng.random() < 0.1
    )
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text
