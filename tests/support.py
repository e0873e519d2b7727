"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import ALL_DAYS
from tallyhouse.tables import AMOUNT, STAR_SCHEMA, TEXT, TIME, TOTAL, to_ddl
from tallyhouse.views import CuratedView, TrustedView

ARROW_TYPES = {
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
    AMOUNT: pa.decimal128(28, 8),
    TOTAL: pa.decimal128(38, 8),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def day(day_of_month):
    return date(2023, 1, day_of_month)


def timestamp_on_day(day_of_month, time_of_day="12:00:00"):
    return datetime.fromisoformat(f"{day(day_of_month)} {time_of_day}")


DEFAULT_VALUES = {
    "user_id": "ann",
    "event_timestamp": timestamp_on_day(1),
    "event_name": "login",
    "amount": Decimal(10),
    "currency": "EUR",
    "tx_status": "completed",
    "interface": "web",
    "jurisdiction": "north",
    "level": 1,
    "batch_date": day(1),
}


def make_arrow_table(columns, records):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def write_parquet(path, columns, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(columns, records), path)


def make_df(spark, columns, rows):
    """Create a DataFrame from tuples whose values follow the order of `columns`."""
    records = (dict(zip(columns, row)) for row in rows)
    return spark.createDataFrame(make_arrow_table(columns, records), to_ddl(columns))


def fill_record_defaults(records):
    """Fill missing fields with defaults, using each record's 1-based position for `seq` and `id`."""
    return [
        {"seq": n, "id": n, **DEFAULT_VALUES, **record}
        for n, record in enumerate(records, 1)
    ]


class FakeRawSource:
    """In-memory raw tables keyed by name. Records only need the fields relevant to the test."""

    def __init__(self, spark, **records):
        self.spark = spark
        self.records = {"user_id": [{"user_id": "ann"}, {"user_id": "bob"}], **records}

    def read(self, table, days=ALL_DAYS):
        columns = table.sequenced().columns
        records = fill_record_defaults(self.records.get(table.name, []))
        df = self.spark.createDataFrame(
            make_arrow_table(columns, records), to_ddl(columns)
        )
        return table.on_days(df, days)

    @property
    def trusted(self):
        return TrustedView(self)

    @property
    def curated(self):
        return CuratedView(self.trusted)


def values(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def collect_star_schema(curated):
    """Collect all rows of the star schema, keyed by table name."""
    return {
        table.name: values(curated.read(table), *table.columns) for table in STAR_SCHEMA
    }


def assert_equal_except_later_logins(incremental, full_refresh):
    """Assert that incremental tables match a full refresh, allowing later login times.

    Incremental updates retain a login even if a later version of the record retracts it.
    """
    actual = collect_star_schema(incremental)
    expected = collect_star_schema(full_refresh)
    actual_logins = dict(actual.pop("dim_user"))
    expected_logins = dict(expected.pop("dim_user"))
    assert actual == expected
    assert actual_logins.keys() == expected_logins.keys()
    assert all(
        actual_logins[user] >= login for user, login in expected_logins.items() if login
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
