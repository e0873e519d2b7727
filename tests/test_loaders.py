"""Tests that each of the five fact loaders merges one day into its target table."""

import pytest
from pyspark.sql.functions import expr

from tallyhouse import Days, Frames, tables
from tallyhouse.jobs import load
from tallyhouse.views import CuratedView, read_tables
from tests.support import FakeRawSource, timestamp_on_day, day, values


def load_stats(lake, trusted, days):
    load.load_daily_stats(lake, trusted, CuratedView(trusted), days)


# Maps each fact table to (loader, key column, date column, value column).
LOADERS = {
    tables.FACT_DEPOSIT: (load.load_deposits, "id", "event_date", "amount"),
    tables.FACT_WITHDRAWAL: (load.load_withdrawals, "id", "event_date", "amount"),
    tables.FACT_USER_LEVEL: (load.load_level_history, "user_id", "event_date", "level"),
    tables.USER_DAILY_SNAPSHOT: (load.load_snapshot, "user_id", "date", "qty_logins"),
    tables.DAILY_STATS: (load_stats, "currency", "date", "total_deposit_amount"),
}
pytestmark = pytest.mark.parametrize("table", LOADERS, ids=lambda table: table.name)


def sources(spark, rows):
    """Build trusted tables that produce one row per (key, day, value) in every fact table."""
    records = [
        {
            "id": key,
            "user_id": str(key),
            "currency": str(key),
            "event_timestamp": timestamp_on_day(day_number),
        }
        | {"amount": value, "level": value}
        for key, day_number, value in rows
    ]
    logins = [{**r, "id": 10 * r["id"] + n} for r in records for n in range(r["level"])]
    records_by_table = dict.fromkeys(
        ["user_id", "deposit", "withdrawal", "user_level"], records
    )
    return FakeRawSource(spark, event=logins, **records_by_table).trusted


def merge(lake, table, trusted, days=Days.on(day(2))):
    LOADERS[table][0](lake, trusted, days)


def read_stored_rows(lake, table):
    rows = values(lake.curated.read(table), *LOADERS[table][1:])
    return [(int(key), date.day, value) for key, date, value in rows]


def test_load_overwrites_target_partition_idempotently(spark, lake, table):
    merge(
        lake,
        table,
        sources(spark, [(1, 1, 1), (2, 2, 1), (3, 2, 1)]),
        Days.through(day(2)),
    )
    for _ in range(2):
        merge(lake, table, sources(spark, [(2, 2, 3), (4, 2, 2)]))
        assert read_stored_rows(lake, table) == [(1, 1, 1), (2, 2, 3), (4, 2, 2)]


def test_backfill_and_failed_merge_preserve_existing_partitions(spark, lake, table):
    merge(lake, table, sources(spark, [(1, 1, 1), (2, 3, 1)]), Days.through(day(3)))
    merge(lake, table, sources(spark, [(3, 2, 2), (4, 2, 3)]))
    assert read_stored_rows(lake, table) == [(1, 1, 1), (2, 3, 1), (3, 2, 2), (4, 2, 3)]

    error_expr = expr("IF(seq < 0, user_id, raise_error('made to fail'))")
    source_dfs = read_tables(sources(spark, [(1, 2, 5)]), tables.SOURCE_TABLES)
    failing_dfs = {
        source: df.withColumn("user_id", error_expr)
        for source, df in source_dfs.items()
    }
    with pytest.raises(Exception, match="made to fail"):
        merge(lake, table, Frames(spark, failing_dfs))
    assert read_stored_rows(lake, table) == [(1, 1, 1), (2, 3, 1), (3, 2, 2), (4, 2, 3)]
